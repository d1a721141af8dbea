"""Field, envelope, XML, paging and table rules on small built rows.

All claims, ids and responses below are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimflow.functions import cast_amount, parse_service_date, short_code_count, split_codes
from claimflow.functions.fields import standardise_claim_type, standardise_network_status
from claimflow.operators.incremental import refresh_current
from claimflow.operators.normalise import normalise_claims, raw_amount
from claimflow.operators.paging import paged, run_summary
from claimflow.operators.upsert import upsert
from claimflow.operators.versions import latest_per_key
from claimflow.schemas import CURRENT_SCHEMA, LANDED_FILE_SCHEMA, RESPONSE_SCHEMA, SOURCE_SCHEMA, STAGING_SCHEMA
from claimflow.sources.raw_zone import explode_claims, parse_envelopes
from claimflow.sources.responses import decode_xml_documents, route
from claimflow.sources.xml_documents import parse_document
from claimflow.plans.raw_zone import file_status, observation_counts
from tests.conftest import bag


def one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_claim_type_rules(spark):
    got = one_col(spark, ["medical", "Vision", " medical", None, "", "BEHAVIORAL_HEALTH", "Pharmacy "], standardise_claim_type)
    assert got == ["MEDICAL", "VISION", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_network_status_rules(spark):
    got = one_col(spark, ["in_network", None, "", "tier_2", " in_network"], standardise_network_status)
    assert got == ["IN_NETWORK", "UNKNOWN", "", "TIER_2", " IN_NETWORK"]


def test_service_date_rules(spark):
    values = ["2026-03-01", "2026-3-1", " 2026-03-01 ", "2026-03-01T23:10:00-05:00", "2026-03-01 junk",
              "03/01/2026", "20260301", "2026-02-30", "", "2026-03", "2026", "2026/03/01", None]
    got = one_col(spark, values, parse_service_date)
    d = dt.date(2026, 3, 1)
    assert got == [d, d, d, d, d, None, None, None, None, None, None, None, None]


def test_amount_rules(spark):
    values = ["1250.00", "1.005", "-1.005", "1e3", "0", "9999999999.99", "9999999999.995", "1,250.00", "$5", "n/a", "NaN", "", "1_000", None]
    got = one_col(spark, values, cast_amount)
    assert got == [Decimal("1250.00"), Decimal("1.01"), Decimal("-1.01"), Decimal("1000.00"), Decimal("0.00"),
                   Decimal("9999999999.99"), None, None, None, None, None, None, None, None]


def test_amounts_keep_the_text_they_were_sent_with(spark):
    # Made-up amounts, as JSON: numbers, strings and values that are neither.
    sent = ["1250.00", "1e3", "12345678.90", "-0.10", '"1.5E3"', '"1,250.00"', "null", "0." + "1" * 1500, '"a \\"BilledAmount\\": 7.00, b"']
    claims = ", ".join('{"ClaimID": "K", "BilledAmount" : %s }' % v for v in sent)
    files = landed(spark, ['{"provider": "A", "claims": [%s]}' % claims])
    got = [r[0] for r in explode_claims(parse_envelopes(files)).orderBy("position").select(raw_amount()).collect()]
    assert got == ["1250.00", "1e3", "12345678.90", "-0.10", "1.5E3", "1,250.00", None, "0." + "1" * 1500, 'a "BilledAmount": 7.00, b']


def test_claims_are_parsed_once(spark):
    files = landed(spark, ['{"provider": "A", "claims": [{"ClaimID": "K"}]}', "{", ""])
    plan = normalise_claims(explode_claims(parse_envelopes(files)))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]


def test_code_lists(spark):
    df = spark.createDataFrame([("Z00.00|J06.9",), ("",), (None,), ("A|B12|",)], "c string")
    rows = df.select(split_codes(F.col("c")).alias("l"), short_code_count(F.col("c")).alias("n")).collect()
    assert [r.l for r in rows] == [["Z00.00", "J06.9"], [""], None, ["A", "B12", ""]]
    assert [r.n for r in rows] == [0, 1, 0, 2]


def landed(spark, contents):
    rows = [(f"f{i}.json", "provider", "SRC", dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 1, i), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, LANDED_FILE_SCHEMA)


# A made-up claim.
CLAIM = {"claim_submission_id": "CLM-TEST-7", "claim_type": "medical", "provider_npi": "1002003004",
         "member_id": "M-55", "policy_number": "P-81", "date_of_service": "2026-03-01",
         "total_billed_amount_usd": 312.40, "diagnosis_codes": "M54.5|R51", "procedure_codes": "97110|70450",
         "network_status": "in_network", "source_system": "OTHER"}


def test_normalise_one_claim_and_aliases(spark):
    pascal = {"ClaimID": "CLM-P", "ClaimType": "dental", "DateOfService": "2026-02-15", "BilledAmount": "10.5"}
    bad_snake = {"claim_submission_id": "CLM-B", "date_of_service": "not-a-date", "DateOfService": "2026-02-15"}
    env = {"provider": "ALPHA", "fetched_at": "2026-03-01T00:00:00", "claims": [CLAIM, None, {"claim_type": "x"}, pascal, bad_snake, {"claim_submission_id": ""}]}
    files = landed(spark, [json.dumps(env, indent=2)])
    out = normalise_claims(explode_claims(parse_envelopes(files)), "2026-03-01 04:30:00").collect()
    by_id = {r.claim_submission_id: r for r in out}
    assert set(by_id) == {"CLM-TEST-7", "CLM-P", "CLM-B", ""}
    r = by_id["CLM-TEST-7"]
    assert (r.claim_type, r.network_status, r.source_system, r.place_of_service_code) == ("MEDICAL", "IN_NETWORK", "ALPHA", None)
    assert r.total_billed_amount_usd == Decimal("312.40") and r.date_of_service == dt.date(2026, 3, 1)
    assert r.date_submitted == r._ingested_at == dt.datetime(2026, 3, 1, 4, 30)
    assert by_id["CLM-P"].claim_type == "DENTAL" and by_id["CLM-P"].total_billed_amount_usd == Decimal("10.50")
    assert by_id["CLM-B"].date_of_service is None


def test_file_labels_and_counts(spark):
    contents = [
        json.dumps({"provider": "A", "claims": [CLAIM, None]}),
        "",
        "   \n",
        '{"provider": "A", "claims": [',  # truncated on purpose
        json.dumps({"provider": "A", "claims": []}),
        json.dumps({"claims": [CLAIM]}),
        json.dumps({"hospital": "H", "claims": "oops"}),
        "[1, 2]",
    ]
    files = landed(spark, contents)
    labels = [r[0] for r in parse_envelopes(files).select(file_status()).collect()]
    assert labels == ["ok", "empty", "empty", "corrupt", "no_claims", "no_source", "no_claims", "corrupt"]
    counts = observation_counts(files).first().asDict()
    assert counts == {"files_read": 8, "files_unreadable": 4, "claims_seen": 3, "claims_dropped": 1, "rows_written": 2}


def test_xml_document_rules():
    # Made-up legacy XML documents.
    doc = ("<Claims><Claim><ClaimID>A</ClaimID><ClaimID>B</ClaimID><ProviderNPI>0012345678</ProviderNPI>"
           "<NetworkStatus> x </NetworkStatus><DiagnosisCodes/></Claim>"
           "<Batch><Claim><ClaimID>C</ClaimID><BilledAmount>1.5</BilledAmount></Claim></Batch></Claims>")
    parsed = parse_document(doc)
    assert parsed["well_formed"]
    first, second = parsed["claims"]
    assert first["claim_submission_id"] == "A" and first["provider_npi"] == "0012345678"
    assert first["network_status"] == " x " and first["diagnosis_codes"] == "" and first["billed_amount"] is None
    assert second["claim_submission_id"] == "C" and second["billed_amount"] == "1.5"
    assert parse_document("<Claims><Claim><ClaimID>A</Claim")["well_formed"] is False


def responses_frame(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def sources_frame(spark):
    return spark.createDataFrame(
        [("CH", "provider", None), ("HJ", "hospital", "v2"), ("HX", "hospital", "v1")], SOURCE_SCHEMA
    )


def page(n, **extra):
    return json.dumps({"claims": [{"claim_submission_id": f"C{i}"} for i in range(n)], **extra})


def test_page_stop_rules(spark):
    t = dt.datetime(2026, 3, 1, 8, 0)
    rows = [
        # sizes 3, 3, 1 with page size 3: the short third page stops and is kept
        (1, "CH", "f1", 1, t, page(3), None), (2, "CH", "f1", 2, t, page(3), None), (3, "CH", "f1", 3, t, page(1), None),
        (4, "CH", "f1", 4, t, page(3), None),
        # full page with hasMore false stops; absent continues
        (5, "CH", "f2", 1, t, page(3, hasMore=False), None), (6, "CH", "f2", 2, t, page(3), None),
        # a failed second page: first lands, fetch failed
        (7, "CH", "f3", 1, t, page(3), None), (8, "CH", "f3", 2, t, None, "HTTP 503"),
        # data used only when claims is absent; claims null ends the fetch
        (9, "CH", "f4", 1, t, json.dumps({"data": [{"ClaimID": "D"}] * 3}), None),
        (10, "CH", "f4", 2, t, json.dumps({"claims": None, "data": [{"ClaimID": "D"}]}), None),
        # hospital pages ignore hasMore
        (11, "HJ", "f5", 1, t, page(3, hasMore=False), None), (12, "HJ", "f5", 2, t, page(0), None),
        # XML: a bad amount fails the whole document
        (13, "HX", "f6", 1, t, "<Claims><Claim><ClaimID>X</ClaimID><BilledAmount/></Claim></Claims>", None),
    ]
    routed = route(responses_frame(spark, rows), sources_frame(spark))
    pages = paged(routed, page_size=3)
    kept = {r.response_id for r in pages.where("kept").collect()}
    assert kept == {1, 2, 3, 5, 7, 9, 11, 13}
    summary = {r.fetch_id: r for r in run_summary(pages).collect()}
    assert (summary["f1"].status, summary["f1"].claim_count) == ("success", 7)
    assert (summary["f2"].status, summary["f2"].claim_count) == ("success", 3)
    assert (summary["f3"].status, summary["f3"].claim_count, summary["f3"].error) == ("failed", None, "HTTP 503")
    assert summary["f4"].claim_count == 3
    assert (summary["f5"].status, summary["f5"].claim_count, summary["f5"].api_version) == ("success", 3, "v2")
    assert summary["f6"].status == "failed"
    xml = decode_xml_documents(routed).select("response_id", "xml_failed").collect()
    assert [(r.response_id, r.xml_failed) for r in xml] == [(13, True)]


def staging_rows(spark, rows):
    full = [
        (k, "MEDICAL", None, None, None, None, ts, amt, None, None, None, "UNKNOWN", "S", ts, fetched)
        for k, ts, fetched, amt in rows
    ]
    return spark.createDataFrame(full, STAGING_SCHEMA)


def test_latest_and_upsert_and_refresh(spark):
    t1, t2, t3 = (dt.datetime(2026, 3, 1, h, 30) for h in (0, 4, 8))
    target = staging_rows(spark, [("A", t1, None, Decimal(1)), ("A", t2, None, Decimal(2)), ("B", t1, None, Decimal(3)),
                                  ("b", t2, t1, Decimal(4))])
    batch = staging_rows(spark, [("A", t1, t1, Decimal(5)), ("A", t1, t2, Decimal(6)), ("C", t3, None, Decimal(7))])
    up = upsert(target, batch)
    assert sorted((r.claim_submission_id, str(r.total_billed_amount_usd)) for r in up.collect()) == [
        ("A", "5.00"), ("A", "6.00"), ("B", "3.00"), ("C", "7.00"), ("b", "4.00")]
    assert bag(up.collect()) == bag(upsert(up, batch).collect())
    latest = {r.claim_submission_id: r for r in latest_per_key(up).collect()}
    assert latest["A"].total_billed_amount_usd == Decimal(6) and latest["A"].rn == 1
    empty = spark.createDataFrame([], CURRENT_SCHEMA)
    first = refresh_current(up, empty)
    assert first.count() == 4
    again = refresh_current(up, first)
    assert bag(again.collect()) == bag(first.collect())


@pytest.mark.parametrize("parts", [1, 5])
def test_latest_ignores_partitioning(spark, data_dir, parts):
    from claimflow.plans.staging import submissions
    rows = submissions(spark, f"{data_dir}/sf0.01")
    a = latest_per_key(rows.repartition(parts)).collect()
    b = latest_per_key(rows.orderBy(F.rand(7))).collect()
    assert bag(a) == bag(b)


def test_version_numbers_split_a_hot_key(spark):
    from pyspark.sql import Window

    from claimflow.operators.versions import number_versions, version_order

    t0 = dt.datetime(2026, 3, 1, 0, 30)
    rows = [("HOT", t0 + dt.timedelta(hours=i % 37), None, Decimal(i % 5)) for i in range(400)]
    rows += [("K%d" % i, t0, None, None) for i in range(40)] + [("HOT", t0, None, Decimal(1))] * 3
    df = staging_rows(spark, rows)
    got = number_versions(df)
    w = Window.partitionBy("claim_submission_id").orderBy(*version_order(df.columns, ascending=True))
    want = df.withColumn("version", F.row_number().over(w)).withColumn(
        "n_versions", F.count(F.lit(1)).over(Window.partitionBy("claim_submission_id")).cast("int"))
    assert bag(got.collect()) == bag(want.collect())
    # So few rows would otherwise be merged into one task afterwards.
    for name in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.adaptive.enabled"):
        spark.conf.set(name, "false")
    try:
        hot = number_versions(df).where("claim_submission_id = 'HOT'")
        tasks = hot.select("_ingested_at", F.spark_partition_id().alias("task")).distinct().groupBy("task").count().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks > 1


def test_duplicate_pages_and_quarantine_cover_every_element(spark, data_dir, tmp_path):
    from claimflow.plans import raw_zone

    same = json.dumps({"provider": "A", "claims": [CLAIM, None]})
    rows = [("b.json", "provider", "A", dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 1), same),
            ("a.json", "provider", "A", dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 2), same),
            ("c.json", "provider", "A", dt.date(2026, 3, 1), dt.datetime(2026, 3, 3, 2), same + " "),
            ("d.json", "provider", "A", dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 3), ""),
            ("e.json", "provider", "A", dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 4), "")]
    spark.createDataFrame(rows, LANDED_FILE_SCHEMA).write.parquet(str(tmp_path / "landed_files.parquet"))
    groups = raw_zone.duplicate_landed_pages(spark, str(tmp_path)).collect()
    assert [(g.first_path, g.n_files, g.n_claims) for g in groups] == [("a.json", 2, 2)]
    late = raw_zone.late_landed_files(spark, str(tmp_path)).collect()
    assert [(r.path, r.days_late) for r in late] == [("c.json", 2)]

    root = f"{data_dir}/odd"
    everything = raw_zone.explode_envelopes(spark, root).select("path", "position")
    kept = raw_zone.drop_missing_ids(spark, root).select("path", "position")
    set_aside = raw_zone.quarantine_missing_ids(spark, root, str(tmp_path / "quarantine")).select("path", "position")
    assert bag(kept.unionByName(set_aside).collect()) == bag(everything.collect())
    assert kept.join(set_aside, ["path", "position"]).count() == 0


def test_text_after_the_first_object_makes_a_file_unreadable(spark):
    one = json.dumps({"provider": "A", "claims": [CLAIM]})
    parsed = parse_envelopes(landed(spark, [one, one + " junk", one + one, one + "," + one, "", "[]"]))
    assert [r.is_object for r in parsed.orderBy("path").select("is_object").collect()] == [True] + [False] * 5


def test_versions_are_complete_without_exchange_reuse(spark):
    from claimflow.operators.versions import number_versions

    rows = [("K" if i % 3 else f"k{i}", i % 5, None if i % 7 == 0 else i % 4, str(i % 11)) for i in range(600)]
    df = spark.createDataFrame(rows, "claim_submission_id string, _ingested_at int, _fetched_at int, claim_type string")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        out = number_versions(df.repartition(7)).where("claim_submission_id = 'K'").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted(r.version for r in out) == list(range(1, 401)) and {r.n_versions for r in out} == {400}
    stamps = [(r._ingested_at, -1 if r._fetched_at is None else r._fetched_at) for r in sorted(out, key=lambda r: r.version)]
    assert stamps == sorted(stamps)


def test_a_crashed_write_does_not_block_the_next_version(spark, tmp_path):
    from claimflow import storage

    table = str(tmp_path / "t")
    storage.publish(spark.range(1), table)
    (tmp_path / "t" / "v=000000000002").mkdir()
    assert storage.publish(spark.range(5), table).endswith("v=000000000003")
    assert storage.read_latest(spark, table).count() == 5


def test_small_batch_leaves_the_target_in_place(spark):
    from claimflow.operators.upsert import delete_by_key

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        target = spark.range(100).select(F.col("id").cast("string").alias("claim_submission_id"))
        left = delete_by_key(target, target.where("id < 10"))
        assert left.count() == 90
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
