"""As-of joins and the reports built on them.  All claims here are made up for the test."""

import datetime as dt
import decimal
import json
import random

from pyspark.sql import functions as F

from claimflow.operators.as_of import as_of
from claimflow.plans import responses, staging
from claimflow.schemas import CURRENT_COLUMNS, CURRENT_SCHEMA, LANDED_FILE_SCHEMA, RESPONSE_SCHEMA, SOURCE_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA
from tests.conftest import bag


def at(hour, day=1):
    return dt.datetime(2026, 3, day, hour)


def claim(columns=STAGING_COLUMNS, **values):
    stamp = values.get("_ingested_at", at(0))
    known = dict.fromkeys(columns) | {"claim_type": "MEDICAL", "network_status": "UNKNOWN", "date_submitted": stamp, "_ingested_at": stamp, "rn": 1}
    return tuple((known | values)[c] for c in columns)


def test_each_event_finds_the_last_version_of_its_key(spark):
    r = random.Random(2)
    versions = sorted({(r.choice("aaab c"), r.randrange(-90, 90)) for _ in range(60)})
    events = [(i, r.choice(["a", "a", "b", " ", "d", None]), r.randrange(-99, 99)) for i in range(300)]
    got = as_of(
        spark.createDataFrame(events, "i int, k string, at long"),
        spark.createDataFrame(versions, "k string, at long").withColumn("version", F.struct(F.col("at").alias("since"))), "k", block=10,
    )
    want = [(i, k, t, max((v for key, v in versions if key == k and v <= t), default=None)) for i, k, t in events]
    assert bag(got.select("i", "k", "at", "found.since").collect()) == bag(want)


def test_resends_and_corrections(spark, tmp_path):
    staged = [
        claim(claim_submission_id="K", _ingested_at=at(4), member_id="m", total_billed_amount_usd=decimal.Decimal("5.00"), source_system="X"),
        claim(claim_submission_id="K", _ingested_at=at(8, 2), member_id="m", source_system="X"),
        claim(claim_submission_id="K", _ingested_at=at(8, 2), member_id="m", source_system="X"),
    ]
    spark.createDataFrame(staged, STAGING_SCHEMA).write.parquet(f"{tmp_path}/claim_submissions.parquet")
    k = {"ClaimID": "K", "ClaimType": "medical", "member_id": "m"}

    def file(path, fetched, *claims):
        text = json.dumps({"provider": "P", "fetched_at": fetched, "claims": claims})
        return path, "any", "any", at(0).date(), at(0), text

    files = [
        file("before", "2026-03-01T03:59:59", k), file("resend", "2026-03-01T04:00:00", k | {"BilledAmount": "5"}),
        file("changed", "2026-03-02T07:00:00", k | {"member_id": "M"}, {"ClaimID": "k"}), file("later", "2026-03-09T00:00:00Z", None, k),
        file("unknown", "noon", k),
    ]
    spark.createDataFrame(files, LANDED_FILE_SCHEMA).write.parquet(f"{tmp_path}/landed_files.parquet")
    got = staging.classify_resubmissions(spark, str(tmp_path)).collect()
    assert bag(got) == bag([
        ("before", 1, "K", None, "new", None), ("resend", 1, "K", at(4), "resend", []),
        ("changed", 1, "K", at(4), "correction", ["member_id", "total_billed_amount_usd"]), ("changed", 2, "k", None, "new", None),
        ("later", 2, "K", at(8, 2), "resend", []),
    ])


def test_time_from_submission_to_staging(spark, tmp_path):
    def claims(*rows):
        return json.dumps({"claims": [{"ClaimID": i, "submitted_at": t} for i, t in rows] + [None, {"ClaimID": "untimed"}]})

    pages = [
        (1, "A", "f1", 1, at(10), claims(("K", "2026-03-01T09:30:00Z"), ("K", "2026-03-01T09:30:00Z"), ("gone", "2026-03-01T09:00:00Z")), None),
        (2, "B", "f2", 1, at(13), claims(("K", "2026-03-01T12:00:00.5Z")), None),
        (3, "C", "f3", 1, at(13), claims(("gone", "2026-03-01T12:00:00Z")), None),
    ]
    spark.createDataFrame(pages, RESPONSE_SCHEMA).write.parquet(f"{tmp_path}/api_responses.parquet")
    spark.createDataFrame([(s, "hospital", "v2") for s in "ABC"], SOURCE_SCHEMA).write.parquet(f"{tmp_path}/claim_sources.parquet")
    staged = [claim(claim_submission_id="K", _ingested_at=t) for t in (at(9), at(11), at(11), at(17))] + [claim(claim_submission_id="k", _ingested_at=at(14))]
    spark.createDataFrame(staged, STAGING_SCHEMA).write.parquet(f"{tmp_path}/claim_submissions.parquet")
    got = responses.submission_to_staging_sla(spark, str(tmp_path)).collect()
    assert bag(got) == bag([("A", 3, 2, 2, 1, 5400), ("B", 1, 0, 1, 0, 17999), ("C", 1, 0, 0, 1, None)])


def test_services_billed_twice(spark, tmp_path):
    def billed(key, member="m", day=at(0).date(), amount="1.50", source="X", npi="n"):
        amount = amount and decimal.Decimal(amount)
        return claim(CURRENT_COLUMNS, claim_submission_id=key, member_id=member, provider_npi=npi, date_of_service=day, total_billed_amount_usd=amount, source_system=source)

    rows = [
        billed("b"), billed("B", source="Y"), billed("é", amount=None, source=None), billed("c", member="M"), billed("d", day=None),
        billed("e", member=""), billed("f", member=""), billed("g", npi="o", amount=None), billed("h", npi="o", amount=None), billed("i", npi=None),
    ]
    spark.createDataFrame(rows, CURRENT_SCHEMA).write.parquet(f"{tmp_path}/current_claims.parquet")
    day = at(0).date()
    assert bag(staging.possible_duplicate_claims(spark, str(tmp_path)).collect()) == bag([
        ("m", "n", day, 3, ["B", "b", "é"], 2, "3.00"), ("m", "o", day, 2, ["g", "h"], 1, None),
    ])


def test_stored_summaries_answer_any_range(spark, tmp_path):
    r = random.Random(4)
    rows = [
        (r.choice(["S", "S", None]), f"K{r.randrange(9000)}", r.randrange(1, 6), None if r.random() < 0.1 else decimal.Decimal(r.randrange(-500, 90000)) / 100)
        for _ in range(30_000)
    ] + [("no amounts", "K", 2, None)] * 3
    staged = spark.createDataFrame(
        [claim(source_system=s, claim_submission_id=k, _ingested_at=at(23, d), total_billed_amount_usd=a) for s, k, d, a in rows], STAGING_SCHEMA
    )
    staged.write.parquet(f"{tmp_path}/claim_submissions.parquet")
    table = f"{tmp_path}/summaries"
    for first, last in ((None, None), (dt.date(2026, 3, 2), dt.date(2026, 3, 3)), (dt.date(2026, 3, 5), None)):
        got = {r["source_system"]: r for r in staging.source_quality_summaries(spark, str(tmp_path), first, last, table).collect()}
        chosen = [x for x in rows if (first is None or x[2] >= first.day) and (last is None or x[2] <= last.day)]
        assert got.keys() == {x[0] for x in chosen}
        for source, row in got.items():
            mine = [x for x in chosen if x[0] == source]
            ids, amounts = len({x[1] for x in mine}), [x[3] for x in mine if x[3] is not None]
            assert row["n_rows"] == len(mine) and abs(row["n_claims"] - ids) <= 0.05 * ids
            if not amounts:
                assert row["median_amount"] is None and row["p95_amount"] is None
                continue
            for value, low, high in ((row["median_amount"], 0.49, 0.49), (row["p95_amount"], 0.94, 0.04)):
                assert sum(float(a) <= value for a in amounts) >= low * len(amounts)
                assert sum(float(a) >= value for a in amounts) >= high * len(amounts)
