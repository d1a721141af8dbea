"""Landing pages as JSON files, normalising from them, and the reports on landed and current claims.

All responses and claims here are made up for the test.
"""

import datetime as dt
import decimal
import json

import pytest

from claimflow.plans import jobs, raw_zone, responses, staging
from claimflow.schemas import CURRENT_SCHEMA, LANDED_FILE_SCHEMA, RESPONSE_SCHEMA, SOURCE_SCHEMA, STAGING_SCHEMA
from claimflow.sources import raw_zone as zone
from claimflow.sources.raw_zone import read_raw_zone
from claimflow.streaming.intake import stamped_by_landing
from claimflow.streaming.landing import land_micro_batch, land_waiting_pages
from tests.conftest import bag

DAY = dt.datetime(2026, 3, 1, 23, 50, 0, 120)


def page(claims, more):
    return json.dumps({"claims": claims, "page": 1, "pageSize": 2, "hasMore": more})


XML = "<Claims><Claim><ClaimID>X-1</ClaimID><ClaimType>dental</ClaimType></Claim></Claims>"
ROWS = [
    (1, "NORTH", "f1", 1, DAY, page([{"claim_submission_id": "N-1", "total_billed_amount_usd": 12.5, "extra": "é\n"}, None], True), None),
    # The fetch began the day before, so its second page lands there as well.
    (2, "NORTH", "f1", 2, DAY + dt.timedelta(minutes=20), page([{"ClaimID": "N-2", "ClaimType": "medical"}], False), None),
    (3, "OLDMED", "f2", 1, DAY, XML, None),
    # The same source and day: both documents must keep a file of their own.
    (4, "OLDMED", "f3", 1, DAY, XML.replace("X-1", "X-2"), None),
    (5, "NORTH", "f4", 1, DAY, None, "timeout"),
    (6, "NOBODY", "f5", 1, DAY, page([{"claim_submission_id": "Z"}], False), None),
]


def tables(spark, folder, rows):
    spark.createDataFrame(rows, RESPONSE_SCHEMA).write.parquet(f"{folder}/api_responses.parquet")
    known = [("NORTH", "provider", None), ("OLDMED", "hospital", "v1")]
    spark.createDataFrame(known, SOURCE_SCHEMA).write.parquet(f"{folder}/claim_sources.parquet")
    return str(folder)


def test_every_landed_page_is_one_json_file(spark, tmp_path):
    root, raw = tables(spark, tmp_path / "in", ROWS), tmp_path / "raw"
    landed = responses.land_envelopes(spark, root, str(raw), page_size=2).orderBy("response_id").collect()
    day = dt.date(2026, 3, 1)
    assert [tuple(r) for r in landed] == [
        (1, "provider", "NORTH", day, 1, 2, 2, DAY),
        (2, "provider", "NORTH", day, 2, 1, 1, DAY + dt.timedelta(minutes=20)),
        (3, "hospital", "OLDMED", day, None, None, 1, DAY),
        (4, "hospital", "OLDMED", day, None, None, 1, DAY),
    ]
    files = sorted(raw.glob("feed=*/source_name=*/landed_date=2026-03-01/response_id=*/part-*"))
    assert len(files) == 4
    assert {json.loads(f.read_text())["claims"][0].get("extra") for f in files} == {"é\n", None}
    # Landing again adds files and replaces none.
    before = {f: f.read_bytes() for f in files}
    assert responses.land_envelopes(spark, root, str(raw), page_size=2).count() == 8
    assert {f: f.read_bytes() for f in files} == before


def test_few_tasks_list_the_folders_of_many_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zone, "LISTING_TASKS", 4)
    row = ["'{}' AS value", "'provider' AS feed", "'NORTH' AS source_name", "DATE'2026-03-01' AS landed_date", "id AS response_id"]
    zone.write_raw_zone(spark.range(0, 40, 1, 2).selectExpr(*row), str(tmp_path))
    before = spark.conf.get(zone._LISTING)
    spark.sparkContext.setJobGroup("listing", "")
    landed = read_raw_zone(spark, str(tmp_path))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert [tracker.getStageInfo(s).numTasks for s in stages] == [4]
    assert landed.count() == 40 and spark.conf.get(zone._LISTING) == before


def test_claims_are_normalised_from_the_landed_files(spark, tmp_path):
    root = tables(spark, tmp_path, ROWS)
    got = jobs.land_and_normalise(spark, root, "2026-03-02T04:30:00Z", page_size=2)
    rows = got.select("claim_submission_id", "claim_type", "total_billed_amount_usd", "source_system", "_ingested_at")
    stamp = dt.datetime(2026, 3, 2, 4, 30)
    assert sorted(map(tuple, rows.collect())) == [
        ("N-1", "UNKNOWN", decimal.Decimal("12.50"), "NORTH", stamp),
        ("N-2", "MEDICAL", None, "NORTH", stamp),
        ("X-1", "DENTAL", decimal.Decimal("0.00"), "OLDMED", stamp),
        ("X-2", "DENTAL", decimal.Decimal("0.00"), "OLDMED", stamp),
    ]


def test_pages_are_not_listed_between_landing_and_normalising(spark, tmp_path, monkeypatch):
    def listed(*_):
        raise AssertionError("the list of landed pages is not used here")

    monkeypatch.setattr(responses, "read_raw_zone", listed)
    root = tables(spark, tmp_path, ROWS)
    assert jobs.land_and_normalise(spark, root, "2026-03-02T04:30:00Z", page_size=2).count() == 4


@pytest.mark.parametrize("rows", [[], ROWS[4:]])
def test_a_run_that_lands_nothing_is_empty(spark, tmp_path, rows):
    root = tables(spark, tmp_path, rows)
    assert responses.fetch_and_land(spark, root).count() == 0
    assert jobs.land_and_normalise(spark, root).count() == 0


def test_a_page_that_arrives_before_the_first_one_waits(spark, tmp_path):
    root = tables(spark, tmp_path / "in", ROWS)
    arrived, sources = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("api_responses", "claim_sources"))
    state, raw = str(tmp_path / "state"), str(tmp_path / "raw")
    for number, landed in ((2, []), (1, [1, 2])):
        land_micro_batch(spark, arrived.where(f"response_id = {number}"), sources, state, raw, page_size=2)
        assert sorted(r[0] for r in read_raw_zone(spark, raw).select("response_id").collect()) == landed


def test_pages_land_under_the_first_day_of_their_fetch(spark, tmp_path):
    """The page that arrives last was fetched first, on the day before."""
    first, second = (list(r) for r in ROWS[:2])
    first[4], second[4] = second[4], first[4]
    root = tables(spark, tmp_path / "in", [tuple(first), tuple(second)])
    arrived, sources = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("api_responses", "claim_sources"))
    state, raw = str(tmp_path / "state"), str(tmp_path / "raw")
    for number in (1, 2):
        land_micro_batch(spark, arrived.where(f"response_id = {number}"), sources, state, raw, page_size=2)
    want = responses.fetch_and_land(spark, root, page_size=2)
    assert bag(read_raw_zone(spark, raw).select(want.columns).collect()) == bag(want.collect())
    assert {r["landed_date"] for r in want.collect()} == {DAY.date()} and want.count() == 2


def test_a_page_whose_first_page_never_comes_lands_at_the_end(spark, tmp_path):
    root = tables(spark, tmp_path / "in", ROWS[1:])
    arrived, sources = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("api_responses", "claim_sources"))
    state, raw = str(tmp_path / "state"), str(tmp_path / "raw")
    land_micro_batch(spark, arrived, sources, state, raw, page_size=2)
    for _ in range(2):
        land_waiting_pages(spark, state, raw)
    want = responses.fetch_and_land(spark, root, page_size=2)
    assert bag(read_raw_zone(spark, raw).select(want.columns).collect()) == bag(want.collect())
    assert want.where("response_id = 2").count() == 1


def test_stamps_of_a_micro_batch_follow_the_landing_times(spark):
    times = [DAY + dt.timedelta(minutes=m) for m in (0, 5, 20, 20, 200)]
    rows = [(str(i), "hospital", "H", t.date(), t, '{"hospital": "H", "claims": [{"ClaimID": "%d"}]}' % i) for i, t in enumerate(times)]
    base = dt.datetime(2026, 3, 2, 4, 30, tzinfo=dt.timezone.utc)
    got = stamped_by_landing(spark.createDataFrame(rows, LANDED_FILE_SCHEMA), base).collect()
    assert {r.claim_submission_id: r._ingested_at.microsecond for r in got} == {"0": 0, "1": 1, "2": 2, "3": 2, "4": 3}


def test_landed_claims_that_staging_lacks(spark, tmp_path):
    def file(name, day, *ids):
        claims = [None, {"claim_type": "RX"}, *({"claim_submission_id": i} for i in ids)]
        text = json.dumps({"hospital": "H", "claims": claims})
        return (name, "hospital", "H", dt.date(2026, 3, day), dt.datetime(2026, 3, day), text)

    landed = [file("a", 1, "A", "A", "B"), file("b", 3, "A", "b "), ("c", "hospital", "H", dt.date(2026, 3, 4), DAY, "{")]
    spark.createDataFrame(landed, LANDED_FILE_SCHEMA).write.parquet(f"{tmp_path}/landed_files.parquet")
    staged = spark.createDataFrame([("B",), ("B",), ("b",)], "claim_submission_id string")
    empty = spark.createDataFrame([], STAGING_SCHEMA)
    empty.unionByName(staged, allowMissingColumns=True).write.parquet(f"{tmp_path}/claim_submissions.parquet")
    missing = raw_zone.claims_missing_from_staging(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, missing)) == [("A", 3, dt.date(2026, 3, 3)), ("b ", 1, dt.date(2026, 3, 3))]


def test_current_claims_by_source(spark, tmp_path):
    def claim(source, amount, hour):
        return (source, amount and decimal.Decimal(amount), dt.datetime(2026, 3, 1, hour))

    rows = [claim("A", "5.25", 1), claim("A", "-1.00", 3), claim("A", None, 2), claim("a", None, 1), claim(None, "2.00", 4)]
    some = spark.createDataFrame(rows, "source_system string, total_billed_amount_usd decimal(12,2), _ingested_at timestamp")
    empty = spark.createDataFrame([], CURRENT_SCHEMA)
    empty.unionByName(some, allowMissingColumns=True).write.parquet(f"{tmp_path}/current_claims.parquet")
    got = {r[0]: tuple(r)[1:] for r in staging.current_claims_by_source(spark, str(tmp_path)).collect()}
    assert got == {
        "A": (3, decimal.Decimal("4.25"), dt.datetime(2026, 3, 1, 3)),
        "a": (1, None, dt.datetime(2026, 3, 1, 1)),
        None: (1, decimal.Decimal("2.00"), dt.datetime(2026, 3, 1, 4)),
    }


def test_quarantined_claims_return_with_their_latest_id(spark, tmp_path):
    claims = [None, {"claim_type": "dental"}, {"ClaimID": "K"}, {"claim_type": "vision"}, {"claim_type": "medical"}]
    text = json.dumps({"hospital": "H", "claims": claims})
    landed = [("a", "hospital", "H", dt.date(2026, 3, 1), DAY, text)]
    spark.createDataFrame(landed, LANDED_FILE_SCHEMA).write.parquet(f"{tmp_path}/landed_files.parquet")
    noon = dt.datetime(2026, 3, 2, 12)
    fixes = [
        (9, "a", 2, "old", noon - dt.timedelta(hours=1)), (1, "a", 2, "low", noon), (2, "a", 2, "D ", noon),
        (3, "a", 1, "null entry", noon), (4, "a", 3, "has an id", noon), (5, "b", 2, "no file", noon), (6, "a", 4, "D ", noon),
    ]
    columns = "fix_id bigint, path string, position bigint, claim_submission_id string, fixed_at timestamp"
    spark.createDataFrame(fixes, columns).write.parquet(f"{tmp_path}/quarantine_fixes.parquet")
    got = raw_zone.reprocess_quarantine(spark, str(tmp_path))
    rows = got.select("path", "position", "claim_submission_id", "claim_type", "source_system", "_ingested_at").collect()
    stamp = dt.datetime(2026, 3, 2, 12, 30)
    assert sorted(map(tuple, rows)) == [("a", 2, "D ", "DENTAL", "H", stamp), ("a", 4, "D ", "VISION", "H", stamp)]
