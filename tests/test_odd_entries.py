"""Odd entries in claim lists, and dates and times at the edge.  All claims here are made up for the test."""

import datetime as dt
import json

import pytest

from claimflow.functions.fields import cast_amount, parse_service_date, utc_timestamp
from claimflow.plans import jobs, raw_zone, responses
from claimflow.schemas import LANDED_FILE_SCHEMA, RESPONSE_SCHEMA, SOURCE_SCHEMA
from pyspark.sql import functions as F

TEN = dt.datetime(2026, 3, 1, 10)
ODD = [{"ClaimID": "1", "BilledAmount": 2.50}, 5, "text", [{"ClaimID": "no"}], None, {"claim_submission_id": "2"}]
# Positions in the list and the ids found there.
IDS = [(1, "1"), (2, None), (3, None), (4, None), (5, None), (6, "2")]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    pages = [
        (1, "NORTH", "f1", 1, TEN, json.dumps({"claims": ODD, "hasMore": True}), None),
        (2, "NORTH", "f1", 2, TEN, json.dumps({"data": ODD[:2], "hasMore": False}), None),
        (3, "CITY", "f2", 1, TEN, json.dumps({"claims": ODD}), None),
    ]
    spark.createDataFrame(pages, RESPONSE_SCHEMA).write.parquet(f"{folder}/api_responses.parquet")
    spark.createDataFrame([("NORTH", "provider", None), ("CITY", "hospital", "v2")], SOURCE_SCHEMA).write.parquet(f"{folder}/claim_sources.parquet")
    file = ("a", "any", "any", TEN.date(), TEN, json.dumps({"provider": "P", "claims": ODD}))
    spark.createDataFrame([file], LANDED_FILE_SCHEMA).write.parquet(f"{folder}/landed_files.parquet")
    return str(folder)


def rows(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()), key=str)


def test_an_odd_entry_costs_only_itself(spark, root, tmp_path):
    assert rows(raw_zone.explode_envelopes(spark, root), "position", "claim_id") == IDS
    assert rows(raw_zone.drop_missing_ids(spark, root), "position", "claim_submission_id") == [(1, "1"), (6, "2")]
    assert rows(raw_zone.validate_landed_files(spark, root), "status", "n_claims") == [("ok", 6)]
    reasons = rows(raw_zone.quarantine_missing_ids(spark, root), "position", "reason")
    assert reasons == [(2, "missing_id"), (3, "missing_id"), (4, "missing_id"), (5, "null_element")]
    assert rows(raw_zone.normalise_claims(spark, root), "claim_submission_id", F.col("total_billed_amount_usd").cast("string")) == [("1", "2.50"), ("2", None)]


def test_pages_with_odd_entries_count_whole(spark, root):
    assert rows(responses.claims_per_page(spark, root), "response_id", "record_count") == [(1, 6), (2, 2), (3, 6)]
    assert rows(responses.page_stop(spark, root, page_size=6), "response_id", "n_claims") == [(1, 6), (2, 2), (3, 6)]
    decoded = responses.decode_clearinghouse_pages(spark, root).where("response_id = 1")
    assert rows(decoded, "position", "claim_id") == IDS
    assert rows(responses.decode_hospital_v2_pages(spark, root), "position", "claim_id") == IDS
    landed = {r["response_id"]: json.loads(r["envelope"])["claims"] for r in responses.serialise_envelopes(spark, root, page_size=6).collect()}
    assert [c for c in landed[1] if isinstance(c, dict)] == [ODD[0], ODD[5]] and len(landed[1]) == 6
    assert rows(jobs.land_and_normalise(spark, root, page_size=6), "claim_submission_id") == [("1",), ("1",), ("1",), ("2",), ("2",)]


def column(spark, rule, texts):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in frame.orderBy("i").select(rule(F.col("t"))).collect()]


def test_line_breaks_in_dates_and_amounts(spark):
    day = dt.date(2026, 3, 1)
    assert column(spark, parse_service_date, ["2026-03-01T10\nx", "2026-03-01 \n", "2026-03-01\n", "2026-3-1"]) == [day, day, None, day]
    assert [str(v) for v in column(spark, cast_amount, ["5", "5\n", "5\r"])] == ["5.00", "None", "None"]


def test_times_need_a_date_and_a_time(spark):
    texts = ["2026-03-01T10:00:00Z", "2026-03-01 10:00", "2026-03-01T11:00:00.5+01:00", "10:15:00", "2026-03-01", "2026", "2026-03-01T10", None]
    zone = dt.timezone.utc
    got = [t and t.astimezone(zone).replace(tzinfo=None) for t in column(spark, utc_timestamp, texts)]
    assert got == [TEN, TEN, TEN + dt.timedelta(milliseconds=500), None, None, None, None, None]
