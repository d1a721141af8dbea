"""Lookback gaps, claim histories and field profiles.  All fetches and claims here are made up for the test."""

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F

from claimflow.operators.history import CONTENT
from claimflow.plans import raw_zone, responses, staging
from claimflow.schemas import LANDED_FILE_SCHEMA, RESPONSE_SCHEMA, SOURCE_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA
from tests.conftest import bag

EMPTY_PAGE = json.dumps({"claims": []})


def at(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def test_gaps_between_fetches(spark, tmp_path):
    fetches = [
        # A covers 0-4, 2-3 (a shorter look at the same time), 4-8 (touching) and 10-14: only 8-10 is missing.
        ("A", "a1", at(1, 4), EMPTY_PAGE, None), ("A", "a2", at(1, 8), EMPTY_PAGE, None), ("A", "a3", at(1, 14), EMPTY_PAGE, None),
        ("A", "again", at(1, 4), EMPTY_PAGE, None), ("A", "nested", at(1, 5), EMPTY_PAGE, None),
        # A failed fetch covers nothing.
        ("A", "lost", at(1, 11), None, "timeout"),
        # B can only be asked for whole days: from 00:00 of the 1st, then of the 2nd.
        ("B", "b1", at(1, 10), "<Claims/>", None), ("B", "b2", at(2, 3), "<Claims/>", None), ("B", "b3", at(3, 4, 1), "<Claims/>", None),
        ("C", "c1", at(1, 10), None, "refused"), ("D", "d1", at(1, 10), EMPTY_PAGE, None),
    ]
    rows = [(i, source, fetch, 1, when, body, error) for i, (source, fetch, when, body, error) in enumerate(fetches)]
    # A fetch counts from its earliest page, whichever page that is.
    rows.append((99, "D", "d2", 2, at(1, 20), EMPTY_PAGE, None))
    rows.append((98, "D", "d2", 1, at(1, 21), EMPTY_PAGE, None))
    spark.createDataFrame(rows, RESPONSE_SCHEMA).write.parquet(f"{tmp_path}/api_responses.parquet")
    sources = [("A", "provider", None), ("B", "hospital", "v1"), ("C", "provider", None), ("D", "hospital", "v2")]
    spark.createDataFrame(sources, SOURCE_SCHEMA).write.parquet(f"{tmp_path}/claim_sources.parquet")
    got = bag(responses.lookback_gaps(spark, str(tmp_path)).collect())
    assert got == bag([
        ("A", at(1, 8), at(1, 10)), ("B", at(2, 3), at(3, 0)), ("D", at(1, 10), at(1, 16)),
    ])
    wide = responses.lookback_gaps(spark, str(tmp_path), lookback=dt.timedelta(hours=6))
    assert [r["source_name"] for r in wide.collect() if r["source_name"] != "B"] == ["D"]


def version(key, stamp, amount, fetched=None, status="IN_NETWORK"):
    values = dict.fromkeys(STAGING_COLUMNS) | {
        "claim_submission_id": key, "claim_type": "MEDICAL", "date_submitted": stamp, "_ingested_at": stamp,
        "network_status": status, "total_billed_amount_usd": amount and decimal.Decimal(amount), "_fetched_at": fetched,
    }
    return tuple(values[c] for c in STAGING_COLUMNS)


def test_history_merges_unchanged_resubmissions(spark, tmp_path):
    rows = [
        version("K", at(1, 0), "5.00"), version("K", at(1, 4), "5.00", at(1, 3)), version("K", at(1, 8), "7.00"),
        # Of one run's versions only the newest was ever current.
        version("K", at(1, 12), "9.00", at(1, 9)), version("K", at(1, 12), "5.00", at(1, 10)), version("K", at(1, 12), "5.00", at(1, 10)),
        version("k", at(1, 8), None), version("k", at(1, 12), None),
    ]
    spark.createDataFrame(rows, STAGING_SCHEMA).write.parquet(f"{tmp_path}/claim_submissions.parquet")
    history = staging.claim_history(spark, str(tmp_path))
    assert history.columns == ["claim_submission_id", *CONTENT, "valid_from", "valid_to"]
    got = history.select("claim_submission_id", "total_billed_amount_usd", "valid_from", "valid_to").collect()
    assert bag(got) == bag([
        ("K", "5.00", at(1, 0), at(1, 8)), ("K", "7.00", at(1, 8), at(1, 12)), ("K", "5.00", at(1, 12), None), ("k", None, at(1, 8), None),
    ])


def test_history_holds_what_was_current_at_any_time(spark, data_dir):
    root = f"{data_dir}/odd"
    history = staging.claim_history(spark, root).persist()
    stamps = [r[0] for r in staging.submissions(spark, root).select("_ingested_at").distinct().orderBy("_ingested_at").collect()]
    for time in (stamps[0] - dt.timedelta(1), stamps[0], stamps[len(stamps) // 2], stamps[-1] + dt.timedelta(hours=1)):
        valid = history.where((F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time))))
        current = staging.current_claims_as_of(spark, root, time)
        assert bag(valid.select("claim_submission_id", *CONTENT).collect()) == bag(current.select("claim_submission_id", *CONTENT).collect())
    history.unpersist()


def test_every_field_is_profiled_as_it_was_written(spark, tmp_path):
    first = '{"provider": "P", "claims": [{"ClaimID": "1", "npi2": 12, "x": 12.0, "t": true, "l": [1], "o": {"a": 1}, "n": null}, null, 5, "text", []]}'
    second = '{"provider": "P",\n "claims": [{"ClaimID": 1, "x": "12"}, {"ClaimID": "2", "x": 1e3, "x": 2}]}'
    texts = [first, second, second, '{"claims": [{"ClaimID": ""}]}', '{"hospital": "H", "claims": {"ClaimID": "1"}}', "{", ""]
    files = [(f"f{i}", "any", "any", dt.date(2026, 3, 1), at(1, 1), t) for i, t in enumerate(texts)]
    spark.createDataFrame(files, LANDED_FILE_SCHEMA).write.parquet(f"{tmp_path}/landed_files.parquet")
    assert bag(raw_zone.claim_field_profile(spark, str(tmp_path)).collect()) == bag([
        ("P", "ClaimID", "string", 3), ("P", "ClaimID", "number", 2), ("P", "npi2", "number", 1), ("P", "x", "number", 3),
        ("P", "x", "string", 2), ("P", "t", "boolean", 1), ("P", "l", "array", 1), ("P", "o", "object", 1), ("P", "n", "null", 1),
        (None, "ClaimID", "string", 1),
    ])
