"""Compacting the raw zone and restoring the tables from it.  All files and claims here are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from claimflow import storage
from claimflow.plans import raw_zone, recovery
from claimflow.schemas import LANDED_FILE_SCHEMA
from tests.conftest import bag

FIX = "fix_id long, path string, position long, claim_submission_id string, fixed_at timestamp"


def at(hour, day=1):
    return dt.datetime(2026, 3, day, hour)


def file(path, landed, *claims, fetched="2026-03-01T00:00:00", **dump):
    text = json.dumps({"provider": "P", "fetched_at": fetched, "claims": claims}, **dump)
    return path, "provider", "P", landed.date(), landed, text


@pytest.fixture()
def files():
    return [
        file("a", at(4), {"ClaimID": "K", "claim_type": "dental", "text": "two\nlines \\n", "n": 1.10}, None, 5, {"claim_type": "rx"}, indent=2),
        file("b", at(8), {"ClaimID": "K", "claim_type": "medical"}, {"claim_type": "vision"}, fetched="2026-03-01T07:00:00"),
        # The same page again, later: its claims are newer versions.
        file("b2", at(9, 2), {"ClaimID": "K", "claim_type": "pharmacy"}, {"ClaimID": "k"}, fetched="soon"),
        ("broken", "provider", "P", at(4).date(), at(4), '{"claims": ['), ("empty", "provider", "P", at(4).date(), at(4), ""),
    ]


def test_compacting_keeps_every_value(spark, tmp_path, files):
    source, target = f"{tmp_path}/landed_files.parquet", f"{tmp_path}/compact"
    spark.createDataFrame(files[:2] + files[3:], LANDED_FILE_SCHEMA).write.parquet(source)
    recovery.compact_raw_zone(spark, str(tmp_path), target)
    spark.createDataFrame(files[2:3], LANDED_FILE_SCHEMA).write.mode("append").parquet(source)
    for _ in range(2):
        compact = recovery.compact_raw_zone(spark, str(tmp_path), target)
        got = {r["path"]: r for r in compact.collect()}
        assert compact.count() == 3 and set(got) == {"a", "b", "b2"}
        for original in files[:3]:
            row = got[original[0]]
            assert tuple(row)[1:5] == original[1:5] and "\n" not in row["content"]
            assert json.loads(row["content"], parse_float=str) == json.loads(original[5], parse_float=str)
    compact.write.parquet(f"{tmp_path}/again/landed_files.parquet")
    for day in ("2026-03-01", "2026-03-02"):
        before, after = (raw_zone.normalise_claims(spark, str(root), day).collect() for root in (tmp_path, tmp_path / "again"))
        assert bag(before) == bag(after) and before


def test_tables_are_restored_from_raw_files_and_supplied_ids(spark, tmp_path, files):
    spark.createDataFrame(files, LANDED_FILE_SCHEMA).write.parquet(f"{tmp_path}/landed_files.parquet")
    fixes = [
        (1, "b", 2, "old", at(1, 3)), (3, "b", 2, "V", at(2, 3)), (2, "b", 2, "tie", at(2, 3)),
        # Neither an id that was there already nor an entry without a claim can be fixed.
        (4, "b", 1, "stolen", at(3, 3)), (5, "a", 2, "nothing", at(3, 3)), (6, "gone", 1, "gone", at(3, 3)),
    ]
    spark.createDataFrame(fixes, FIX).write.parquet(f"{tmp_path}/quarantine_fixes.parquet")
    tables = f"{tmp_path}/tables"
    want = bag([
        ("K", "PHARMACY", at(9, 2), at(9, 2), None, 1), ("k", "UNKNOWN", at(9, 2), at(9, 2), None, 1), ("V", "VISION", at(8), at(8), at(7), 1),
    ])
    for _ in range(2):
        current = recovery.restore_from_raw(spark, str(tmp_path), tables)
        assert bag(current.select("claim_submission_id", "claim_type", "date_submitted", "_ingested_at", "_fetched_at", "rn").collect()) == want
    staging, _ = recovery.restored_tables(spark, tables)
    assert bag(staging.groupBy("claim_submission_id").agg(F.count("*")).collect()) == bag([("K", 3), ("k", 1), ("V", 1)])
    folder = storage.read_latest(spark, f"{tables}/restores").first()["folder"]
    assert bag(spark.read.parquet(f"{folder}/unreadable").collect()) == bag([("broken", "corrupt"), ("empty", "empty")])
    # A number in a list of claims is an entry without an id.
    assert bag(spark.read.parquet(f"{folder}/unkeyed").collect()) == bag([("a", 3), ("a", 4)])
