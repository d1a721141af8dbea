"""Tables cut by claim id: what a load writes, and what the jobs on them return.  All claims are made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from claimflow import storage
from claimflow.operators.upsert import upsert
from claimflow.plans import jobs, staging
from claimflow.schemas import CURRENT_COLUMNS, CURRENT_SCHEMA, KEY, LANDED_FILE_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA
from claimflow.streaming import intake
from tests.conftest import bag


def row(key, day, kind="MEDICAL", columns=STAGING_COLUMNS):
    stamp = dt.datetime(2026, 3, day)
    values = dict.fromkeys(columns) | {
        KEY: key, "claim_type": kind, "network_status": "UNKNOWN", "date_submitted": stamp, "_ingested_at": stamp, "rn": 1
    }
    return tuple(values[c] for c in columns)


def short(frame):
    return bag(frame.select(KEY, "claim_type", F.dayofmonth("_ingested_at")).collect())


def tables(spark, root, staged, current, batch=()):
    spark.createDataFrame(staged, STAGING_SCHEMA).write.parquet(f"{root}/claim_submissions.parquet")
    spark.createDataFrame(current, CURRENT_SCHEMA).write.parquet(f"{root}/current_claims.parquet")
    spark.createDataFrame(list(batch), STAGING_SCHEMA).write.parquet(f"{root}/normalised_batch.parquet")


def test_a_load_rewrites_only_the_parts_of_its_claims(spark, tmp_path):
    staged = [row(f"K{i}", 1) for i in range(200)] + [row("K7", 2), row("K7", 2)]
    tables(spark, tmp_path, staged, [row("K7", 1, "DENTAL", CURRENT_COLUMNS)], [row("K7", 1, "VISION"), row("K7", 1, "VISION"), row("new", 1)])
    table, current = f"{tmp_path}/staging", f"{tmp_path}/current"
    first = staging.upsert_staging_batch(spark, str(tmp_path), table)
    want = [r for r in staged if r[0] != "K7"] + [row("K7", 1, "VISION"), row("K7", 1, "VISION"), row("new", 1)]
    assert short(first) == short(spark.createDataFrame(want, STAGING_SCHEMA))
    before = storage.part_folders(spark, table)
    assert len(before) > 20

    jobs.load_batch(spark.createDataFrame([row("K7", 3), row(None, 3)], STAGING_SCHEMA), table, None)
    after = storage.part_folders(spark, table)
    touched = {r[0] for r in spark.createDataFrame([("K7",), (None,)], f"{KEY} string").select(storage.part_of(KEY, storage.KEY_PARTS)).collect()}
    assert {p for p in after if after[p] != before.get(p)} == touched
    # Readers of the version before still find their files.
    assert short(first) == short(spark.createDataFrame(want, STAGING_SCHEMA))
    want = [r for r in want if r[0] != "K7"] + [row("K7", 3), row(None, 3)]
    loaded = storage.read_latest(spark, table)
    assert short(loaded) == short(spark.createDataFrame(want, STAGING_SCHEMA))

    jobs.refresh_claims(loaded, current, staging.current(spark, str(tmp_path)))
    jobs.load_batch(spark.createDataFrame([row("K9", 4)], STAGING_SCHEMA), table, None)
    before = storage.part_folders(spark, current)
    jobs.refresh_claims(storage.read_latest(spark, table), current, None)
    after = storage.part_folders(spark, current)
    assert len([p for p in after if after[p] != before.get(p)]) == 1
    assert short(storage.read_latest(spark, current)) == bag([("K7", "MEDICAL", 3), (None, "MEDICAL", 3), ("K9", "MEDICAL", 4)])
    versions = storage.committed_versions(spark, current)
    jobs.refresh_claims(storage.read_latest(spark, table), current, None)
    assert storage.committed_versions(spark, current) == versions


def test_a_large_load_takes_few_keys_at_a_time(spark, tmp_path, monkeypatch):
    table, key_counts = f"{tmp_path}/staging", []

    def change(old, new):
        key_counts.append(new.select(KEY).distinct().count())
        return upsert(old, new)

    def load(rows):
        storage.rewrite_touched(table, spark.createDataFrame(rows, STAGING_SCHEMA), KEY, STAGING_SCHEMA, change, spark.createDataFrame([], STAGING_SCHEMA))

    load([row(f"K{i}", 1) for i in range(300)] + [row(None, 1)])
    monkeypatch.setattr(storage, "BROADCAST_KEYS", 50)
    key_counts.clear()
    new = [row(f"K{i}", 2) for i in range(100, 400)] + [row("K150", 2), row(None, 2)]
    load(new)
    assert len(key_counts) < storage.KEY_PARTS and max(key_counts) <= 51 and sum(key_counts) == 301
    want = [row(f"K{i}", 1) for i in range(100)] + [row(None, 1)] + new
    assert short(storage.read_latest(spark, table)) == short(spark.createDataFrame(want, STAGING_SCHEMA))
    assert len(storage.committed_versions(spark, table)) == 2


def test_files_stay_in_place_when_stamped(spark):
    files = spark.createDataFrame([], LANDED_FILE_SCHEMA)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = intake.stamped_by_landing(files, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc))._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin [landed_at" in plan


def test_raw_to_current(spark, tmp_path):
    """K is replaced by the landed version, STAY keeps its row, LATE is newer than the mark, OLD is not."""
    tables(
        spark, tmp_path,
        [row("K", 4), row("K", 5), row("LATE", 5, "VISION"), row("OLD", 1, "VISION")],
        [row("K", 3, "DENTAL", CURRENT_COLUMNS), row("STAY", 2, "DENTAL", CURRENT_COLUMNS)],
    )
    claims = [{"ClaimID": "K", "claim_type": "pharmacy"}, {"claim_submission_id": "N", "ClaimType": "dental"}, {"claim_type": "no id"}]
    file = ("f", "any", "any", dt.date(2026, 3, 6), dt.datetime(2026, 3, 6, 9), json.dumps({"provider": "P", "fetched_at": "2026-03-06T08:00:00", "claims": claims}))
    spark.createDataFrame([file], LANDED_FILE_SCHEMA).write.parquet(f"{tmp_path}/landed_files.parquet")
    want = bag([("K", "PHARMACY", 6), ("N", "DENTAL", 6), ("LATE", "VISION", 5), ("STAY", "DENTAL", 2)])
    assert short(jobs.raw_to_current(spark, str(tmp_path))) == want
    kept = f"{tmp_path}/kept"
    assert short(jobs.raw_to_current(spark, str(tmp_path), tables_dir=kept)) == want
    again = jobs.raw_to_current(spark, str(tmp_path), tables_dir=kept)
    assert short(again) == want and again.count() == 4
    assert {r["_ingested_at"].hour for r in again.where(f"{KEY} in ('K', 'N')").collect()} == {16}
    assert len(storage.committed_versions(spark, f"{kept}/claim_submissions")) == 2


def test_streamed_staging_rows_keep_current_claims(spark, tmp_path):
    arrivals, table, checkpoint = f"{tmp_path}/arrivals", f"{tmp_path}/current", f"{tmp_path}/checkpoint"
    initial = spark.createDataFrame([row("A", 3, "DENTAL", CURRENT_COLUMNS), row("B", 3, "DENTAL", CURRENT_COLUMNS)], CURRENT_SCHEMA)
    for rows in ([row("A", 2), row("B", 4), row("C", 1)], [row("C", 2, "VISION"), row("C", 2, "VISION"), row("A", 5, "PHARMACY")]):
        spark.createDataFrame(rows, STAGING_SCHEMA).write.mode("append").parquet(arrivals)
        intake.run_current_claims(spark, intake.staging_stream(spark, arrivals), table, checkpoint, initial)
    assert short(storage.read_latest(spark, table, CURRENT_SCHEMA)) == bag([("A", "PHARMACY", 5), ("B", "MEDICAL", 4), ("C", "VISION", 2)])
