"""Batch jobs and streaming jobs: rewrites, restarts and incremental equivalence."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from claimflow import storage
from claimflow.operators.incremental import refresh_current
from claimflow.operators.versions import current_from_staging
from claimflow.plans import jobs
from claimflow.plans.staging import submissions
from claimflow.schemas import CLAIM_COLUMNS, CURRENT_COLUMNS, LANDED_FILE_SCHEMA
from claimflow.streaming import intake
from tests.conftest import bag


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def files_frame(spark, claims_by_file, day=dt.date(2026, 3, 1)):
    rows = []
    for i, claims in enumerate(claims_by_file):
        env = {"hospital": "HOSP", "api_version": "v2", "fetched_at": f"2026-03-01T0{i}:00:00", "claims": claims}
        rows.append((f"h/{i}.json", "hospital", "HOSP", day, dt.datetime(2026, 3, 1, i, 5), json.dumps(env)))
    return spark.createDataFrame(rows, LANDED_FILE_SCHEMA)


def test_rerun_replaces_the_whole_date(spark):
    # Made-up claims.
    a = {"claim_submission_id": "A", "claim_type": "medical"}
    b = {"claim_submission_id": "B", "claim_type": "dental"}
    src = fresh("landed")
    out = fresh("normalised")
    files_frame(spark, [[a, b]]).write.mode("overwrite").parquet(src)
    first, counts = jobs.normalise_source_date(spark, src, out, "2026-03-01", "2026-03-02T00:30:00Z")
    assert sorted(r.claim_type for r in first.collect()) == ["DENTAL", "MEDICAL"]
    assert counts["rows_written"] == 2 and counts["files_read"] == 1
    files_frame(spark, [[a]]).write.mode("overwrite").parquet(src)
    again, _ = jobs.normalise_source_date(spark, src, out, "2026-03-01", "2026-03-02T00:30:00Z")
    assert [r.claim_type for r in again.collect()] == ["MEDICAL"]
    assert again.columns == CLAIM_COLUMNS


def test_refresh_run_by_run_equals_rebuild(spark, data_dir):
    rows = submissions(spark, f"{data_dir}/sf0.01")
    cut = dt.datetime(2026, 3, 4, 12, 30, tzinfo=dt.timezone.utc)
    earlier = current_from_staging(rows.where(F.col("_ingested_at") <= F.lit(cut)))
    stepwise = refresh_current(rows, earlier).collect()
    assert bag(stepwise) == bag(current_from_staging(rows).collect())


def test_streaming_intake_restarts_from_checkpoint(spark):
    a1 = {"claim_submission_id": "A", "claim_type": "medical", "total_billed_amount_usd": 1}
    a2 = {"claim_submission_id": "A", "claim_type": "vision", "total_billed_amount_usd": 2}
    b = {"claim_submission_id": "B", "claim_type": "dental"}
    work = fresh("stream")
    arrivals = f"{work}/arrivals"
    files = files_frame(spark, [[a1, b], [a2]])
    files.where("path = 'h/0.json'").write.parquet(arrivals)

    def run():
        intake.run_intake(spark, intake.landed_file_stream(spark, arrivals), f"{work}/staging", f"{work}/current", f"{work}/ckpt")

    run()
    first = {r.claim_submission_id: r for r in storage.read_latest(spark, f"{work}/current").collect()}
    assert first["A"].claim_type == "MEDICAL"
    versions_before = len(storage.committed_versions(spark, f"{work}/current"))
    run()  # nothing new: no micro-batch, no new version
    assert len(storage.committed_versions(spark, f"{work}/current")) == versions_before
    files.where("path = 'h/1.json'").write.mode("append").parquet(arrivals)
    run()
    final = {r.claim_submission_id: r for r in storage.read_latest(spark, f"{work}/current").collect()}
    assert final["A"].claim_type == "VISION" and final["B"].claim_type == "DENTAL"
    assert final["A"]._ingested_at > first["A"]._ingested_at
    staged = storage.read_latest(spark, f"{work}/staging").collect()
    assert sorted(r.claim_submission_id for r in staged) == ["A", "B"]


def test_latest_landed_file_wins_within_a_batch(spark):
    early = {"claim_submission_id": "K", "claim_type": "medical"}
    late = {"claim_submission_id": "K", "claim_type": "dental"}
    files = files_frame(spark, [[early], [late]])
    # The later-landed file carries an older fetch time, as a late landing does.
    rows = intake.stamped_by_landing(files, dt.datetime(2026, 3, 2, 0, 30, tzinfo=dt.timezone.utc))
    winner = current_from_staging(rows.select(*rows.columns)).collect()
    assert [r.claim_type for r in winner] == ["DENTAL"]


def test_streaming_normalise_append_matches_batch(spark, data_dir):
    work = fresh("append")
    src = f"{work}/landed"
    spark.read.parquet(f"{data_dir}/sf0.01/landed_files.parquet").write.parquet(src)
    intake.run_normalise_append(spark, intake.landed_file_stream(spark, src), f"{work}/out", f"{work}/ckpt")
    intake.run_normalise_append(spark, intake.landed_file_stream(spark, src), f"{work}/out", f"{work}/ckpt")
    streamed = spark.read.parquet(f"{work}/out").select(*[c for c in CLAIM_COLUMNS if c not in ("date_submitted", "_ingested_at")])
    from claimflow.operators.normalise import normalise_claims
    from claimflow.sources.raw_zone import landed_claims
    batch = normalise_claims(landed_claims(spark.read.parquet(src), keep=()), "2026-03-08T00:30:00Z").select(*streamed.columns)
    assert bag(streamed.collect()) == bag(batch.collect())
    assert CURRENT_COLUMNS[-1] == "rn"
