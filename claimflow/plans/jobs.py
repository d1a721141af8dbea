"""The intake's batch jobs: daily normalisation, backfill, end-to-end runs.

Each job writes its outputs (normalised Parquet, staging and current tables)
and returns what it wrote, read back, so callers see exactly the files.
"""

from functools import reduce
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimflow import storage
from claimflow.operators.incremental import fold_in, newer_than_mark, refresh_current
from claimflow.operators.normalise import normalise_claims
from claimflow.operators.paging import PAGE_SIZE
from claimflow.operators.upsert import upsert
from claimflow.plans import responses as response_plans
from claimflow.plans.params import as_date, day_stamp, latest_landed_date, max_timestamp, next_run_stamp
from claimflow.schemas import CLAIM_COLUMNS, CLAIM_SCHEMA, CURRENT_COLUMNS, CURRENT_SCHEMA, KEY, STAGING_COLUMNS, STAGING_SCHEMA
from claimflow.sources.raw_zone import envelope_field, explode_claims, for_landed_date, parse_envelopes, read_raw_zone
from claimflow.sources.tables import as_staging, read_table, table_path

log = logging.getLogger("claimflow")


def write_normalised(normalised: DataFrame, output_root: str, landed_date) -> str:
    """Write one date's normalised claims under ``output_root/<date>`` by claim type.

    A static overwrite: the whole date folder is replaced, so a claim type
    missing from a rerun disappears.  Rows are spread over write tasks by
    the upstream scan, never funnelled through five claim-type tasks.
    """
    day = as_date(landed_date).isoformat()
    path = f"{output_root.rstrip('/')}/{day}"
    (
        normalised.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("claim_type")
        .parquet(path)
    )
    return path


def read_normalised(spark: SparkSession, path: str, columns=CLAIM_COLUMNS) -> DataFrame:
    """Read a normalised date folder back, the claim_type partition restored in place."""
    schema = CLAIM_SCHEMA if columns == CLAIM_COLUMNS else STAGING_SCHEMA
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*columns)


def normalise_files(spark: SparkSession, files: DataFrame, landed_date, output_root: str, run_ts, keep_lineage=False):
    """Normalise one date's landed files, write them, and observe the counts.

    The counts (files read and unreadable, claims seen and dropped, rows
    written) are observed on the write itself: the raw files are scanned
    once, with no separate counting job.
    """
    files_obs = Observation("files")
    rows_obs = Observation("rows")
    parsed = parse_envelopes(for_landed_date(files, landed_date))
    claims = envelope_field("claims")
    lost = F.size(F.filter(claims, lambda c: c.isNull() | F.coalesce(c["claim_submission_id"], c["ClaimID"]).isNull()))
    parsed = parsed.observe(
        files_obs,
        F.count(F.lit(1)).alias("files_read"),
        F.count(F.when(~F.col("is_object"), 1)).alias("files_unreadable"),
        F.coalesce(F.sum(F.when(F.col("is_object"), F.coalesce(F.size(claims), F.lit(0)))), F.lit(0)).alias("claims_seen"),
        F.coalesce(F.sum(F.when(F.col("is_object") & claims.isNotNull(), lost)), F.lit(0)).alias("claims_dropped"),
    )
    normalised = normalise_claims(explode_claims(parsed), run_ts, keep_lineage).observe(
        rows_obs, F.count(F.lit(1)).alias("rows_written")
    )
    path = write_normalised(normalised, output_root, landed_date)
    counts = {**files_obs.get, **rows_obs.get}
    log.info("normalised %s: %s -> %s", landed_date, counts, path)
    return path, counts


def normalise_source_date(
    spark: SparkSession, landed_files_path: str, output_root: str, landed_date, run_ts
) -> tuple[DataFrame, dict]:
    """The daily normalisation job for one landed date.

    Reads every feed and source of ``landed_date`` with the fixed envelope
    schema, writes Parquet under ``output_root/<date>`` partitioned by claim
    type (replacing the date), and returns the rows read back with the
    observed counts.
    """
    files = spark.read.parquet(landed_files_path)
    path, counts = normalise_files(spark, files, landed_date, output_root, run_ts)
    return read_normalised(spark, path), counts


def _day_and_stamp(files: DataFrame, landed_date, run_ts):
    day = landed_date or latest_landed_date(files)
    return day, (run_ts if run_ts is not None else day_stamp(day))


def normalise_source_date_query(spark: SparkSession, root: str, landed_date=None, run_ts=None, output_root=None) -> DataFrame:
    """The daily normalisation job over ``root``'s landed files (latest date by default)."""
    files = read_table(spark, root, "landed_files")
    day, stamp = _day_and_stamp(files, landed_date, run_ts)
    out = output_root or storage.new_work_dir(spark, "normalised")
    df, _ = normalise_source_date(spark, table_path(root, "landed_files"), out, day, stamp)
    return df


def write_normalised_parquet(spark: SparkSession, root: str, landed_date=None, run_ts=None, output_root=None) -> DataFrame:
    """Write one date's normalised claims by claim type and read the folder back."""
    return normalise_source_date_query(spark, root, landed_date, run_ts, output_root)


def rows_written_count(spark: SparkSession, root: str, landed_date=None, run_ts=None, output_root=None) -> DataFrame:
    """The number of rows a normalisation run writes, observed on the write."""
    files = read_table(spark, root, "landed_files")
    day, stamp = _day_and_stamp(files, landed_date, run_ts)
    out = output_root or storage.new_work_dir(spark, "normalised")
    _, counts = normalise_files(spark, files, day, out, stamp)
    return spark.createDataFrame([(int(counts["rows_written"]),)], "rows_written bigint")


def backfill_source_dates(spark: SparkSession, root: str, first_date=None, last_date=None, output_root=None) -> DataFrame:
    """Normalise every landed date in ``[first_date, last_date]`` that has files.

    Each date gets its own stamp (the run closing that day, increasing with
    the date) and its own replaced output folder.  Defaults cover every
    landed date.
    """
    files = read_table(spark, root, "landed_files")
    bounds = files.agg(F.min("landed_date"), F.max("landed_date")).first()
    first = as_date(first_date) if first_date else bounds[0]
    last = as_date(last_date) if last_date else bounds[1]
    out = output_root or storage.new_work_dir(spark, "normalised")
    if first is None:
        return spark.createDataFrame([], CLAIM_SCHEMA)
    in_range = files.where(F.col("landed_date").between(F.lit(first), F.lit(last)))
    dates = sorted(r[0] for r in in_range.select("landed_date").distinct().collect())
    paths = [normalise_files(spark, files, d, out, day_stamp(d))[0] for d in dates]
    if not paths:
        return spark.createDataFrame([], CLAIM_SCHEMA)
    frames = [read_normalised(spark, p) for p in paths]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def refresh_tables(spark: SparkSession, batch: DataFrame, staging: DataFrame, current: DataFrame, work: str, tables: str | None = None):
    """Upsert a batch into staging, then refresh current claims; publish both.

    Each table is published as a new committed version and read back before
    the next step, which cuts the lineage between the two shuffles.  With a
    ``tables`` folder, both tables live on there from run to run, cut into
    parts by claim id, and a run rewrites only the parts that hold its claims;
    ``staging`` and ``current`` are where the first run begins.
    """
    if tables is not None:
        load_batch(batch, f"{tables}/claim_submissions", staging)
        staged = storage.read_parts(spark, f"{tables}/claim_submissions", STAGING_SCHEMA)
        refresh_claims(staged, f"{tables}/current_claims", current)
        return staged, storage.read_parts(spark, f"{tables}/current_claims", CURRENT_SCHEMA)
    staging_path = storage.publish(upsert(staging, batch), f"{work}/claim_submissions")
    new_staging = spark.read.schema(STAGING_SCHEMA).parquet(staging_path).select(*STAGING_COLUMNS)
    current_path = storage.publish(refresh_current(new_staging, current), f"{work}/current_claims")
    return new_staging, spark.read.schema(CURRENT_SCHEMA).parquet(current_path).select(*CURRENT_COLUMNS)


def load_batch(batch: DataFrame, table: str, initial: DataFrame) -> None:
    """Replace every staged row of the batch's claims, in the parts of the table that hold them."""
    storage.rewrite_touched(table, batch, KEY, STAGING_SCHEMA, upsert, initial)


def refresh_claims(staging: DataFrame, table: str, initial: DataFrame) -> None:
    """Fold staged rows newer than the table's mark into current claims, in the parts that hold them."""
    current = storage.read_latest(staging.sparkSession, table, CURRENT_SCHEMA)
    new_rows = newer_than_mark(staging, initial if current is None else current)
    storage.rewrite_touched(table, new_rows, KEY, CURRENT_SCHEMA, fold_in, initial)


def raw_to_current(
    spark: SparkSession, root: str, landed_date=None, run_ts=None, work_dir=None, tables_dir: str | None = None
) -> DataFrame:
    """End to end for one landed date: normalise, upsert into staging, refresh current.

    With ``tables_dir``, the staging and current tables live on there from run
    to run, and a run rewrites only the parts that hold its claims.
    The run stamp defaults to the first four-hourly stamp after every stamp
    already present, so the batch is newer than the current table's mark.
    """
    files = read_table(spark, root, "landed_files")
    staging = as_staging(read_table(spark, root, "claim_submissions"))
    current = read_table(spark, root, "current_claims").select(*CURRENT_COLUMNS)
    day = landed_date or latest_landed_date(files)
    if tables_dir is not None:
        staging = storage.read_latest(spark, f"{tables_dir}/claim_submissions", STAGING_SCHEMA) or staging
        current = storage.read_latest(spark, f"{tables_dir}/current_claims", CURRENT_SCHEMA) or current
    if run_ts is None:
        latest = max_timestamp((staging, "_ingested_at"), (current, "_ingested_at"), (files, "landed_at"))
        run_ts = next_run_stamp(latest)
    work = work_dir or storage.new_work_dir(spark, "raw_to_current")
    path, _ = normalise_files(spark, files, day, f"{work}/normalised", run_ts, keep_lineage=True)
    batch = read_normalised(spark, path, STAGING_COLUMNS)
    _, refreshed = refresh_tables(spark, batch, staging, current, work, tables_dir)
    return refreshed


def normalise_raw_zone(spark: SparkSession, raw: DataFrame, output_root: str, run_ts, columns=CLAIM_COLUMNS) -> DataFrame:
    """Normalise every date of a raw zone into its own folder and read all of them back."""
    keep_lineage = columns != CLAIM_COLUMNS
    days = sorted(r[0] for r in raw.select("landed_date").distinct().collect())
    paths = [normalise_files(spark, raw, d, output_root, run_ts, keep_lineage)[0] for d in days]
    none = spark.createDataFrame([], CLAIM_SCHEMA if not keep_lineage else STAGING_SCHEMA).select(*columns)
    return reduce(DataFrame.unionByName, [read_normalised(spark, p, columns) for p in paths], none)


def land_and_normalise(
    spark: SparkSession, root: str, run_ts=None, work_dir=None, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Land captured responses as JSON files and normalise every landed date from them.

    The run stamp defaults to the first four-hourly one after the last capture.
    """
    work = work_dir or storage.new_work_dir(spark, "land_and_normalise")
    response_plans.write_envelopes(spark, root, f"{work}/raw_zone", page_size)
    if run_ts is None:
        run_ts = next_run_stamp(max_timestamp((read_table(spark, root, "api_responses"), "fetched_at")))
    return normalise_raw_zone(spark, read_raw_zone(spark, f"{work}/raw_zone"), f"{work}/normalised", run_ts)


def intake_run(spark: SparkSession, root: str, run_ts=None, work_dir=None) -> DataFrame:
    """One scheduled four-hourly run, from captured responses to current claims.

    Lands the captured responses in a raw zone, normalises every date that
    landed there, upserts staging and refreshes current claims; returns the
    refreshed current table.
    """
    work = work_dir or storage.new_work_dir(spark, "intake_run")
    response_plans.fetch_and_land(spark, root, work_dir=f"{work}/ingest")
    raw = read_raw_zone(spark, f"{work}/ingest/raw_zone")
    staging = as_staging(read_table(spark, root, "claim_submissions"))
    current = read_table(spark, root, "current_claims").select(*CURRENT_COLUMNS)
    if raw.isEmpty():
        return current
    if run_ts is None:
        latest = max_timestamp((staging, "_ingested_at"), (current, "_ingested_at"), (raw, "fetched_at"))
        run_ts = next_run_stamp(latest)
    batch = normalise_raw_zone(spark, raw, f"{work}/normalised", run_ts, STAGING_COLUMNS)
    _, refreshed = refresh_tables(spark, batch, staging, current, work)
    return refreshed
