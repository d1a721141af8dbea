"""Incremental intake as restartable Structured Streaming jobs.

Sources are folders that only ever gain files (the raw zone, a staging
table's appends); the file source tracks what it has read in the query's
checkpoint, so a restart reads only new files.  Each job runs with
``trigger(availableNow=True)`` by default: it processes what has arrived
and stops, which suits a four-hourly schedule.

``foreachBatch`` is at-least-once, so every batch is made idempotent: the
stamp of a batch is stored under its batch id and reused on replay, and
tables are published as new versions computed from the previous version,
which a replay recomputes identically.
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow import storage
from claimflow.operators.normalise import normalise_claims
from claimflow.operators.upsert import delete_by_key
from claimflow.operators.versions import latest_per_key
from claimflow.plans.jobs import load_batch, refresh_claims
from claimflow.plans.params import max_timestamp, next_run_stamp
from claimflow.schemas import (
    CURRENT_COLUMNS,
    CURRENT_SCHEMA,
    KEY,
    LANDED_FILE_SCHEMA,
    STAGING_COLUMNS,
    STAGING_SCHEMA,
)
from claimflow.sources.raw_zone import explode_claims, parse_envelopes
from claimflow.sources.tables import as_staging, broadcast_if_small

_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def landed_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files arriving in a Parquet folder, as a stream."""
    reader = spark.readStream.schema(LANDED_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def staging_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Staging rows arriving in a Parquet folder, as a stream."""
    reader = spark.readStream.schema(STAGING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _micros(ts) -> int:
    return (ts - _EPOCH) // _dt.timedelta(microseconds=1)


def batch_stamp(spark: SparkSession, state_dir: str, batch_id: int, floor: _dt.datetime | None) -> _dt.datetime:
    """The stamp of micro-batch ``batch_id``: stored once, reused on replay.

    A new stamp is the first four-hourly run stamp after ``floor`` and after
    every earlier batch's stamp, so stamps strictly increase.
    """
    path = f"{state_dir}/stamps/batch_id={batch_id:012d}"
    if storage.exists(spark, f"{path}/_SUCCESS"):
        micros = spark.read.parquet(path).first()["stamp_micros"]
        return _EPOCH + _dt.timedelta(microseconds=micros)
    prior = None
    if storage.exists(spark, f"{state_dir}/stamps"):
        prior = spark.read.parquet(f"{state_dir}/stamps").agg(F.max("stamp_micros")).first()[0]
    after = floor
    if prior is not None:
        prev = _EPOCH + _dt.timedelta(microseconds=prior)
        after = prev if after is None or prev > after else after
    stamp = next_run_stamp(after)
    spark.createDataFrame([(batch_id, _micros(stamp))], "batch_id bigint, stamp_micros bigint").write.mode(
        "overwrite"
    ).parquet(path)
    return stamp


def stamped_by_landing(files: DataFrame, base: _dt.datetime) -> DataFrame:
    """Normalise a micro-batch's files with stamps in landing order.

    The batch stamp is ``base``; files landed later in the batch get a stamp
    later by one microsecond per distinct landing time, so a claim from a
    later-landed file wins over the same key from an earlier one.  The batch's
    distinct landing times are ranked within their hour, after the count of
    all earlier hours, so no task ranks the times of a whole first run.  The
    ranks are sent to the files, whose contents are far larger.
    """
    times = files.select("landed_at", F.date_trunc("hour", "landed_at").alias("hour")).distinct()
    hours = times.groupBy("hour").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("hour").orderBy("landed_at"))
    ranks = times.withColumn("place", place).join(hours.select("hour", before.alias("before")), "hour")
    ranks = ranks.select("landed_at", (F.col("before") + F.col("place") - 1).alias("_rank"))
    ranked = files.select("path", "landed_at", "content").join(
        broadcast_if_small(ranks, storage.BROADCAST_KEYS), "landed_at"
    )
    claims = explode_claims(parse_envelopes(ranked), keep=("_rank",))
    stamp = F.timestamp_micros(F.lit(_micros(base)) + F.col("_rank"))
    return normalise_claims(claims.withColumn("_stamp", stamp), F.col("_stamp"), keep_lineage=True)


def run_intake(
    spark: SparkSession,
    source: DataFrame,
    staging_table: str,
    current_table: str,
    checkpoint_dir: str,
    initial_staging: DataFrame | None = None,
    initial_current: DataFrame | None = None,
    available_now: bool = True,
):
    """Fold newly landed files into the staging and current tables.

    Per micro-batch: normalise the batch's files with the batch's stamps,
    upsert into staging, refresh current claims, publishing each table as a
    new version.  Both tables are cut into parts by claim id, and only parts
    that hold a claim of the batch are written.  ``initial_*`` seed the tables
    on the first run.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        staged, cur = initial_staging, initial_current
        staged = as_staging(staged) if staged is not None else sp.createDataFrame([], STAGING_SCHEMA)
        cur = cur.select(*CURRENT_COLUMNS) if cur is not None else sp.createDataFrame([], CURRENT_SCHEMA)
        before = [(batch, "landed_at")]
        if storage.latest_version(sp, current_table) is None:
            # Later stamps follow the stored ones, without a look at the tables.
            before += [(staged, "_ingested_at"), (cur, "_ingested_at")]
        stamp = batch_stamp(sp, checkpoint_dir, batch_id, max_timestamp(*before))
        new_rows = stamped_by_landing(batch, stamp).persist()
        try:
            load_batch(new_rows, staging_table, staged)
        finally:
            new_rows.unpersist()
        refresh_claims(storage.read_parts(sp, staging_table, STAGING_SCHEMA), current_table, cur)

    writer = source.writeStream.foreachBatch(fold).option("checkpointLocation", f"{checkpoint_dir}/query")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="4 hours")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_normalise_append(spark: SparkSession, source: DataFrame, table: str, checkpoint_dir: str, available_now: bool = True):
    """Append the normalised claims of newly landed files to ``table``.

    The Parquet file sink commits each micro-batch exactly once through its
    own log, so a replayed batch writes no duplicates.  Rows are stamped with
    the micro-batch's timestamp, which the checkpoint records and a replay
    reuses.
    """
    claims = explode_claims(parse_envelopes(source), keep=())
    normalised = normalise_claims(claims, F.current_timestamp())
    writer = (
        normalised.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", f"{checkpoint_dir}/query")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="4 hours")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_source_counts(spark: SparkSession, source: DataFrame, table: str, checkpoint_dir: str, available_now: bool = True):
    """Running per-source counts of normalised claims, kept in checkpointed state.

    The aggregation state lives in the checkpoint's state store, so a
    restart continues the totals; each micro-batch publishes the complete,
    small table of counts as a new version.
    """
    claims = explode_claims(parse_envelopes(source), keep=())
    normalised = normalise_claims(claims, F.lit("1970-01-01 00:00:00Z"))
    counts = normalised.groupBy("source_system").agg(F.count(F.lit(1)).cast("bigint").alias("n_claims"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        storage.publish(batch.coalesce(1), table)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{checkpoint_dir}/query")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="4 hours")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def merge_latest(current: DataFrame, rows: DataFrame) -> DataFrame:
    """Current claims after taking each key's first version over both inputs.

    Only the keys the rows carry are recomputed; other rows pass unchanged.
    Idempotent: merging the same rows again changes nothing.
    """
    fresh = as_staging(rows)
    keys = broadcast_if_small(fresh.select(KEY).distinct(), storage.BROADCAST_KEYS)
    touched = current.select(*STAGING_COLUMNS).join(keys, KEY, "left_semi")
    merged = latest_per_key(touched.unionByName(fresh))
    kept = delete_by_key(current.select(*CURRENT_COLUMNS), fresh)
    return kept.unionByName(merged.select(*CURRENT_COLUMNS))


def run_current_claims(
    spark: SparkSession, source: DataFrame, current_table: str, checkpoint_dir: str,
    initial_current: DataFrame | None = None, available_now: bool = True,
):
    """Maintain the current-claims table from staging rows read as a stream."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        cur = initial_current.select(*CURRENT_COLUMNS) if initial_current is not None else batch.sparkSession.createDataFrame([], CURRENT_SCHEMA)
        storage.rewrite_touched(current_table, batch, KEY, CURRENT_SCHEMA, merge_latest, cur)

    writer = source.writeStream.foreachBatch(fold).option("checkpointLocation", f"{checkpoint_dir}/query")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="4 hours")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
