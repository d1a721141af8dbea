"""Keeping the raw zone small and rebuilding the tables from it.

The raw zone is the only complete record of what was received.  Compaction
turns its many small files into few large ones without changing a value;
restoring makes both claim tables anew from the raw zone and the ids that were
supplied later, as after the loss of the warehouse.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import storage
from claimflow.operators.normalise import normalise_claims, resolved_id
from claimflow.operators.versions import current_from_staging
from claimflow.plans.raw_zone import file_status, landed_files, with_supplied_ids
from claimflow.schemas import CURRENT_COLUMNS, CURRENT_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA
from claimflow.sources.raw_zone import explode_claims, parse_envelopes
from claimflow.sources.tables import read_table

log = logging.getLogger("claimflow")

FILE_COLUMNS = ["path", "feed", "source_name", "landed_date", "landed_at", "content"]
FILE_SCHEMA = "path string, feed string, source_name string, landed_date date, landed_at timestamp, content string"


def one_line(content):
    """A JSON document on one line: outside of texts a line break is only a space, and inside none can stand."""
    return F.regexp_replace(content, "[\r\n]+", " ")


def compact_raw_zone(spark: SparkSession, root: str, compact_dir: str | None = None) -> DataFrame:
    """Merge the raw files of each landed date into few large ones, and read them back.

    ``compact_dir`` gains the files that it does not hold yet, so compacting
    again changes nothing.  The originals are only read; they may go once this
    returns.  Files that are no JSON object are left out and listed, with the
    reason, under ``left_out``.
    """
    target = compact_dir or storage.new_work_dir(spark, "compact_raw_zone")
    files = landed_files(spark, root)
    if storage.exists(spark, f"{target}/files"):
        known = spark.read.schema(FILE_SCHEMA).parquet(f"{target}/files").select("path")
        files = files.join(known, "path", "left_anti")
    parsed = parse_envelopes(files)
    merged = parsed.where("is_object").select(*FILE_COLUMNS[:-1], one_line(F.col("content")).alias("content"))
    # Evened out by date: neither a file for each task nor one task for a busy day.
    merged.hint("rebalance", F.col("landed_date")).write.mode("append").partitionBy("landed_date").parquet(f"{target}/files")
    left_out = parsed.where("not is_object").select("path", file_status().alias("reason"))
    left_out.write.mode("overwrite").parquet(f"{target}/left_out")
    return spark.read.schema(FILE_SCHEMA).parquet(f"{target}/files").select(*FILE_COLUMNS)


def restored_claims(files: DataFrame, fixes: DataFrame) -> DataFrame:
    """Every landed claim with an id of its own or one supplied later, stamped with its file's landing time."""
    elements = explode_claims(parse_envelopes(files), keep=("path", "landed_at"))
    return normalise_claims(with_supplied_ids(elements, fixes), F.col("landed_at"), keep_lineage=True)


def restore_from_raw(spark: SparkSession, root: str, tables_dir: str | None = None) -> DataFrame:
    """Rebuild the staging and current-claims tables from the raw zone and the supplied ids.

    Versions keep the order in which their files landed.  Both tables are
    written beside the existing ones; ``restored_tables`` finds them only once
    both are complete.  Unreadable files and claims still without an id do not
    stop the job: they are listed under ``unreadable`` and ``unkeyed`` of the
    same folder.  Returns the current claims.
    """
    tables = tables_dir or storage.new_work_dir(spark, "restored")
    work = storage.new_work_dir(spark, "restore_from_raw") if tables_dir is None else f"{tables}/{storage.run_name()}"
    files, fixes = landed_files(spark, root), read_table(spark, root, "quarantine_fixes")

    restored_claims(files, fixes).write.parquet(f"{work}/claim_submissions")
    staging = spark.read.schema(STAGING_SCHEMA).parquet(f"{work}/claim_submissions").select(*STAGING_COLUMNS)
    current_from_staging(staging).write.parquet(f"{work}/current_claims")

    parsed = parse_envelopes(files)
    parsed.where("not is_object").select("path", file_status().alias("reason")).write.parquet(f"{work}/unreadable")
    unkeyed = with_supplied_ids(explode_claims(parsed), fixes).where(F.col("claim").isNotNull() & resolved_id().isNull())
    unkeyed.select("path", "position").write.parquet(f"{work}/unkeyed")
    storage.publish(spark.createDataFrame([(work,)], "folder string"), f"{tables}/restores")
    log.info("restored %s", work)
    return restored_tables(spark, tables)[1]


def restored_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The staging and current-claims tables of the last complete restore."""
    folder = storage.read_latest(spark, f"{tables_dir}/restores").first()["folder"]
    staging = spark.read.schema(STAGING_SCHEMA).parquet(f"{folder}/claim_submissions")
    current = spark.read.schema(CURRENT_SCHEMA).parquet(f"{folder}/current_claims")
    return staging.select(*STAGING_COLUMNS), current.select(*CURRENT_COLUMNS)
