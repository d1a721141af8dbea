"""Queries over the staging submissions table and the current-claims table.

Keys match exactly: case, spaces and '' all count.  The only shuffles are
on the claim id; top-1 per key pre-aggregates before the exchange, and the
per-group reports aggregate map-side.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimflow import storage
from claimflow.functions.codes import short_code_count, split_codes
from claimflow.functions.fields import iso_weekday
from claimflow.operators.as_of import as_of
from claimflow.operators.history import CONTENT, states, validity_intervals
from claimflow.operators.incremental import high_water_mark as mark_of, newer_than_mark as newer_rows, refresh_current
from claimflow.operators.normalise import normalise_claims, timestamp_literal
from claimflow.operators.upsert import append, batch_keys, delete_by_key as delete_rows, row_count, upsert
from claimflow.operators.versions import current_from_staging, number_versions
from claimflow.operators.quality_summaries import summarise_days, summary_of_range
from claimflow.plans.jobs import load_batch, refresh_claims
from claimflow.schemas import CLAIM_COLUMNS, CURRENT_COLUMNS, CURRENT_SCHEMA, INGESTED_AT, KEY, STAGING_COLUMNS, STAGING_SCHEMA, VALID_NETWORK_STATUSES
from claimflow.sources.raw_zone import landed_claims
from claimflow.sources.tables import as_staging, read_table

log = logging.getLogger("claimflow")


def submissions(spark: SparkSession, root: str) -> DataFrame:
    return as_staging(read_table(spark, root, "claim_submissions"))


def current(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "current_claims").select(*CURRENT_COLUMNS)


def batch(spark: SparkSession, root: str) -> DataFrame:
    return as_staging(read_table(spark, root, "normalised_batch"))


# ---------------------------------------------------------------- versions

def latest_per_claim(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every claim in the submissions table, rn = 1."""
    return current_from_staging(submissions(spark, root))


def staging_projection(spark: SparkSession, root: str) -> DataFrame:
    """Latest versions in the downstream shape: fourteen columns plus rn."""
    return latest_per_claim(spark, root).select(*CLAIM_COLUMNS, "rn")


def claim_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every staged row numbered oldest first within its key, with the key's count.

    The version number is the row's rank in the reverse of the version order
    (ascending with NULLs first), so the newest version has the highest
    number and exact duplicates get consecutive numbers.  Numbering is split
    across tasks even for the placeholder id, which holds a tenth of rows.
    """
    return number_versions(submissions(spark, root)).select(*STAGING_COLUMNS, "version", "n_versions")


def current_claims_as_of(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each claim's current version as it stood at time ``as_of``.

    Without ``as_of``, the midpoint of the table's stamp range.
    """
    rows = submissions(spark, root)
    if as_of is None:
        bounds = rows.agg(F.min(F.unix_micros(INGESTED_AT)), F.max(F.unix_micros(INGESTED_AT))).first()
        cutoff = F.timestamp_micros(F.lit((bounds[0] + bounds[1]) // 2)) if bounds[0] is not None else F.lit(None).cast("timestamp")
    else:
        cutoff = timestamp_literal(as_of)
    return current_from_staging(rows.where(F.col(INGESTED_AT) <= cutoff))


def claim_history(spark: SparkSession, root: str) -> DataFrame:
    """What was current of every claim from when to when, unchanged resubmissions merged."""
    return validity_intervals(submissions(spark, root))


def classify_resubmissions(spark: SparkSession, root: str) -> DataFrame:
    """Whether each landed claim is new, a plain resend or a correction of what was current when it was fetched."""
    compared = [c for c in CONTENT if c != "source_system"]
    files = landed_claims(read_table(spark, root, "landed_files"), keep=("path",))
    landed = normalise_claims(files, "1970-01-01T00:00:00Z", keep_lineage=True, keep=("path", "position")).where("_fetched_at is not null")
    claims = landed.select("path", "position", KEY, *compared, F.unix_micros("_fetched_at").alias("at"))
    versions = states(submissions(spark, root)).select(
        KEY, F.unix_micros(INGESTED_AT).alias("at"), F.struct(INGESTED_AT, *compared).alias("version")
    )
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"found.{c}")), F.lit(c)) for c in compared]))
    known = F.col("found").isNotNull()
    return as_of(claims, versions, KEY).select(
        "path", "position", KEY, F.col(f"found.{INGESTED_AT}").alias("prior_ingested_at"),
        F.when(~known, "new").when(F.size(changed) == 0, "resend").otherwise("correction").alias("change"),
        F.when(known, changed).alias("changed_columns"),
    )


def source_quality_summaries(spark: SparkSession, root: str, first_day=None, last_day=None, table_dir: str | None = None) -> DataFrame:
    """Rows, distinct claims and typical amounts per source over a range of days, from stored summaries.

    The summaries are written once, to ``table_dir``; any range is then
    answered from them without a look at the claims.
    """
    table = table_dir or storage.new_work_dir(spark, "quality_summaries")
    if storage.latest_version(spark, table) is None:
        storage.publish(summarise_days(submissions(spark, root)), table)
    return summary_of_range(storage.read_latest(spark, table), first_day, last_day)


def rebuild_current_claims(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """First, full build of the current-claims table from the whole staging table.

    The result is published as a new committed version of ``table_dir`` and
    read back, so readers see the previous table or this one.
    """
    table = table_dir or storage.new_work_dir(spark, "current_claims")
    path = storage.publish(current_from_staging(submissions(spark, root)), table)
    return spark.read.schema(CURRENT_SCHEMA).parquet(path).select(*CURRENT_COLUMNS)


# ---------------------------------------------------------------- loads

def delete_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows whose claim id the incoming batch does not carry."""
    return delete_rows(submissions(spark, root), batch(spark, root))


def load_staging_batch(spark: SparkSession, root: str, table_dir: str | None = None) -> tuple[DataFrame, int]:
    """Load the batch into staging, replacing every staged row of its keys.

    The new staging table is published atomically as a new version.  Returns
    it with the number of rows loaded, duplicates included.  A ``table_dir``
    holds the table from load to load, cut into parts by claim id: a load
    then rewrites only the parts that hold its claims.
    """
    if table_dir is not None:
        load_batch(batch(spark, root), table_dir, submissions(spark, root))
        return storage.read_parts(spark, table_dir, STAGING_SCHEMA), batch(spark, root).count()
    table = storage.new_work_dir(spark, "claim_submissions")
    loaded = Observation("rows_loaded")
    incoming = batch(spark, root).observe(loaded, F.count(F.lit(1)).alias("rows_loaded"))
    path = storage.publish(upsert(submissions(spark, root), incoming), table)
    log.info("loaded %s rows into %s", loaded.get["rows_loaded"], path)
    return spark.read.schema(STAGING_SCHEMA).parquet(path).select(*STAGING_COLUMNS), loaded.get["rows_loaded"]


def upsert_staging_batch(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The staging table once the batch has replaced every staged row of its keys."""
    return load_staging_batch(spark, root, table_dir)[0]


def append_staging_load(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Bulk-append the batch to staging with no key check.

    Only the batch is written, as new files in ``table_dir``; the staged files
    stay as they are, and both are read as one table.
    """
    table = table_dir or storage.new_work_dir(spark, "claim_submissions_appended")
    batch(spark, root).write.mode("append").parquet(table)
    appended = spark.read.schema(STAGING_SCHEMA).parquet(table)
    return submissions(spark, root).unionByName(appended.select(*STAGING_COLUMNS))


def read_parquet_batch(spark: SparkSession, root: str) -> DataFrame:
    """The normalised batch in the staging table's column order and types."""
    return batch(spark, root)


def load_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows the batch brings in, duplicates and repeated keys included."""
    return row_count(batch(spark, root), "rows_loaded")


def upsert_effect_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows before, loaded, deleted and after, keys after and new keys of one load.

    Staged rows are first counted per key (map-side), then matched against
    the batch's distinct keys; the batch's row count is a scalar subquery.
    """
    target, incoming = submissions(spark, root), batch(spark, root)
    staged = target.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    keys = batch_keys(incoming).withColumn("in_batch", F.lit(True))
    per_key = staged.join(keys, KEY, "full_outer")
    rows_loaded = row_count(incoming, "rows_loaded").scalar()
    stats = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum(F.when(F.col("in_batch"), F.col("n"))), F.lit(0)).alias("rows_deleted"),
        F.count(F.when(F.col("in_batch") & F.col("n").isNull(), 1)).alias("new_keys"),
        F.count(F.lit(1)).alias("keys_after"),
    )
    return stats.select(
        F.col("rows_before").cast("bigint"),
        rows_loaded.cast("bigint").alias("rows_loaded"),
        F.col("rows_deleted").cast("bigint"),
        (F.col("rows_before") - F.col("rows_deleted") + rows_loaded).cast("bigint").alias("rows_after"),
        F.col("keys_after").cast("bigint"),
        F.col("new_keys").cast("bigint"),
    )


# ---------------------------------------------------------------- incremental

def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """The newest ingestion time already in the current-claims table."""
    return mark_of(current(spark, root))


def newer_than_mark(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows strictly newer than the current table's mark, globally."""
    return newer_rows(submissions(spark, root), current(spark, root))


def refresh_current_claims(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Fold staged rows newer than the mark into current claims, by claim id.

    Published as a new committed version.  A ``table_dir`` holds the table
    from run to run, cut into parts by claim id: a run then rewrites only the
    parts that hold new versions.
    """
    if table_dir is not None:
        refresh_claims(submissions(spark, root), table_dir, current(spark, root))
        return storage.read_parts(spark, table_dir, CURRENT_SCHEMA)
    path = storage.publish(refresh_current(submissions(spark, root), current(spark, root)), storage.new_work_dir(spark, "current_claims"))
    return spark.read.schema(CURRENT_SCHEMA).parquet(path).select(*CURRENT_COLUMNS)


def changed_claims_since_mark(spark: SparkSession, root: str) -> DataFrame:
    """Claims the next refresh adds (new) or replaces (updated), with their newest stamp."""
    cur = current(spark, root)
    changed = newer_rows(submissions(spark, root), cur).groupBy(KEY).agg(F.max(INGESTED_AT).alias("new_ingested_at"))
    known = cur.select(KEY, F.lit(True).alias("_known"))
    return changed.join(known, KEY, "left").select(
        KEY,
        F.when(F.col("_known"), F.lit("updated")).otherwise(F.lit("new")).alias("change"),
        "new_ingested_at",
    )


# ---------------------------------------------------------------- reports

def duplicate_submissions_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and repeated submissions per source and UTC ISO weekday.

    Two map-side aggregations: first per (source, weekday, key, stamp), then
    per (source, weekday); a hot key collapses to one row per stamp early.
    """
    rows = submissions(spark, root).select("source_system", iso_weekday(F.col(INGESTED_AT)).alias("iso_weekday"), KEY, INGESTED_AT)
    pairs = rows.groupBy("source_system", "iso_weekday", KEY, INGESTED_AT).agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("source_system", "iso_weekday").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("n_duplicates"),
    )


def network_status_audit(spark: SparkSession, root: str) -> DataFrame:
    """Staged network statuses outside the declared valid list, rows and keys."""
    rows = submissions(spark, root).where(~F.col("network_status").isin(VALID_NETWORK_STATUSES))
    per_key = rows.groupBy("network_status", KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("network_status").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.col(KEY)).cast("bigint").alias("n_keys"),
    )


def current_claim_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per claim type: current claims, missing dates and amounts, billed total."""
    return current(spark, root).groupBy("claim_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_claims"),
        F.count(F.when(F.col("date_of_service").isNull(), 1)).cast("bigint").alias("n_null_date"),
        F.count(F.when(F.col("total_billed_amount_usd").isNull(), 1)).cast("bigint").alias("n_null_amount"),
        F.sum("total_billed_amount_usd").cast("decimal(22,2)").alias("billed_total"),
    )


def possible_duplicate_claims(spark: SparkSession, root: str) -> DataFrame:
    """Services that several current claims bill: same member, provider and date under different ids."""
    service = ["member_id", "provider_npi", "date_of_service"]
    billed = current(spark, root).where("member_id <> '' and provider_npi <> '' and date_of_service is not null")
    return billed.groupBy(*service).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_claims"),
        F.sort_array(F.collect_list(KEY)).alias("claim_ids"),
        F.size(F.collect_set("source_system")).cast("bigint").alias("n_sources"),
        F.sum("total_billed_amount_usd").cast("decimal(22,2)").alias("billed_total"),
    ).where("n_claims >= 2")


def current_claims_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per source system: current claims, billed total and newest ingestion time."""
    return current(spark, root).groupBy("source_system").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_claims"),
        F.sum("total_billed_amount_usd").cast("decimal(22,2)").alias("billed_total"),
        F.max(INGESTED_AT).alias("newest_ingested_at"),
    )


def split_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each current claim's diagnosis and procedure codes as arrays."""
    return current(spark, root).select(
        KEY,
        split_codes(F.col("diagnosis_codes")).alias("diagnosis_list"),
        split_codes(F.col("procedure_codes")).alias("procedure_list"),
    )


def invalid_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """Current claims holding a code shorter than three characters."""
    flagged = current(spark, root).select(
        KEY,
        short_code_count(F.col("diagnosis_codes")).alias("bad_diagnosis"),
        short_code_count(F.col("procedure_codes")).alias("bad_procedure"),
    )
    return flagged.where((F.col("bad_diagnosis") > 0) | (F.col("bad_procedure") > 0))


def claim_code_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per diagnosis or procedure code piece of every current claim."""
    cur = current(spark, root)
    lists = cur.select(
        KEY,
        F.array(
            F.struct(F.lit("diagnosis").alias("kind"), split_codes(F.col("diagnosis_codes")).alias("codes")),
            F.struct(F.lit("procedure").alias("kind"), split_codes(F.col("procedure_codes")).alias("codes")),
        ).alias("lists"),
    )
    per_kind = lists.select(KEY, F.explode("lists").alias("l")).select(KEY, "l.kind", "l.codes")
    return per_kind.select(KEY, "kind", F.posexplode("codes").alias("_pos", "code")).select(
        KEY, "kind", (F.col("_pos") + 1).cast("int").alias("position"), "code",
    )
