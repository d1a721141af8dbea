"""Queries over the raw zone: landed envelope files and their claims.

Every query parses each file once with the fixed envelope schema and works
on the exploded claim elements, which stay in the scan's stage; only the
reports that group (inventory, audits, duplicates) shuffle, and they
aggregate map-side first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import storage
from claimflow.functions.fields import (
    cast_amount,
    parse_service_date,
    utc_date,
    utc_timestamp,
)
from claimflow.functions.fields import standardise_claim_type as standardise_claim_type_col
from claimflow.functions.fields import standardise_network_status as standardise_network_status_col
from claimflow.operators.normalise import (
    keyable,
    normalise_claims as normalise_operator,
    raw_amount,
    raw_claim_type,
    raw_service_date,
    resolved_id,
    timestamp_literal,
)
from claimflow.plans.params import day_stamp, latest_landed_date, max_timestamp, next_run_stamp
from claimflow.schemas import KEY
from claimflow.sources.claim_fields import claim_fields
from claimflow.sources.claim_lists import claim_texts
from claimflow.sources.raw_zone import (
    envelope_claim_count,
    envelope_field,
    envelope_source,
    explode_claims,
    for_landed_date,
    landed_claims,
    parse_envelopes,
)
from claimflow.sources.tables import broadcast_if_small, read_table


# Digests take 64 bytes each, so this many take a few dozen megabytes.
REPEATED_DIGESTS = 200_000


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def _elements(spark: SparkSession, root: str) -> DataFrame:
    """Every claim element of every landed file, JSON nulls included."""
    return explode_claims(parse_envelopes(landed_files(spark, root)))


def _present(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("claim").isNotNull())


def resolve_claim_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each non-null claim element's id, snake_case spelling first, text exact."""
    return _present(_elements(spark, root)).select("path", "position", resolved_id().alias("claim_submission_id"))


def drop_missing_ids(spark: SparkSession, root: str) -> DataFrame:
    """Claim elements that carry an id under either spelling, with that id."""
    return keyable(_elements(spark, root)).select("path", "position", resolved_id().alias("claim_submission_id"))


def standardise_claim_type(spark: SparkSession, root: str) -> DataFrame:
    """Raw and standardised claim type of every non-null claim element."""
    return _present(_elements(spark, root)).select(
        "path", "position", raw_claim_type().alias("raw_type"),
        standardise_claim_type_col(raw_claim_type()).alias("claim_type"),
    )


def parse_service_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw and parsed service date of every non-null claim element."""
    return _present(_elements(spark, root)).select(
        "path", "position", raw_service_date().alias("raw_date"),
        parse_service_date(raw_service_date()).alias("date_of_service"),
    )


def cast_billed_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Raw billed amount text and its decimal(12,2) value per claim element."""
    return _present(_elements(spark, root)).select(
        "path", "position", raw_amount().alias("raw_amount"), cast_amount(raw_amount()).alias("amount"),
    )


def standardise_network_status(spark: SparkSession, root: str) -> DataFrame:
    """Defaulted, upper-cased network status of every non-null claim element."""
    return _present(_elements(spark, root)).select(
        "path", "position", standardise_network_status_col(F.col("claim.network_status")).alias("network_status"),
    )


def attribute_source_system(spark: SparkSession, root: str) -> DataFrame:
    """Source of every parsable envelope, clearinghouse field first, and its claim count."""
    parsed = parse_envelopes(landed_files(spark, root)).where(F.col("is_object"))
    return parsed.select(
        "path",
        envelope_source().alias("source_system"),
        F.coalesce(envelope_claim_count(), F.lit(0)).cast("int").alias("n_claims"),
    )


def explode_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """One row per claims entry with the envelope's provider, hospital and fetch time."""
    return _elements(spark, root).select(
        "path", "position", "provider", "hospital", "fetched_at",
        F.when(F.col("claim").isNotNull(), resolved_id()).alias("claim_id"),
    )


def quarantine_missing_ids(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Claim elements that cannot be keyed, with the reason, set aside.

    The quarantined elements are written with their raw JSON to
    ``quarantine_dir`` (a fresh folder under the checkpoint root by default)
    and the written rows are returned.
    """
    # The list read as texts keeps fields that the claim schema does not know.
    parsed = parse_envelopes(landed_files(spark, root)).withColumn("texts", claim_texts(F.col("content")))
    elements = explode_claims(parsed, keep=("path", "texts"))
    unkeyed = elements.where(F.col("claim").isNull() | resolved_id().isNull()).select(
        "path",
        "position",
        F.when(F.col("claim").isNull(), F.lit("null_element")).otherwise(F.lit("missing_id")).alias("reason"),
        F.coalesce(F.col("provider"), F.col("hospital")).alias("source_system"),
        F.coalesce(F.get("texts", F.col("position") - 1), F.lit("null")).alias("raw_json"),
    )
    target = quarantine_dir or storage.new_work_dir(spark, "quarantine_missing_ids")
    unkeyed.write.mode("append").parquet(target)
    return spark.read.parquet(target).select("path", "position", "reason", "source_system")


# Paths take about a hundred bytes, so this many fixes take a few dozen megabytes.
SUPPLIED_IDS = 200_000


def latest_fixes(fixes: DataFrame) -> DataFrame:
    """The id last supplied for each path and position, ties going to the greatest fix id."""
    return fixes.groupBy("path", F.col("position").try_cast("int").alias("position")).agg(
        F.max_by("claim_submission_id", F.struct("fixed_at", "fix_id")).alias("fixed_id")
    )


def with_supplied_ids(elements: DataFrame, fixes: DataFrame) -> DataFrame:
    """All claim elements, those without an id carrying the one supplied later, if any."""
    fixed = elements.join(broadcast_if_small(latest_fixes(fixes), SUPPLIED_IDS), ["path", "position"], "left")
    supplied = F.col("claim").withField("claim_submission_id", F.col("fixed_id"))
    return fixed.withColumn("claim", F.when(resolved_id().isNull(), supplied).otherwise(F.col("claim"))).drop("fixed_id")


def reprocess_quarantine(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Normalise claims that landed without an id and have been given one since.

    The latest fix of a path and position counts, ties going to the greatest
    fix id.  The quarantine itself is only read: claims without a fix stay
    there.  The run stamp defaults to the first one after the last fix.
    """
    fixes = read_table(spark, root, "quarantine_fixes")
    if run_ts is None:
        run_ts = next_run_stamp(max_timestamp((fixes, "fixed_at")))
    unkeyed = _present(_elements(spark, root)).where(resolved_id().isNull())
    return normalise_operator(with_supplied_ids(unkeyed, fixes), run_ts, keep=("path", "position"))


def scan_raw_envelopes(spark: SparkSession, root: str, landed_date=None) -> DataFrame:
    """One landed date's parsable envelopes with their typed header fields."""
    files = landed_files(spark, root)
    day = landed_date or latest_landed_date(files)
    parsed = parse_envelopes(for_landed_date(files, day)).where(F.col("is_object"))
    return parsed.select(
        "path",
        envelope_field("provider").alias("provider"),
        envelope_field("hospital").alias("hospital"),
        envelope_field("api_version").alias("api_version"),
        utc_timestamp(envelope_field("fetched_at")).alias("fetched_at"),
        envelope_field("page").try_cast("bigint").alias("page"),
        envelope_field("record_count").try_cast("bigint").alias("record_count"),
        envelope_claim_count().alias("n_claims"),
    )


def file_status(content: str = "content"):
    """Validation label of a parsed landed file, the first rule that applies."""
    claims = envelope_field("claims")
    blank = F.trim(F.col(content), F.lit(" \t\r\n")) == ""
    return (
        F.when(F.col(content).isNull() | blank, F.lit("empty"))
        .when(~F.col("is_object"), F.lit("corrupt"))
        .when(claims.isNull() | (F.size(claims) == 0), F.lit("no_claims"))
        .when(envelope_source().isNull(), F.lit("no_source"))
        .otherwise(F.lit("ok"))
    )


def validate_landed_files(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Label every landed file ok, empty, corrupt, no_claims or no_source.

    Files that are not ok are copied, content and label, to ``quarantine_dir``
    so malformed input is kept for inspection instead of skipped silently.
    """
    parsed = parse_envelopes(landed_files(spark, root))
    labelled = parsed.select(
        "path", "feed", "source_name", "landed_date", "content",
        file_status().alias("status"),
        F.when(F.col("is_object"), envelope_claim_count()).alias("n_claims"),
    )
    target = quarantine_dir or storage.new_work_dir(spark, "validate_landed_files")
    labelled.where(F.col("status") != "ok").write.mode("append").parquet(target)
    return labelled.select("path", "status", "n_claims")


def normalise_date(spark: SparkSession, root: str, landed_date=None, run_ts=None, keep_lineage=False) -> DataFrame:
    """Normalise one landed date's claims with one run stamp."""
    files = landed_files(spark, root)
    day = landed_date or latest_landed_date(files)
    stamp = run_ts if run_ts is not None else day_stamp(day)
    return normalise_operator(explode_claims(parse_envelopes(for_landed_date(files, day))), stamp, keep_lineage)


def normalise_claims(spark: SparkSession, root: str, landed_date=None, run_ts=None) -> DataFrame:
    """The fourteen staging columns for every keyable claim of one landed date."""
    return normalise_date(spark, root, landed_date, run_ts)


def stamp_run_times(spark: SparkSession, root: str, landed_date=None, run_ts=None) -> DataFrame:
    """Every keyable claim of one date stamped with the run's single time."""
    files = landed_files(spark, root)
    day = landed_date or latest_landed_date(files)
    stamp = timestamp_literal(run_ts if run_ts is not None else day_stamp(day))
    elements = keyable(explode_claims(parse_envelopes(for_landed_date(files, day))))
    return elements.select("path", "position", stamp.alias("date_submitted"), stamp.alias("_ingested_at"))


def observation_counts(files: DataFrame) -> DataFrame:
    """Files read and unreadable, claims seen, dropped and written, in one pass.

    Counted per file with higher-order functions over the claims array, so
    nothing is exploded or shuffled; the only aggregate is global.
    """
    parsed = parse_envelopes(files)
    claims = envelope_field("claims")
    dropped = F.size(F.filter(claims, lambda c: c.isNull() | F.coalesce(c["claim_submission_id"], c["ClaimID"]).isNull()))
    seen = F.when(F.col("is_object"), F.coalesce(F.size(claims), F.lit(0))).otherwise(F.lit(0))
    lost = F.when(F.col("is_object") & claims.isNotNull(), dropped).otherwise(F.lit(0))
    out = parsed.agg(
        F.count(F.lit(1)).alias("files_read"),
        F.count(F.when(~F.col("is_object"), 1)).alias("files_unreadable"),
        F.coalesce(F.sum(seen), F.lit(0)).alias("claims_seen"),
        F.coalesce(F.sum(lost), F.lit(0)).alias("claims_dropped"),
    )
    return out.select(
        *[F.col(c).cast("bigint").alias(c) for c in ("files_read", "files_unreadable", "claims_seen", "claims_dropped")],
        (F.col("claims_seen") - F.col("claims_dropped")).cast("bigint").alias("rows_written"),
    )


def normalise_observations(spark: SparkSession, root: str, landed_date=None) -> DataFrame:
    """What normalising one landed date reads, drops and writes."""
    files = landed_files(spark, root)
    day = landed_date or latest_landed_date(files)
    return observation_counts(for_landed_date(files, day))


def claim_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which fields each source really sends, how they are written and in how many claims.

    A renamed, new or retyped field shows here before its values are missed.
    """
    return claim_fields(landed_files(spark, root)).groupBy("source_system", "field", "json_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_claims")
    )


def claim_type_unknown_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw claim types that normalise to UNKNOWN, with how many claims carry each."""
    claims = keyable(_elements(spark, root))
    raw = raw_claim_type()
    return (
        claims.where(standardise_claim_type_col(raw) == "UNKNOWN")
        .groupBy(raw.alias("raw_type"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_claims"))
    )


def normalisation_quality_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per source, claims whose date or amount did not parse or whose type is UNKNOWN."""
    claims = keyable(_elements(spark, root))
    bad_date = raw_service_date().isNotNull() & parse_service_date(raw_service_date()).isNull()
    bad_amount = raw_amount().isNotNull() & cast_amount(raw_amount()).isNull()
    unknown = standardise_claim_type_col(raw_claim_type()) == "UNKNOWN"
    return claims.groupBy(F.coalesce(F.col("provider"), F.col("hospital")).alias("source_system")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_claims"),
        F.count(F.when(bad_date, 1)).cast("bigint").alias("bad_date"),
        F.count(F.when(bad_amount, 1)).cast("bigint").alias("bad_amount"),
        F.count(F.when(unknown, 1)).cast("bigint").alias("unknown_type"),
    )


def raw_zone_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes, bad files and claims per feed, source and landed date."""
    parsed = parse_envelopes(landed_files(spark, root))
    n_claims = F.when(F.col("is_object"), envelope_claim_count())
    return parsed.groupBy("feed", "source_name", "landed_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.coalesce(F.sum(F.octet_length("content")), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.count(F.when(~F.col("is_object"), 1)).cast("bigint").alias("n_bad_files"),
        F.coalesce(F.sum(n_claims), F.lit(0)).cast("bigint").alias("n_claims"),
    )


def duplicate_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Groups of two or more landed files with byte-identical content.

    Candidates are found by shuffling only a SHA-256 digest and length per
    file; the exact content comparison then runs on the candidate files
    alone, so the bulk of the raw zone is never shuffled by its text.
    """
    files = landed_files(spark, root).where(F.length("content") > 0)
    digested = files.select(
        "path", "content",
        F.sha2(F.col("content"), 256).alias("_digest"),
        F.octet_length("content").alias("_bytes"),
    )
    repeated = (
        digested.groupBy("_digest", "_bytes").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
        .select("_digest", "_bytes")
    )
    # With few repeats, the texts stay where they are until only candidates are left.
    repeated = broadcast_if_small(repeated, REPEATED_DIGESTS)
    candidates = digested.join(repeated, ["_digest", "_bytes"], "left_semi")
    groups = candidates.groupBy("_digest", "_bytes", "content").agg(
        F.min("path").alias("first_path"), F.count(F.lit(1)).cast("bigint").alias("n_files"),
    ).where(F.col("n_files") >= 2)
    parsed = parse_envelopes(groups)
    return parsed.select(
        "first_path", "n_files",
        F.when(F.col("is_object"), envelope_claim_count()).cast("int").alias("n_claims"),
    )


def late_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose UTC landing day is after their folder's date, and by how much."""
    files = landed_files(spark, root)
    day = utc_date(F.col("landed_at"))
    return files.where(day > F.col("landed_date")).select(
        "path", "source_name", "landed_date", F.datediff(day, F.col("landed_date")).cast("int").alias("days_late"),
    )


def claims_missing_from_staging(spark: SparkSession, root: str) -> DataFrame:
    """Landed claim ids that staging lacks, and the last date to normalise again.

    Landed claims are counted per id before the join, so a placeholder id
    that many claims share is one row by then.
    """
    claims = keyable(landed_claims(read_table(spark, root, "landed_files"), keep=("landed_date",)))
    landed = claims.groupBy(resolved_id().alias(KEY)).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_claims"), F.max("landed_date").alias("last_landed_date")
    )
    staged = read_table(spark, root, "claim_submissions").select(KEY).distinct()
    return landed.join(staged, KEY, "left_anti")
