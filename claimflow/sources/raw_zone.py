"""The raw zone: landed envelope files and the claims inside them.

A landed file is a row ``(path, feed, source_name, landed_date, landed_at,
content)``; ``content`` is one JSON envelope, possibly pretty-printed over
many lines, possibly truncated or empty.  Files are parsed with a fixed
schema, without an inference pass, and every later step reads the parsed
struct.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.fields import first_present, quote_amounts, source_attribution, utc_timestamp
from claimflow.schemas import CORRUPT, ENVELOPE_TYPE
from claimflow.sources.claim_lists import claim_texts, with_odd_entries
from claimflow.storage import exists

ENVELOPE = "envelope"


def parse_envelopes(files: DataFrame, content: str = "content") -> DataFrame:
    """Add the parsed ``envelope`` struct and an ``is_object`` flag.

    ``is_object`` is true when the whole content is one JSON object; with text
    or a second object after it, the file is unreadable.  A file with a badly
    typed field still parses: the fields that read are kept and the mistyped
    one is NULL.  An odd entry in the claims list costs only itself.
    """
    text = quote_amounts(F.col(content))
    env = F.from_json(text, ENVELOPE_TYPE, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    parsed = files.withColumn(ENVELOPE, env)
    claims = with_odd_entries(envelope_field("claims"), claim_texts(text))
    # In brackets, anything but a single JSON value is not a list of one.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    is_object = F.col(ENVELOPE).isNotNull() & F.coalesce(alone, F.lit(False)) & (
        F.col(f"{ENVELOPE}.{CORRUPT}").isNull() | F.json_object_keys(text).isNotNull()
    )
    return parsed.withColumn("is_object", is_object).withColumn(ENVELOPE, F.col(ENVELOPE).withField("claims", claims))


def envelope_field(name: str) -> Column:
    return F.col(f"{ENVELOPE}.{name}")


def envelope_source() -> Column:
    """The envelope's source: provider when present and not null, else hospital."""
    return source_attribution(envelope_field("provider"), envelope_field("hospital"))


def envelope_claim_count() -> Column:
    """Entries of the envelope's claims array, JSON nulls included; NULL without one."""
    claims = envelope_field("claims")
    return F.when(claims.isNotNull(), F.size(claims)).cast("int")


def explode_claims(parsed: DataFrame, keep: tuple = ("path",)) -> DataFrame:
    """One row per entry of every parsed envelope's claims array.

    Columns: the ``keep`` columns of the file, ``position`` (1-based, JSON null
    entries included), the envelope's ``provider``, ``hospital`` and
    ``fetched_at`` (a UTC timestamp) and the ``claim`` struct, NULL for a JSON
    null entry.  Unparsable files and empty, null or absent arrays give no
    rows.  Runs inside one stage: no shuffle.
    """
    # A filter on is_object would be moved below the parse and repeat it.
    claims = F.when(F.col("is_object"), envelope_field("claims"))
    return (
        parsed.select(
            *keep,
            envelope_field("provider").alias("provider"),
            envelope_field("hospital").alias("hospital"),
            utc_timestamp(envelope_field("fetched_at")).alias("fetched_at"),
            F.posexplode(claims).alias("_pos", "claim"),
        )
        .withColumn("position", (F.col("_pos") + 1).cast("int"))
        .drop("_pos")
    )


def claim_id() -> Column:
    """A raw claim's id: claim_submission_id when present and not null, else ClaimID."""
    return first_present(F.col("claim.claim_submission_id"), F.col("claim.ClaimID"))


def landed_claims(files: DataFrame, keep: tuple = ("path",)) -> DataFrame:
    """Parse landed files and explode them to one row per claim element."""
    return explode_claims(parse_envelopes(files), keep=keep)


def for_landed_date(files: DataFrame, landed_date) -> DataFrame:
    """Restrict landed files to one landed date (pruned at the scan)."""
    return files.where(F.col("landed_date") == F.lit(landed_date).cast("date"))


RAW_FOLDERS = ["feed", "source_name", "landed_date", "response_id"]
# So many tasks at most list the pages of a source and day.  Spark would take one for
# each page, and every task sends the driver a report far larger than a file name.
LISTING_TASKS = 16
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE = "value string, feed string, source_name string, landed_date date, response_id bigint"
_PAGE_FACTS = "page bigint, record_count bigint, fetched_at string, claims array<string>"


def write_raw_zone(envelopes: DataFrame, raw_root: str) -> None:
    """Add one JSON file per landed page to the raw zone.

    ``envelopes`` has the columns of ``RAW_FOLDERS`` and the envelope text in
    ``value``.  Files lie in folders by feed, source, landed date and
    response.  Every write makes new file names, so nothing landed is replaced.
    """
    envelopes.select("value", *RAW_FOLDERS).write.mode("append").partitionBy(*RAW_FOLDERS).text(raw_root)


def read_raw_zone(spark: SparkSession, raw_root: str) -> DataFrame:
    """The raw zone's JSON files, one row each; none when no page has landed yet.

    Filters on feed, source and landed date choose the folders to read.  The
    page facts come from the envelope itself: ``page`` and ``record_count``
    (clearinghouses only), ``n_claims`` and ``fetched_at``.
    """
    if any(exists(spark, f"{raw_root}/feed={feed}") for feed in ("provider", "hospital")):
        tasks = spark.conf.get(_LISTING)
        spark.conf.set(_LISTING, min(int(tasks), LISTING_TASKS))
        try:
            files = spark.read.schema(_FILE).option("wholetext", True).text(raw_root)
        finally:
            spark.conf.set(_LISTING, tasks)
        files = files.withColumn("path", F.col("_metadata.file_path"))
    else:
        files = spark.createDataFrame([], f"{_FILE}, path string")
    facts = F.from_json("value", _PAGE_FACTS)
    return files.select(
        "response_id", "feed", "source_name", "landed_date",
        facts["page"].alias("page"), facts["record_count"].alias("record_count"),
        F.size(facts["claims"]).cast("int").alias("n_claims"),
        utc_timestamp(facts["fetched_at"]).alias("fetched_at"),
        "path", F.col("value").alias("content"),
    )
