"""Captured API responses: routing by the source registry and page decoding.

A response is one JSON page (clearinghouse or hospital v2) or one legacy XML
document (hospital v1).  The registry is sixteen fixed rows; it is
broadcast only after its size is checked, and joined by a shuffle when it
is unexpectedly large.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.schemas import CORRUPT, RAW_CLAIM_TYPE
from claimflow.sources.claim_lists import claim_texts, with_odd_entries
from claimflow.sources.tables import broadcast_if_small
from claimflow.sources.xml_documents import parse_xml

CLEARINGHOUSE = "clearinghouse_json"
HOSPITAL_JSON = "hospital_json"
HOSPITAL_XML = "hospital_xml"

# Broadcast the registry only when it is at most this many rows.
REGISTRY_BROADCAST_ROWS = 10_000


def decoder() -> Column:
    """The decoder a registry row selects, by feed and API version."""
    return (
        F.when(F.col("feed") == "provider", F.lit(CLEARINGHOUSE))
        .when((F.col("feed") == "hospital") & (F.col("api_version") == "v2"), F.lit(HOSPITAL_JSON))
        .when(F.col("api_version") == "v1", F.lit(HOSPITAL_XML))
    )


def sized_registry(sources: DataFrame, max_rows: int = REGISTRY_BROADCAST_ROWS) -> DataFrame:
    """The registry, marked for broadcast when its row count is within bound."""
    small = sources.select("source_name", "feed", "api_version")
    return broadcast_if_small(small, max_rows)


def route(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Responses of registered sources, with feed, api_version and decoder.

    Source names match exactly; failed responses are routed too.
    """
    return responses.join(sized_registry(sources), "source_name", "inner").withColumn("decoder", decoder())


def unrouted(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Responses from sources missing from the registry."""
    return responses.join(sized_registry(sources).select("source_name"), "source_name", "left_anti")


_CLAIMS = T.ArrayType(RAW_CLAIM_TYPE, True)
_TYPED_PAGE = T.StructType([
    T.StructField("claims", _CLAIMS, True),
    T.StructField("data", _CLAIMS, True),
    T.StructField("hasMore", T.StringType(), True),
    T.StructField(CORRUPT, T.StringType(), True),
])
_RAW_PAGE = T.StructType([
    T.StructField("claims", T.StringType(), True),
    T.StructField("data", T.StringType(), True),
    T.StructField("hasMore", T.StringType(), True),
    T.StructField(CORRUPT, T.StringType(), True),
])
_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def decode_json_pages(routed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Decode JSON pages: the claim list, its length and the hasMore flag.

    Adds ``is_object`` (the body parses as one JSON object), ``claims`` (the
    typed list), ``list_size`` (entries, JSON nulls included; NULL without a
    list), ``has_more_present`` and ``has_more``.  A clearinghouse page's list
    is ``claims`` when that key is present, even as null or [], and ``data``
    only when it is absent; hospital pages use ``claims`` alone.  With
    ``keep_raw`` the list's JSON text is kept as ``claims_json`` for landing
    as sent, unknown fields included.  XML responses pass with NULL lists.
    """
    body = F.col("body")
    is_json = F.col("decoder").isin(CLEARINGHOUSE, HOSPITAL_JSON) & body.isNotNull()
    keys = F.when(is_json, F.json_object_keys(body))
    schema = _RAW_PAGE if keep_raw else _TYPED_PAGE
    page = F.when(is_json, F.from_json(body, schema, _OPTS))
    df = routed.withColumn("_keys", keys).withColumn("_page", page)
    use_data = (F.col("decoder") == CLEARINGHOUSE) & ~F.coalesce(F.array_contains("_keys", "claims"), F.lit(False))
    chosen = F.when(use_data, F.col("_page.data")).otherwise(F.col("_page.claims"))
    df = df.withColumn("is_object", F.col("_keys").isNotNull())
    if keep_raw:
        df = df.withColumn("claims_json", F.when(F.col("is_object"), chosen))
        typed, texts = F.from_json("claims_json", _CLAIMS), F.from_json("claims_json", "array<string>")
    else:
        typed = F.when(F.col("is_object"), chosen)
        texts = F.when(F.col("is_object"), F.when(use_data, claim_texts(body, "data")).otherwise(claim_texts(body)))
    df = df.withColumn("_typed", typed).withColumn("claims", with_odd_entries(F.col("_typed"), texts))
    present = F.coalesce(F.array_contains("_keys", "hasMore"), F.lit(False))
    return (
        df.withColumn("list_size", F.when(F.col("claims").isNotNull(), F.size("claims")).cast("int"))
        .withColumn("has_more_present", present & (F.col("decoder") == CLEARINGHOUSE))
        .withColumn("has_more", F.col("_page.hasMore").try_cast("boolean"))
        .drop("_keys", "_page", "_typed")
    )


def page_entries(decoded: DataFrame, keep: tuple = ()) -> DataFrame:
    """One row per list entry of decoded JSON pages, JSON nulls included."""
    # A filter on is_object would be moved below the parse and repeat it.
    claims = F.when(F.col("is_object"), F.col("claims"))
    return (
        decoded.select(*keep, F.posexplode(claims).alias("_pos", "claim"))
        .withColumn("position", (F.col("_pos") + 1).cast("int"))
        .drop("_pos")
    )


def decode_xml_documents(routed: DataFrame) -> DataFrame:
    """The v1 XML responses, parsed: adds ``well_formed``, ``xml_claims``,
    ``bad_amount`` and ``xml_failed``.

    ``bad_amount`` is true when some
    Claim's first BilledAmount child, spaces trimmed, is empty or not a
    decimal number; a missing one is fine.  Such a document fails whole, as
    does one that is not well-formed.
    """
    from claimflow.functions.fields import is_decimal_text

    xml = routed.where(F.col("decoder") == HOSPITAL_XML)
    df = xml.withColumn("_doc", F.when(F.col("body").isNotNull(), parse_xml(F.col("body"))))
    bad = F.exists(
        F.col("_doc.claims"),
        lambda c: c["billed_amount"].isNotNull() & ~is_decimal_text(c["billed_amount"]),
    )
    return (
        df.withColumn("well_formed", F.col("_doc.well_formed"))
        .withColumn("xml_claims", F.col("_doc.claims"))
        .withColumn("bad_amount", F.coalesce(bad, F.lit(False)))
        .withColumn(
            "xml_failed",
            F.col("body").isNotNull() & (~F.coalesce(F.col("well_formed"), F.lit(False)) | F.col("bad_amount")),
        )
        .drop("_doc")
    )


def xml_claim_fields(c: Column) -> list[Column]:
    """The ten renamed fields of one extracted XML claim, legacy defaults applied."""
    return [
        c["claim_submission_id"].alias("claim_submission_id"),
        c["claim_type"].alias("claim_type"),
        c["provider_npi"].alias("provider_npi"),
        c["member_id"].alias("member_id"),
        c["policy_number"].alias("policy_number"),
        c["date_of_service"].alias("date_of_service"),
        F.coalesce(F.trim(c["billed_amount"]).try_cast("double"), F.lit(0.0)).alias("total_billed_amount_usd"),
        F.coalesce(c["diagnosis_codes"], F.lit("")).alias("diagnosis_codes"),
        F.coalesce(c["procedure_codes"], F.lit("")).alias("procedure_codes"),
        F.coalesce(c["network_status"], F.lit("UNKNOWN")).alias("network_status"),
        F.lit("xml_v1").alias("_source_format"),
    ]
