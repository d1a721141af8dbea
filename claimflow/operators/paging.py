"""The page-stop rule, per-fetch run summaries and landed pages.

A fetch is one paging loop ``(source_name, fetch_id)``.  Its pages are kept
up to the first terminal page, as the loop would have requested them.  The
rule is one window over page metadata partitioned by fetch; a fetch holds a
few pages, so no window partition grows with the data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.fields import utc_date
from claimflow.sources.responses import (
    CLEARINGHOUSE,
    HOSPITAL_XML,
    decode_json_pages,
    decode_xml_documents,
)

PAGE_SIZE = 500

FETCH = ["source_name", "fetch_id"]

_PAGE_COLUMNS = [
    "response_id", "source_name", "fetch_id", "page", "fetched_at", "feed", "api_version", "decoder",
    "error", "body_missing", "n_claims", "failed", "empty", "terminal", "claims", "claims_json", "xml_claims",
]


def json_page_flags(decoded: DataFrame, page_size: int) -> DataFrame:
    failed = F.col("error").isNotNull() | F.col("body").isNull() | ~F.col("is_object")
    n = F.col("list_size")
    empty = F.coalesce(n, F.lit(0)) == 0
    stop_flag = F.col("has_more_present") & ~F.coalesce(F.col("has_more"), F.lit(False))
    terminal = failed | empty | (F.coalesce(n, F.lit(0)) < page_size) | ((F.col("decoder") == CLEARINGHOUSE) & stop_flag)
    return decoded.select(
        *[c for c in ("response_id", "source_name", "fetch_id", "page", "fetched_at", "feed", "api_version", "decoder", "error")],
        F.col("body").isNull().alias("body_missing"),
        F.when(F.col("is_object"), F.coalesce(n, F.lit(0))).cast("int").alias("n_claims"),
        failed.alias("failed"), empty.alias("empty"), terminal.alias("terminal"),
        "claims",
        (F.col("claims_json") if "claims_json" in decoded.columns else F.lit(None).cast("string")).alias("claims_json"),
        F.lit(None).alias("xml_claims"),
    )


def xml_page_flags(decoded: DataFrame) -> DataFrame:
    failed = F.col("error").isNotNull() | F.col("body").isNull() | F.col("xml_failed")
    n_claims = F.when(F.col("well_formed"), F.size("xml_claims"))
    return decoded.select(
        "response_id", "source_name", "fetch_id", "page", "fetched_at", "feed", "api_version", "decoder", "error",
        F.col("body").isNull().alias("body_missing"),
        n_claims.cast("int").alias("n_claims"),
        failed.alias("failed"),
        (F.coalesce(n_claims, F.lit(0)) == 0).alias("empty"),
        F.lit(True).alias("terminal"),
        F.lit(None).alias("claims"),
        F.lit(None).cast("string").alias("claims_json"),
        "xml_claims",
    )


def page_flags(routed: DataFrame, page_size: int = PAGE_SIZE, keep_raw: bool = False) -> DataFrame:
    """Per-response page facts that need no other page of the fetch.

    ``n_claims``, ``failed``, ``empty`` and ``terminal``, with the decoded
    claims (and, with ``keep_raw``, the claim list's JSON text).
    """
    json_rows = routed.where(F.col("decoder") != HOSPITAL_XML)
    xml_rows = routed.where(F.col("decoder") == HOSPITAL_XML)
    pages = json_page_flags(decode_json_pages(json_rows, keep_raw), page_size)
    docs = xml_page_flags(decode_xml_documents(xml_rows))
    claims_type = pages.schema["claims"].dataType
    xml_type = docs.schema["xml_claims"].dataType
    return pages.withColumn("xml_claims", F.col("xml_claims").cast(xml_type)).unionByName(
        docs.withColumn("claims", F.col("claims").cast(claims_type))
    )


def apply_page_stop(flags: DataFrame) -> DataFrame:
    """Add ``first_terminal``, ``kept``, ``complete`` and ``fetch_started``.

    ``complete`` is true when every earlier page of the fetch is present, so
    the decision for the page is final even while pages are still arriving.
    """
    order = Window.partitionBy(*FETCH).orderBy("page", "response_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*FETCH)
    prior_terminal = F.coalesce(F.bool_or("terminal").over(before), F.lit(False))
    earlier = F.coalesce(F.count(F.lit(1)).over(before), F.lit(0))
    is_xml = F.col("decoder") == HOSPITAL_XML
    kept_json = ~F.col("_prior") & (~F.col("terminal") | (~F.col("failed") & ~F.col("empty")))
    return (
        flags.withColumn("_prior", prior_terminal)
        .withColumn("first_terminal", F.col("terminal") & ~F.col("_prior"))
        .withColumn("kept", F.when(is_xml, ~F.col("body_missing")).otherwise(kept_json))
        .withColumn("complete", is_xml | F.col("_prior") | (earlier >= F.col("page") - 1))
        .withColumn("fetch_started", F.min("fetched_at").over(whole))
        .drop("_prior")
    )


def paged(routed: DataFrame, page_size: int = PAGE_SIZE, keep_raw: bool = False) -> DataFrame:
    """Every routed response with its page-stop flags.

    Adds ``n_claims``, ``failed``, ``empty``, ``terminal``, ``first_terminal``
    (the fetch's first terminal page), ``kept`` (requested by the paging
    loop and worth landing or counting) and ``fetch_started`` (the fetch's
    earliest fetch time).
    """
    return apply_page_stop(page_flags(routed, page_size, keep_raw))


def landed_pages(pages: DataFrame) -> DataFrame:
    """Pages that land: kept, not failed, and holding at least one claim entry."""
    return pages.where(F.col("kept") & ~F.col("failed") & (F.coalesce(F.col("n_claims"), F.lit(0)) > 0))


def fetch_results(pages: DataFrame) -> DataFrame:
    """One row per fetch: its ``status``, what it counted or why it failed, and when it ``started``.

    A fetch fails when its first terminal page failed (for XML, its document).
    Zero claims is success.  ``feed`` and ``version`` are those of its source.
    """
    fail_here = F.col("first_terminal") & F.col("failed")
    xml_error = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("body_missing"), F.lit("empty response"))
        .when(F.col("n_claims").isNull(), F.lit("malformed XML document"))
        .otherwise(F.lit("empty or non-numeric BilledAmount"))
    )
    error_text = F.when(F.col("decoder") == HOSPITAL_XML, xml_error).otherwise(F.col("error"))
    agg = pages.groupBy(*FETCH).agg(
        F.coalesce(F.bool_or(fail_here), F.lit(False)).alias("_failed"),
        F.min_by(F.when(fail_here, error_text), F.when(fail_here, F.col("page"))).alias("_error"),
        F.sum(F.when(F.col("kept"), F.coalesce(F.col("n_claims"), F.lit(0)))).alias("_count"),
        F.first("feed").alias("feed"),
        F.first("api_version").alias("version"),
        F.min("fetched_at").alias("started"),
    )
    return agg.select(
        *FETCH,
        F.when(F.col("_failed"), F.lit("failed")).otherwise(F.lit("success")).alias("status"),
        F.when(~F.col("_failed"), F.coalesce(F.col("_count"), F.lit(0))).cast("bigint").alias("claim_count"),
        F.when(F.col("_failed"), F.col("_error")).alias("error"),
        "feed", "version", "started",
    )


def run_summary(pages: DataFrame) -> DataFrame:
    """One row per fetch: success with its claim total, or failure with its error.

    Hospitals report their API version on success.
    """
    versioned = (F.col("status") == "success") & (F.col("feed") == "hospital")
    return fetch_results(pages).select(
        *FETCH, "status", "claim_count", "error", F.when(versioned, F.col("version")).alias("api_version")
    )


def landing_date() -> Column:
    """A page's landing date: the UTC date of its fetch's earliest fetch time."""
    return utc_date(F.col("fetch_started"))


def _utc_text(ts: Column, pattern: str) -> Column:
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def landing_path() -> Column:
    """The raw-zone file name of a landed page, by feed, source and UTC date."""
    day = _utc_text(F.col("fetch_started"), "yyyy/MM/dd")
    src = F.col("source_name")
    return (
        F.when(F.col("decoder") == CLEARINGHOUSE, F.concat(
            F.lit("provider/"), src, F.lit("/"), day, F.lit("/"), src, F.lit("_claims_page"),
            F.col("page").cast("string"), F.lit("_"), _utc_text(F.col("fetched_at"), "HHmmss"), F.lit(".json"),
        ))
        .when(F.col("decoder") == HOSPITAL_XML, F.concat(
            F.lit("hospital/"), src, F.lit("/"), day, F.lit("/claims_v1.json"),
        ))
        .otherwise(F.concat(
            F.lit("hospital/"), src, F.lit("/"), day, F.lit("/claims_page"), F.col("page").cast("string"), F.lit(".json"),
        ))
    )


def iso_text(ts: Column) -> Column:
    """ISO-8601 text of a timestamp in UTC without a zone; microseconds only when set."""
    whole = _utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % 1_000_000
    return F.when(micros == 0, whole).otherwise(F.concat(whole, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def envelope_json() -> Column:
    """The raw envelope document of a landed page, as one JSON object text.

    JSON pages carry their claim list as sent, unknown fields included; XML
    documents carry their extracted claims under snake_case names.
    """
    ts = iso_text(F.col("fetched_at"))
    provider_head = F.to_json(F.struct(
        F.col("source_name").alias("provider"), ts.alias("fetched_at"),
        F.col("page").alias("page"), F.col("n_claims").cast("bigint").alias("record_count"),
    ))
    hospital_head = F.to_json(F.struct(
        F.col("source_name").alias("hospital"), F.col("api_version").alias("api_version"), ts.alias("fetched_at"),
    ))
    xml_list = F.to_json(
        F.transform(F.col("xml_claims"), lambda c: F.struct(*_xml_landed_fields(c))),
        {"ignoreNullFields": "false"},
    )
    head = F.when(F.col("decoder") == CLEARINGHOUSE, provider_head).otherwise(hospital_head)
    body = F.when(F.col("decoder") == HOSPITAL_XML, xml_list).otherwise(F.col("claims_json"))
    return F.concat(F.regexp_replace(head, "[}]$", ""), F.lit(', "claims": '), body, F.lit("}"))


def _xml_landed_fields(c):
    from claimflow.sources.responses import xml_claim_fields

    return xml_claim_fields(c)
