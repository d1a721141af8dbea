"""Queries over captured API responses: routing, decoding, paging, landing.

Responses are routed by the broadcast source registry, decoded once per
page, and the page-stop rule runs as one window per fetch over page
metadata; bodies never pass through the driver.
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import storage
from claimflow.functions.fields import parse_service_date, utc_timestamp
from claimflow.operators.as_of import as_of
from claimflow.operators.coverage import LOOKBACK, covered_times, uncovered_times
from claimflow.operators.normalise import timestamp_literal
from claimflow.operators.paging import (
    PAGE_SIZE,
    envelope_json,
    fetch_results,
    landed_pages,
    landing_date,
    landing_path,
    paged,
    run_summary,
)
from claimflow.sources.raw_zone import read_raw_zone, write_raw_zone
from claimflow.sources.responses import (
    CLEARINGHOUSE,
    HOSPITAL_JSON,
    HOSPITAL_XML,
    decode_json_pages,
    decode_xml_documents,
    page_entries,
    route,
    unrouted,
    xml_claim_fields,
)
from claimflow.sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "api_responses"), read_table(spark, root, "claim_sources")


def _routed(spark: SparkSession, root: str) -> DataFrame:
    return route(*_inputs(spark, root))


def route_responses(spark: SparkSession, root: str) -> DataFrame:
    """Each registered source's responses with the decoder its registry row selects."""
    return _routed(spark, root).select("response_id", "source_name", "feed", "api_version", "decoder")


def unrouted_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses from sources the registry does not know, which no decoder handles."""
    return unrouted(*_inputs(spark, root)).select("response_id", "source_name", "fetch_id", "page")


def _json_entries(spark: SparkSession, root: str, decoder_name: str) -> DataFrame:
    routed = _routed(spark, root).where((F.col("decoder") == decoder_name) & F.col("body").isNotNull())
    decoded = decode_json_pages(routed)
    return page_entries(decoded, keep=("response_id", "source_name", "fetch_id", "page", "fetched_at", "has_more"))


def _entry_id():
    return F.when(F.col("claim").isNotNull(), F.coalesce(F.col("claim.claim_submission_id"), F.col("claim.ClaimID")))


def decode_clearinghouse_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per claim-list entry of every clearinghouse page, page stops ignored."""
    return _json_entries(spark, root, CLEARINGHOUSE).select(
        "response_id", "source_name", "fetch_id", "page", "position", _entry_id().alias("claim_id"), "has_more",
    )


def decode_hospital_v2_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per claims entry of every JSON hospital page, page stops ignored."""
    return _json_entries(spark, root, HOSPITAL_JSON).select(
        "response_id", "source_name", "fetch_id", "page", "position", _entry_id().alias("claim_id"),
    )


def claims_per_page(spark: SparkSession, root: str) -> DataFrame:
    """Claim-list length of every captured JSON page, JSON null entries included."""
    routed = _routed(spark, root).where(
        F.col("decoder").isin(CLEARINGHOUSE, HOSPITAL_JSON) & F.col("body").isNotNull()
    )
    return decode_json_pages(routed).select(
        "response_id", F.coalesce(F.col("list_size"), F.lit(0)).cast("bigint").alias("record_count"),
    )


def _xml_docs(spark: SparkSession, root: str) -> DataFrame:
    return decode_xml_documents(_routed(spark, root).where(F.col("body").isNotNull()))


def failed_xml_documents(spark: SparkSession, root: str) -> DataFrame:
    """Legacy XML documents that fail whole: malformed, or a bad BilledAmount."""
    return _xml_docs(spark, root).where(F.col("xml_failed")).select("response_id", "source_name", "fetch_id")


def _xml_claims(spark: SparkSession, root: str) -> DataFrame:
    docs = _xml_docs(spark, root).where(~F.col("xml_failed"))
    return docs.select("response_id", "source_name", "fetched_at", F.posexplode("xml_claims").alias("_pos", "c")).withColumn(
        "position", (F.col("_pos") + 1).cast("int")
    )


def extract_xml_claims(spark: SparkSession, root: str) -> DataFrame:
    """Every Claim element of the good legacy XML documents as ten renamed fields."""
    return _xml_claims(spark, root).select("response_id", "position", *xml_claim_fields(F.col("c")))


def page_stop(spark: SparkSession, root: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Each fetch's pages up to its first terminal page, with their claim counts."""
    return paged(_routed(spark, root), page_size).where(F.col("kept")).select(
        "response_id", "source_name", "fetch_id", "page", "n_claims",
    )


def source_run_summary(spark: SparkSession, root: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per fetch: success and its claim total, or failure and its error."""
    return run_summary(paged(_routed(spark, root), page_size))


def lookback_gaps(
    spark: SparkSession, root: str, lookback: _dt.timedelta = LOOKBACK, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Spans of submission time that no successful fetch of a source asked for.

    Claims submitted in them were lost to a failed or late run; fetching each
    span again finds them.
    """
    return uncovered_times(covered_times(fetch_results(paged(_routed(spark, root), page_size)), lookback))


def _present_json_claims(spark: SparkSession, root: str) -> DataFrame:
    entries = _json_entries(spark, root, CLEARINGHOUSE).withColumn("decoder", F.lit(CLEARINGHOUSE)).unionByName(
        _json_entries(spark, root, HOSPITAL_JSON).withColumn("decoder", F.lit(HOSPITAL_JSON))
    )
    return entries.where(F.col("claim").isNotNull())


def _default_since(spark: SparkSession, root: str):
    """Four hours before the latest capture: the lookback of a run at that time."""
    micros = read_table(spark, root, "api_responses").agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    if micros is None:
        return None
    latest = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros)
    return latest - _dt.timedelta(hours=4)


def lookback_filter(spark: SparkSession, root: str, since=None) -> DataFrame:
    """Decoded claims submitted after ``since``; legacy XML compares whole dates."""
    since = since if since is not None else _default_since(spark, root)
    cutoff = timestamp_literal(since) if since is not None else F.lit(None).cast("timestamp")
    json_kept = _present_json_claims(spark, root).where(utc_timestamp(F.col("claim.submitted_at")) > cutoff)
    cutoff_day = F.to_date(F.to_utc_timestamp(cutoff, F.current_timezone()))
    xml_kept = _xml_claims(spark, root).where(parse_service_date(F.col("c.submitted_date")) >= cutoff_day)
    return json_kept.select("response_id", "position").unionByName(xml_kept.select("response_id", "position"))


def submitted_status_filter(spark: SparkSession, root: str) -> DataFrame:
    """Clearinghouse claims whose status is exactly SUBMITTED, and every hospital claim."""
    claims = _present_json_claims(spark, root)
    keep = (F.col("decoder") == HOSPITAL_JSON) | (F.col("claim.status") == "SUBMITTED")
    return claims.where(keep).select("response_id", "position")


def combine_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Claims of all three feeds in one table, columns a feed lacks NULL."""
    routed = _routed(spark, root).where(F.col("body").isNotNull())
    json_rows = page_entries(
        decode_json_pages(routed.where(F.col("decoder").isin(CLEARINGHOUSE, HOSPITAL_JSON))),
        keep=("response_id", "feed", "api_version"),
    ).where(F.col("claim").isNotNull())
    xml_docs = decode_xml_documents(routed).where(~F.col("xml_failed"))
    xml_rows = xml_docs.select("response_id", "feed", "api_version", F.posexplode("xml_claims").alias("_pos", "c"))
    return json_rows.select(
        "response_id", "position", "feed", "api_version",
        F.coalesce(F.col("claim.claim_submission_id"), F.col("claim.ClaimID")).alias("claim_submission_id"),
        F.lit(None).cast("string").alias("_source_format"),
    ).unionByName(xml_rows.select(
        "response_id", (F.col("_pos") + 1).cast("int").alias("position"), "feed", "api_version",
        F.col("c.claim_submission_id").alias("claim_submission_id"), F.lit("xml_v1").alias("_source_format"),
    ))


def intake_freshness_sla(spark: SparkSession, root: str, target_seconds: int = 7200) -> DataFrame:
    """Per source, how quickly JSON claims are fetched after submission."""
    claims = _present_json_claims(spark, root)
    submitted = utc_timestamp(F.col("claim.submitted_at"))
    lag_micros = F.unix_micros(F.col("fetched_at")) - F.unix_micros(submitted)
    lag = F.floor(lag_micros / F.lit(1_000_000)).cast("bigint")
    timed = claims.where(submitted.isNotNull()).select("source_name", lag.alias("lag"))
    return timed.groupBy("source_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_claims"),
        F.count(F.when(F.col("lag") <= target_seconds, 1)).cast("bigint").alias("n_within_2h"),
        F.max("lag").cast("bigint").alias("max_lag_seconds"),
    )


def submission_to_staging_sla(spark: SparkSession, root: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per source, how many claims reach the staging table within two and six hours of their submission.

    A claim is staged by the first run that stamped its id once it had been
    fetched; earlier rows of the id are older versions.
    """
    pages = landed_pages(paged(_routed(spark, root), page_size)).where(F.col("decoder") != HOSPITAL_XML)
    claims = pages.select("source_name", "fetched_at", F.explode("claims").alias("claim")).select(
        "source_name", _entry_id().alias("id"), F.unix_micros(utc_timestamp(F.col("claim.submitted_at"))).alias("submitted"),
        # The first stamp from a time on is the last one up to it when time runs backwards.
        (-F.unix_micros("fetched_at")).alias("at"),
    ).where("id is not null and submitted is not null")
    stamps = read_table(spark, root, "claim_submissions").select(
        F.col("claim_submission_id").alias("id"), (-F.unix_micros("_ingested_at")).alias("at")
    ).where("at is not null").distinct().withColumn("version", F.struct((-F.col("at")).alias("staged")))
    lag = F.col("found.staged") - F.col("submitted")

    def within(hours: int):
        return F.count(F.when(F.col("lag") <= hours * 3_600_000_000, 1)).cast("bigint").alias(f"n_within_{hours}h")

    return as_of(claims, stamps, "id").withColumn("lag", lag).groupBy("source_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_claims"), within(2), within(6),
        F.count(F.when(F.col("lag").isNull(), 1)).cast("bigint").alias("n_not_staged"),
        F.floor(F.max("lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )


LANDED_COLUMNS = ["response_id", "feed", "source_name", "landed_date", "page", "record_count", "n_claims", "fetched_at"]


def landing_rows(pages: DataFrame) -> DataFrame:
    """Landed pages as envelope texts, with the folders they belong in."""
    return landed_pages(pages).select(
        "feed", "source_name", landing_date().alias("landed_date"), "response_id", envelope_json().alias("value"),
    )


def write_envelopes(spark: SparkSession, root: str, raw_root: str, page_size: int = PAGE_SIZE) -> None:
    """Land every kept, non-empty, non-failed page in the raw zone."""
    write_raw_zone(landing_rows(paged(_routed(spark, root), page_size, keep_raw=True)), raw_root)


def land_envelopes(spark: SparkSession, root: str, raw_root: str | None = None, page_size: int = PAGE_SIZE) -> DataFrame:
    """Land every kept, non-empty, non-failed page in the raw zone and list them."""
    target = raw_root or storage.new_work_dir(spark, "raw_zone")
    write_envelopes(spark, root, target, page_size)
    return read_raw_zone(spark, target).select(*LANDED_COLUMNS)


def landing_paths(spark: SparkSession, root: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """The raw-zone file name of every landed page."""
    pages = landed_pages(paged(_routed(spark, root), page_size))
    return pages.select("response_id", landing_path().alias("path"))


def serialise_envelopes(spark: SparkSession, root: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """The raw envelope document of every landed page."""
    pages = landed_pages(paged(_routed(spark, root), page_size, keep_raw=True))
    return pages.select("response_id", envelope_json().alias("envelope"))


def fetch_and_land(spark: SparkSession, root: str, work_dir: str | None = None, page_size: int = PAGE_SIZE) -> DataFrame:
    """The ingestion half of a run: route, decode, page-stop, land and report.

    Writes the raw zone (append only), the per-fetch summary and the list of
    unrouted responses under ``work_dir``; returns the landed pages.  Page
    flags are computed once and reused by the landing and the summary.
    """
    work = work_dir or storage.new_work_dir(spark, "fetch_and_land")
    responses, sources = _inputs(spark, root)
    pages = paged(route(responses, sources), page_size, keep_raw=True).persist()
    try:
        write_raw_zone(landing_rows(pages), f"{work}/raw_zone")
        run_summary(pages).write.mode("append").parquet(f"{work}/source_run_summary")
        unrouted(responses, sources).select("response_id", "source_name", "fetch_id", "page").write.mode(
            "append"
        ).parquet(f"{work}/unrouted_responses")
    finally:
        pages.unpersist()
    return read_raw_zone(spark, f"{work}/raw_zone").select(*LANDED_COLUMNS)
