"""Landing captured API responses as they arrive on a stream.

Pages of one fetch may arrive in different micro-batches and out of page
order, so which pages are kept, and the day under which they land, depend on
pages not yet seen.  Two state tables carry that across micro-batches: ``seen``
holds the page facts of every arrived response (no bodies), ``pending`` the
decoded pages of fetches that are not decided.  A fetch is decided once the
page that stops it and all pages before that have arrived; then its pages land
or are dropped together.

A fetch whose missing page never arrives is landed by ``land_waiting_pages``,
called once no more pages of the waiting fetches are expected.

``seen`` is cut into parts by fetch, and a micro-batch reads and writes only
the parts of its fetches.  Only pages whose response id is not yet in the raw
zone land, so a replayed batch lands nothing twice.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow import storage
from claimflow.operators.paging import FETCH, PAGE_SIZE, apply_page_stop, landed_pages, page_flags
from claimflow.plans.responses import LANDED_COLUMNS, landing_rows
from claimflow.sources.raw_zone import read_raw_zone, write_raw_zone
from claimflow.sources.responses import route

FACT_COLUMNS = [
    "response_id", "source_name", "fetch_id", "page", "fetched_at", "feed", "api_version", "decoder",
    "error", "body_missing", "n_claims", "failed", "empty", "terminal",
]


def _add_facts(seen: DataFrame, facts: DataFrame) -> DataFrame:
    return seen.unionByName(facts).dropDuplicates(["response_id"])


def decided_pages(spark: SparkSession, state_dir: str, pages: DataFrame) -> DataFrame:
    """``pages`` with the decision that all seen pages of their fetches give: ``decided`` once it is final."""
    table = f"{state_dir}/seen"
    parts = {r[0] for r in pages.select(storage.part_of("fetch_id", storage.KEY_PARTS)).distinct().collect()}
    seen = storage.read_parts(spark, table, pages.select(*FACT_COLUMNS).schema, parts)
    stops = F.bool_or(F.col("first_terminal") & F.col("complete")).over(Window.partitionBy(*FETCH))
    decisions = apply_page_stop(seen).withColumn("decided", F.coalesce(stops, F.lit(False)))
    return pages.join(decisions.select("response_id", "first_terminal", "kept", "fetch_started", "decided"), "response_id")


def land_micro_batch(spark: SparkSession, batch: DataFrame, sources: DataFrame, state_dir: str, raw_root: str,
                     page_size: int = PAGE_SIZE) -> None:
    """Fold one micro-batch of responses into the page state and land decided pages."""
    flags = page_flags(route(batch, sources), page_size, keep_raw=True).persist()
    try:
        facts = flags.select(*FACT_COLUMNS)
        none = spark.createDataFrame([], facts.schema)
        storage.rewrite_touched(f"{state_dir}/seen", facts, "fetch_id", facts.schema, _add_facts, none)

        pending_prev = storage.read_latest(spark, f"{state_dir}/pending")
        candidates = flags if pending_prev is None else pending_prev.unionByName(flags)
        candidates = candidates.dropDuplicates(["response_id"])
        landed = read_raw_zone(spark, raw_root).select("response_id")
        candidates = candidates.join(landed, "response_id", "left_anti")

        with_decision = decided_pages(spark, state_dir, candidates)
        write_raw_zone(landing_rows(landed_pages(with_decision.where("decided"))), raw_root)
        storage.publish(with_decision.where("not decided").select(*candidates.columns), f"{state_dir}/pending")
    finally:
        flags.unpersist()


def land_waiting_pages(spark: SparkSession, state_dir: str, raw_root: str) -> None:
    """Decide the pages that still wait from the pages that have arrived, and land those kept."""
    waiting = storage.read_latest(spark, f"{state_dir}/pending")
    if waiting is None:
        return
    landed = read_raw_zone(spark, raw_root).select("response_id")
    pages = decided_pages(spark, state_dir, waiting.join(landed, "response_id", "left_anti"))
    write_raw_zone(landing_rows(landed_pages(pages)), raw_root)
    storage.publish(waiting.limit(0), f"{state_dir}/pending")


def run_fetch_landing(spark: SparkSession, responses: DataFrame, sources: DataFrame, raw_root: str,
                      checkpoint_dir: str, page_size: int = PAGE_SIZE, available_now: bool = True):
    """Land a stream of captured responses in the raw zone, page-stop rule applied."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        land_micro_batch(batch.sparkSession, batch, sources, f"{checkpoint_dir}/state", raw_root, page_size)

    writer = responses.writeStream.foreachBatch(fold).option("checkpointLocation", f"{checkpoint_dir}/query")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="4 hours")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def landed_page_list(spark: SparkSession, raw_root: str) -> DataFrame:
    """The landed pages of a raw zone, one row per response."""
    return read_raw_zone(spark, raw_root).select(*LANDED_COLUMNS)
