"""Passing on each landed page once, as raw files arrive on a stream."""

import datetime as _dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from claimflow.operators.coverage import LOOKBACK
from claimflow.sources.raw_zone import envelope_claim_count, parse_envelopes

PAGE = "path string, source_name string, landed_date date, landed_at timestamp, n_claims int"
_MICRO = _dt.timedelta(microseconds=1)


def unique_pages(files: DataFrame, within: _dt.timedelta = LOOKBACK) -> DataFrame:
    """Files of a stream, without those whose content was passed on at most ``within`` before.

    Files must arrive in the order of their landing, by an hour at most out of
    it.  The state holds, per content, only when it was last passed on, and
    forgets it once nothing that still can arrive is near enough.  A dropped
    copy does not prolong that time.  Empty files are left out.
    """
    span = within // _MICRO

    def pass_on(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pages = pd.concat(list(batches)).sort_values(["landed_micros", "path_bytes"])
        last, passed = state.get[0] if state.exists else None, []
        for at in pages["landed_micros"]:
            passed.append(last is None or at - last > span)
            last = at if passed[-1] else last
        state.update((last,))
        state.setTimeoutTimestamp(max((last + span) // 1000, state.getCurrentWatermarkMs()) + 1)
        chosen = pages[passed]
        yield chosen[["path", "source_name", "landed_date", "landed_micros", "n_claims"]].astype({"n_claims": "Int32"})

    parsed = parse_envelopes(files.where("content <> ''").withWatermark("landed_at", "1 hour"))
    pages = parsed.select(
        F.sha2("content", 256).alias("digest"), "path", F.col("path").cast("binary").alias("path_bytes"), "source_name",
        "landed_date", "landed_at", F.unix_micros("landed_at").alias("landed_micros"),
        F.when(F.col("is_object"), envelope_claim_count()).alias("n_claims"),
    )
    passed = pages.groupBy("digest").applyInPandasWithState(
        pass_on, "path string, source_name string, landed_date date, landed_micros long, n_claims int",
        "last_passed long", "append", GroupStateTimeout.EventTimeTimeout,
    )
    return passed.select("path", "source_name", "landed_date", F.timestamp_micros("landed_micros").alias("landed_at"), "n_claims")


def run_unique_pages(source: DataFrame, table: str, checkpoint_dir: str, within: _dt.timedelta = LOOKBACK, available_now: bool = True):
    """Append the pages that ``unique_pages`` passes on to ``table``, each once, also after a restart."""
    writer = unique_pages(source, within).writeStream.format("parquet").option("path", table).outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="4 hours")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
