"""Which submission times the fetches of each source asked for, and which none did.

Every fetch asks for the claims submitted within its lookback.  When a run
fails or comes late, a span of submission time is left that no fetch covers.
"""

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.fields import utc_day_start

LOOKBACK = _dt.timedelta(hours=4)


def covered_times(fetches: DataFrame, lookback: _dt.timedelta = LOOKBACK) -> DataFrame:
    """The span of submission time that each successful fetch asked for.

    ``fetches`` has one row per fetch: ``source_name``, ``status``, ``version``
    (the source's API version) and ``started``.  A v1 source can only be asked
    for whole days, so its span begins at 00:00 UTC.
    """
    since = F.timestamp_micros(F.unix_micros("started") - F.lit(lookback // _dt.timedelta(microseconds=1)))
    return fetches.where("status = 'success'").select(
        "source_name",
        F.when(F.col("version") == "v1", utc_day_start(since)).otherwise(since).alias("since"),
        F.col("started").alias("until"),
    )


def uncovered_times(covered: DataFrame) -> DataFrame:
    """Each source's longest spans between its first and last covered time that no fetch covers.

    Spans are read in order of their beginning.  One that begins after all
    earlier ones have ended leaves a gap; those that only touch leave none.
    """
    earlier = Window.partitionBy("source_name").orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    return (
        covered.distinct()
        .withColumn("covered_until", F.max("until").over(earlier))
        .where("since > covered_until")
        .select("source_name", F.col("covered_until").alias("gap_start"), F.col("since").alias("gap_end"))
    )
