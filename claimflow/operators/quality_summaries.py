"""Small mergeable summaries of staged claims, one per source and day.

A summary holds an exact row count, a distinct-count sketch of the claim ids
and a quantile sketch of the amounts.  Summaries of any days can be joined,
and a new day needs none of the others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.fields import utc_date
from claimflow.schemas import INGESTED_AT, KEY

# About 0.8% typical error of distinct counts, a few kilobytes a summary.
ID_SKETCH_BITS = 14
# About 0.2% typical error of ranks.
AMOUNT_SKETCH_SIZE = 2000


def summarise_days(staging: DataFrame) -> DataFrame:
    """One summary per source system and UTC day of ingestion."""
    return staging.groupBy("source_system", utc_date(F.col(INGESTED_AT)).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_agg(KEY, ID_SKETCH_BITS).alias("ids"),
        F.kll_sketch_agg_double(F.col("total_billed_amount_usd").cast("double"), AMOUNT_SKETCH_SIZE).alias("amounts"),
    )


def summary_of_range(summaries: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Rows, distinct claims and amounts per source over a range of days, both ends included."""
    for day, bound in ((first_day, F.col("day") >= F.lit(first_day)), (last_day, F.col("day") <= F.lit(last_day))):
        if day is not None:
            summaries = summaries.where(bound)
    joined = summaries.groupBy("source_system").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).cast("bigint").alias("n_claims"),
        F.kll_merge_agg_double("amounts", AMOUNT_SKETCH_SIZE).alias("amounts"),
    )

    def quantile(rank: float):
        return F.when(F.kll_sketch_get_n_double("amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(rank)))

    return joined.select(
        "source_system", "n_rows", "n_claims", quantile(0.5).alias("median_amount"), quantile(0.95).alias("p95_amount")
    )
