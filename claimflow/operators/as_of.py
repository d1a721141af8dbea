"""As-of joins: for each event, the version of its key that held at its time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def as_of(events: DataFrame, versions: DataFrame, key: str, block: int = DAY_MICROS) -> DataFrame:
    """Add ``found`` to every event: the last of its key's versions at or before its ``at``, else NULL.

    Both frames have the columns ``key`` names and ``at``, a number that grows
    with time; negate it on both sides to look ahead instead of back.
    ``versions`` has a struct ``version``, one per key and ``at``.  NULL keys
    find nothing.

    Events and versions are laid in one order and the last version is carried
    along, so no event meets more than one version.  Time is cut into blocks,
    which spreads a frequent key over many tasks; what held when a block began
    comes from one row per key and block.
    """
    cut = F.floor(F.col("at") / F.lit(block))
    event = F.struct(*[F.col(c) for c in events.columns])
    none = F.lit(None)
    known = versions.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), cut.alias("_block"), F.col("at").alias("_at"), "version")
    asked = events.select(F.col(key).alias("_key"), cut.alias("_block"), F.col("at").alias("_at"), event.alias("_event"))
    both = known.withColumn("_event", none.cast(asked.schema["_event"].dataType)).unionByName(
        asked.withColumn("version", none.cast(known.schema["version"].dataType))
    )
    # At equal times versions come first, so an event sees the one of its own time.
    so_far = Window.partitionBy("_key", "_block").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("_within", F.last("version", ignorenulls=True).over(so_far)).where("_event is not null")

    closing = known.groupBy("_key", "_block").agg(F.max_by("version", "_at").alias("closing"))
    blocks = asked.select("_key", "_block").distinct().join(closing, ["_key", "_block"], "full_outer")
    earlier = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    opening = blocks.select("_key", "_block", F.last("closing", ignorenulls=True).over(earlier).alias("_opening")).where("_opening is not null")
    found = within.join(opening, ["_key", "_block"], "left").withColumn("found", F.coalesce("_within", "_opening"))
    return found.select("_event.*", "found")
