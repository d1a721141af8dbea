"""Mixing documents of several sources so that each takes its share of the words.

Sources get word targets by weight, none more than it can give.  A document's
expected copies follow from its source's target and its own preference.  Their
whole part is taken for certain; the rest of the target is filled by Pareto
order sampling: each document draws random odds and divides them by its odds
of inclusion, and the lowest quotients are taken until their words are enough.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import written
from claimflow.sources.tables import broadcast_if_small

# Steps into which the sampling order of a source is cut before it is summed.
STEPS = 1 << 14
# Rows of a name and a few numbers that each executor may hold.
BROADCAST_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def filled(groups: DataFrame, within: list[str]) -> DataFrame:
    """Add ``filled``: what each group gets of ``wanted``, dealt by ``weight`` up to its ``limit``.

    What a group at its limit leaves over is dealt again by weight among the
    others.  So every group below its limit gets one common level times its
    weight: the level at the first group, in the order in which they reach
    their limits, that stays below.
    """
    reached = F.coalesce(F.try_divide("limit", "weight"), F.lit(0.0))
    earlier = Window.partitionBy(*within).orderBy(reached, "weight").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*within)
    left = F.col("wanted") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = groups.withColumn("level", F.try_divide(left, weight_left))
    level = F.max(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))).over(everything)
    share = F.greatest(F.lit(0.0), F.least(F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit"))))
    return levels.withColumn("filled", share).drop("level")


def source_targets(sizes: DataFrame, weights: tuple, share: float, most: float) -> DataFrame:
    """``target`` words of each ``source``, given its ``source_size``.

    All targets together are ``share`` of all words.  Sources in the order of
    their names, NULL last, have the ``weights`` in turn, and no target passes
    ``most`` times its source's size.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = sizes.select(
        "source", "source_size",
        F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights)))).alias("weight"),
        (F.col("source_size") * F.lit(most)).alias("limit"),
        (F.sum("source_size").over(Window.partitionBy()) * F.lit(share)).alias("wanted"),
    )
    return filled(dealt, []).select("source", "source_size", F.col("filled").alias("target"))


def length_preference(size: Column) -> Column:
    """From 1 for one word by a quarter per doubling: longer documents show more context.

    Whole steps only, so a source has few groups of equal preference.
    """
    return 1 + F.floor(F.log2(F.greatest(size, F.lit(1)))) / 4


def mix_sources(
    documents: DataFrame, weights: tuple = (5, 2, 1), share: float = 1.5, most: float = 2.0,
    preference=length_preference, seed: int = 0, key: str = "doc_id",
) -> DataFrame:
    """How many words the mix takes of every document.

    ``documents`` has the columns ``key`` names, ``text`` and ``source``;
    others are ignored.  Returns the key, ``size`` (words of the text, 0 for
    NULL), ``source_size``, ``target`` (of the document's source) and
    ``taken``: its size times the copies taken, never more than ``most``.
    ``preference`` gives a document's wish to be taken, relative to others of
    its source, from its size.  A source misses its target by half a document
    at most.  The draw depends on seed, key and text only, so runs agree;
    repeated rows draw alike and are told apart by order alone.  An empty
    table gives no rows.
    """
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col("text")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = written(
        documents.select(F.col(key).alias("document"), "source", word_count(F.col("text")).alias("size"), draw.alias("draw")),
        "sized-documents",
    ).withColumn("preference", preference(F.col("size")).cast("double"))

    groups = written(sized.groupBy("source", "preference").agg(F.sum("size").alias("group_size")), "mix-groups")
    sizes = groups.groupBy("source").agg(F.sum("group_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of")
    groups = groups.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "preference", "source_size", "target", "group_size", F.col("target").alias("wanted"),
        (F.col("preference") * F.col("group_size")).alias("weight"), (F.col("group_size") * F.lit(most)).alias("limit"),
    )
    # Copies a hair under a whole number are that number.
    copies = F.round(F.coalesce(F.try_divide("filled", "group_size"), F.lit(0.0)), 9)
    groups = written(
        filled(groups, ["source"]).select(
            F.col("source").alias("of"), F.col("preference").alias("preferred"), "source_size", "target", "group_size",
            F.floor(copies).alias("whole"), (copies - F.floor(copies)).alias("inclusion"),
        ),
        "mix-groups",
    )

    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("preference") == F.col("preferred"))
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - F.col("inclusion"))
    ranked = sized.join(broadcast_if_small(groups, BROADCAST_ROWS), same).withColumn(
        "order", F.when(F.col("inclusion") > 0, odds / (odds + F.col("inclusion")))
    ).withColumn("step", F.floor(F.col("order") * STEPS))

    # The words of whole steps tell in which step each source's sample ends.
    certain = groups.groupBy("of").agg((F.max("target") - F.sum(F.col("whole") * F.col("group_size"))).alias("open"))
    so_far = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = ranked.where("step is not null").groupBy("source", "step").agg(F.sum("size").alias("words"))
    steps = steps.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
    last = steps.join(certain, F.col("source").eqNullSafe(F.col("of"))).where("before < open").groupBy("of").agg(
        F.max("step").alias("last_step"), F.max("before").alias("before"), F.first("open").alias("open")
    ).withColumnRenamed("of", "ending")
    ranked = ranked.join(
        broadcast_if_small(written(last, "mix-ends"), BROADCAST_ROWS), F.col("source").eqNullSafe(F.col("ending")), "left"
    )

    in_step = Window.partitionBy("source").orderBy("order", "document", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(in_step) - F.col("size") / 2
    at_end = F.coalesce(F.col("step") == F.col("last_step"), F.lit(False))
    ending = ranked.where(at_end).withColumn("chosen", middle <= F.col("open"))
    others = ranked.where(~at_end).withColumn("chosen", F.coalesce(F.col("step") < F.col("last_step"), F.lit(False)))
    return others.unionByName(ending).select(
        F.col("document").alias(key), "size", "source_size", "target",
        (F.col("size") * (F.col("whole") + F.col("chosen").cast("int"))).cast("long").alias("taken"),
    )
