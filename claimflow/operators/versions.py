"""Version order of staged claims and top-1 per key.

Versions of a key are ordered newest first by ``_ingested_at``, then
``_fetched_at`` (NULL last), then every remaining column in table order,
each descending with NULL last.  The order is total up to exact duplicate
rows, which are interchangeable, so results never depend on input order or
partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.schemas import CURRENT_COLUMNS, FETCHED_AT, INGESTED_AT, KEY, STAGING_COLUMNS


def version_order(columns=STAGING_COLUMNS, key: str = KEY, ascending: bool = False) -> list[Column]:
    """Sort expressions placing a key's newest version first.

    With ``ascending`` the exact reverse (ascending, NULLs first): oldest first.
    """
    rest = [c for c in columns if c not in (key, INGESTED_AT, FETCHED_AT, "rn")]
    lead = [INGESTED_AT] + ([FETCHED_AT] if FETCHED_AT in columns else [])
    if ascending:
        return [F.col(c).asc_nulls_first() for c in lead + rest]
    return [F.col(c).desc_nulls_last() for c in lead + rest]


def latest_per_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """Keep each key's first version and number it ``rn = 1``.

    Planned as ``row_number() ... = 1``, which Catalyst turns into a partial
    ``WindowGroupLimit`` before the shuffle: every map task forwards at most
    one row per key, so a hot key (the placeholder id) costs one row per task
    rather than a third of the table in one task.
    """
    w = Window.partitionBy(key).orderBy(*version_order(df.columns, key))
    return (
        df.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") == 1)
        .select(*[c for c in df.columns], F.col("rn").cast("int").alias("rn"))
    )


def current_from_staging(staging: DataFrame) -> DataFrame:
    """The current-claims table from a staging table: latest version per key."""
    return latest_per_key(staging).select(*CURRENT_COLUMNS)


def number_versions(df: DataFrame, key: str = KEY) -> DataFrame:
    """Number every row within its key, oldest first, with the key's row count.

    Adds ``version`` (1 for the oldest, exact duplicates consecutive) and
    ``n_versions``.  A plain window over the key would put a hot key's rows
    in one task.  Instead rows are numbered within their key and pair of
    stamps, which splits a hot key into many groups, and the rows of the
    key's earlier groups are added.  Those come from one count per group, so
    they stay small however large a key grows.
    """
    stamps = [c for c in (INGESTED_AT, FETCHED_AT) if c in df.columns]
    group = [key, *stamps]
    within = Window.partitionBy(*group).orderBy(*version_order(df.columns, key, ascending=True))
    earlier = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in stamps])
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(c).alias(f"_g_{c}") for c in group],
        F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(key)).alias("_total"),
    )
    same = F.lit(True)
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    return df.withColumn("_local", F.row_number().over(within)).join(counts, same).select(
        *df.columns,
        (F.col("_local") + F.col("_offset")).cast("int").alias("version"),
        F.col("_total").cast("int").alias("n_versions"),
    )
