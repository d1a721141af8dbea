"""Delete-then-insert loads of a normalised batch into the staging table.

The batch always wins, even when older: every staged row of a key that the
batch carries is replaced by all of the batch's rows for it.  This is not a
merge; applying a batch twice gives the same table.  NULL keys match
nothing (``left_anti``, not ``NOT IN``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.schemas import KEY
from claimflow.sources.tables import as_staging, broadcast_if_small
from claimflow.storage import BROADCAST_KEYS


def batch_keys(batch: DataFrame, key: str = KEY) -> DataFrame:
    """The batch's distinct keys, aggregated map-side before any shuffle."""
    return batch.select(key).where(F.col(key).isNotNull()).distinct()


def delete_by_key(target: DataFrame, batch: DataFrame, key: str = KEY) -> DataFrame:
    """Target rows whose key occurs nowhere in the batch; duplicates stay.

    The batch's distinct keys are counted first.  Up to ``BROADCAST_KEYS`` of
    them go to every executor and the target stays where it is; more are
    joined by a shuffle.
    """
    keys = broadcast_if_small(batch_keys(batch, key), BROADCAST_KEYS)
    return target.join(keys, on=key, how="left_anti")


def upsert(target: DataFrame, batch: DataFrame, key: str = KEY) -> DataFrame:
    """Replace every target row of each incoming key by the batch's rows."""
    return as_staging(delete_by_key(target, batch, key)).unionByName(as_staging(batch))


def append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Append the batch with no key check: both bags, columns matched by name."""
    return as_staging(target).unionByName(as_staging(batch))


def row_count(df: DataFrame, name: str = "rows_loaded") -> DataFrame:
    """One row counting every row of ``df``, duplicates included."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))
