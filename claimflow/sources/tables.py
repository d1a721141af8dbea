"""Reading the intake's Parquet tables by name from a table root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.schemas import CURRENT_COLUMNS, STAGING_COLUMNS, STAGING_SCHEMA


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``."""
    return spark.read.parquet(table_path(root, name))


def broadcast_if_small(keys: DataFrame, most_rows: int) -> DataFrame:
    """``keys``, marked for broadcast when counted to be at most ``most_rows``.

    Larger ones are left to a shuffle join.  Rows must be narrow: ids or digests.
    """
    return F.broadcast(keys) if keys.limit(most_rows + 1).count() <= most_rows else keys


def as_staging(df: DataFrame) -> DataFrame:
    """Project any claim-shaped frame onto the fifteen staging columns by name.

    Columns are matched by name and cast to the staging types, so a partition
    column that a reader appends last is moved back into table order; a
    column the frame lacks is NULL.
    """
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in STAGING_SCHEMA.fields
    ])


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Read a staging-shaped Parquet dataset in table column order."""
    return as_staging(spark.read.parquet(path))


def as_current(df: DataFrame) -> DataFrame:
    """Order a current-claims frame's columns as the table defines them."""
    return df.select(*CURRENT_COLUMNS)


__all__ = ["table_path", "read_table", "broadcast_if_small", "as_staging", "read_staging", "as_current", "STAGING_COLUMNS"]
