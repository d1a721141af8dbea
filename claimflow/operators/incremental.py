"""Incremental refresh of the current-claims table.

The high-water mark is the newest ``_ingested_at`` already in the current
table.  Only staging rows strictly newer than it are considered, globally
rather than per key, so a row stamped exactly at the mark is skipped even
for a new key.  An empty table has a NULL mark and admits every row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.upsert import delete_by_key
from claimflow.operators.versions import latest_per_key
from claimflow.schemas import CURRENT_COLUMNS, INGESTED_AT, KEY, STAGING_COLUMNS


def high_water_mark(current: DataFrame) -> DataFrame:
    """One row, ``mark``: the greatest ``_ingested_at``; NULL for an empty table."""
    return current.agg(F.max(INGESTED_AT).alias("mark"))


def newer_than_mark(staging: DataFrame, current: DataFrame) -> DataFrame:
    """Staging rows stamped strictly after the current table's mark.

    The mark is an uncorrelated scalar subquery, evaluated once; the filter
    then runs where the staging rows are, with no shuffle of staging.
    """
    mark = high_water_mark(current).scalar()
    # One reference to the subquery; an empty table's NULL mark admits all rows.
    floor = F.coalesce(mark, F.lit("0001-01-01T00:00:00Z").cast("timestamp"))
    return staging.where(F.col(INGESTED_AT) > floor)


def fold_in(current: DataFrame, new_rows: DataFrame, key: str = KEY) -> DataFrame:
    """Current claims once the newest version of each new row's key has replaced that key's row."""
    fresh = latest_per_key(new_rows.select(*STAGING_COLUMNS), key)
    kept = delete_by_key(current.select(*CURRENT_COLUMNS), new_rows, key)
    return kept.unionByName(fresh.select(*CURRENT_COLUMNS))


def refresh_current(staging: DataFrame, current: DataFrame, key: str = KEY) -> DataFrame:
    """Current claims after folding in every staging row newer than the mark.

    Other keys keep their rows; keys are never deleted.  Running it again on
    its own output changes nothing, because no staging row is newer than the
    new mark.
    """
    return fold_in(current, newer_than_mark(staging.select(*STAGING_COLUMNS), current), key)
