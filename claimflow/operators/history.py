"""The history of every claim: which content was current from when to when."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.versions import version_order
from claimflow.schemas import CLAIM_COLUMNS, INGESTED_AT, KEY

# What a claim says, without its id and the times of its submission and load.
CONTENT = [c for c in CLAIM_COLUMNS if c not in (KEY, "date_submitted", INGESTED_AT)]


def states(staging: DataFrame) -> DataFrame:
    """The version of each claim that every run left current: one row per key and stamp.

    A stamp's newest version is current from then on.  Rows are numbered within
    key and stamp, and only one per map task goes on, so an id shared by a
    tenth of all rows is spread over as many groups as there were runs.
    """
    newest = Window.partitionBy(KEY, INGESTED_AT).orderBy(*version_order(staging.columns))
    numbered = staging.where(F.col(INGESTED_AT).isNotNull()).withColumn("_place", F.row_number().over(newest))
    return numbered.where("_place = 1").drop("_place")


def validity_intervals(staging: DataFrame) -> DataFrame:
    """One row per claim and longest run of equal content, with ``valid_from`` and ``valid_to``.

    Resubmissions that change nothing prolong the row before them.  A claim
    that changes and changes back has three rows.  ``valid_to`` is NULL for
    the content that is still current.  At any time, the rows valid then are
    the claims that were current.
    """
    in_time = Window.partitionBy(KEY).orderBy(INGESTED_AT)
    content = F.struct(*CONTENT)
    changed = states(staging).select(
        KEY, *CONTENT, F.col(INGESTED_AT).alias("valid_from"),
        (F.row_number().over(in_time) == 1).alias("_first"), content.eqNullSafe(F.lag(content).over(in_time)).alias("_same"),
    ).where("_first or not _same")
    following = Window.partitionBy(KEY).orderBy("valid_from")
    return changed.select(KEY, *CONTENT, "valid_from", F.lead("valid_from").over(following).alias("valid_to"))
