"""Small helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow import storage


def written(frame: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``frame`` written once under the shared checkpoint folder and read back.

    Later steps read the files, so neither a lost executor nor a second
    reader runs the plan again.
    """
    path = f"{storage.new_work_dir(frame.sparkSession, job)}/table"
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def text_key(key: str, text: str, *also: str) -> list[Column]:
    """Columns that tell rows apart: the key, a hash of the text and its length.

    Rows alike in all three have the same text (and the same ``also``
    columns), so any result derived from these holds for each of them, also
    when keys repeat or are NULL.
    """
    return [
        F.col(key).alias("_key"),
        F.xxhash64(F.col(text), *map(F.col, also)).alias("_hash"),
        F.coalesce(F.length(F.col(text)), F.lit(-1)).alias("_length"),
    ]


KEY = ["_key", "_hash", "_length"]


def join_by_key(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join two frames that carry the ``text_key`` columns; NULL keys match each other."""
    renamed = right.withColumnsRenamed({c: f"{c}_right" for c in KEY})
    condition = [F.col(c).eqNullSafe(F.col(f"{c}_right")) for c in KEY]
    joined = left.join(renamed, condition[0] & condition[1] & condition[2], how)
    return joined if how == "left_semi" else joined.drop(*[f"{c}_right" for c in KEY])
