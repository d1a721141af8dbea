"""Path-based tables that readers always see whole.

Plain Parquet has no transactions, and overwriting a path that the plan is
still reading destroys it.  A table is therefore a folder of immutable
versions: each write goes to a new ``v=<n>`` subfolder, and a version is
visible only once its committer has written ``_SUCCESS``.  Readers pick the
newest committed version, so they see the old table or the new one, never
a mix.  One writer per table is assumed.

A large table that small loads change is cut into parts by a hash of its key.
Its versions are then only lists of part folders, so a load writes the parts
that hold its keys and lists the other ones where they are.

Scratch and output folders come from ``spark.checkpoint.dir``, the shared
folder the cluster names for reliable checkpoints; nothing is written to a
machine-local temporary folder.
"""

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return str(root).rstrip("/")


def run_name() -> str:
    """A folder name that no other run has."""
    return f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/claimflow/{job}/{run_name()}"


def version_folders(spark: SparkSession, table: str) -> list[str]:
    """All version folders of ``table``, oldest first, those of crashed writes included."""
    jpath, fs = _fs(spark, table)
    if not fs.exists(jpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
    return [f"{table.rstrip('/')}/{n}" for n in sorted(names) if n.startswith("v=")]


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Committed version folders of ``table``, oldest first."""
    return [v for v in version_folders(spark, table) if exists(spark, f"{v}/_SUCCESS")]


def latest_version(spark: SparkSession, table: str) -> str | None:
    versions = committed_versions(spark, table)
    return versions[-1] if versions else None


def _next_version(spark: SparkSession, table: str) -> str:
    """A name after every existing version, also one that a crashed write left without a commit."""
    taken = version_folders(spark, table)
    seq = int(taken[-1].rsplit("v=", 1)[1]) + 1 if taken else 1
    return f"{seq:012d}"


def publish(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the table's next version and return its folder.

    The write fails rather than replace anything already there.
    """
    path = f"{table.rstrip('/')}/v={_next_version(df.sparkSession, table)}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


# Parts of a table cut by key; a larger table wants more, of about a gigabyte each.
KEY_PARTS = 32
# Keys are short ids, so this many take a few dozen megabytes on each executor.
BROADCAST_KEYS = 500_000


def part_of(key: str, parts: int) -> Column:
    """The part of a table cut by ``key`` that holds a row."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def part_folders(spark: SparkSession, table: str) -> dict[int, str]:
    """The current folder of each part; a part without rows has none."""
    path = latest_version(spark, table)
    return {} if path is None else {r["part"]: r["folder"] for r in spark.read.parquet(path).collect()}


def read_parts(spark: SparkSession, table: str, schema, parts=None) -> DataFrame:
    """The rows of a table cut by key, or of some of its parts."""
    folders = [f for part, f in sorted(part_folders(spark, table).items()) if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def publish_parts(spark: SparkSession, frames: Iterable[DataFrame], table: str, key: str, parts: int = KEY_PARTS, replaced=None) -> str:
    """Write ``frames`` as the next version of a table cut by ``key``, and return the version's folder.

    The frames are written one after the other, and no two hold rows of the same
    part.  With ``replaced``, they hold the new rows of those parts only; all other
    parts keep their files.  Rows are spread by part and evened out, so that
    neither many small files nor one task for a frequent key come of it.
    """
    version = _next_version(spark, table)
    folders = {} if replaced is None else {p: f for p, f in part_folders(spark, table).items() if p not in replaced}
    for df in frames:
        files = f"{table.rstrip('/')}/files/{version}-{uuid.uuid4().hex[:8]}"
        cut = df.withColumn("part", part_of(key, parts)).hint("rebalance", F.col("part"))
        cut.write.partitionBy("part").parquet(files)
        jpath, fs = _fs(spark, files)
        names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
        folders |= {int(n.removeprefix("part=")): f"{files}/{n}" for n in names if n.startswith("part=")}
    path = f"{table.rstrip('/')}/v={version}"
    listed = spark.createDataFrame(sorted(folders.items()), "part int, folder string")
    listed.coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def _parts_at_once(rows: DataFrame, key: str, parts: int) -> list[list[int]]:
    """The parts that hold a key of ``rows``, in groups of at most ``BROADCAST_KEYS`` keys or one part."""
    counts = rows.groupBy(part_of(key, parts).alias("part")).agg(F.count_distinct(key).alias("n")).collect()
    groups, held = [], 0
    for part, n in sorted(counts):
        if not groups or held + n > BROADCAST_KEYS:
            groups.append([])
            held = 0
        groups[-1].append(part)
        held += n
    return groups


def rewrite_touched(table: str, rows: DataFrame, key: str, schema, change, initial: DataFrame, parts: int = KEY_PARTS) -> None:
    """Apply ``change(old, rows)`` to the parts of ``table`` that hold a key of ``rows``.

    The first time, the whole table is built from ``initial``.  Later, ``change``
    gets so many parts at a time that the keys of their new rows can be sent to
    every executor; a join by key then leaves the old rows where they are, also
    for a large load.  Only part numbers and counts come to the driver.
    """
    spark = rows.sparkSession
    if latest_version(spark, table) is None:
        publish_parts(spark, [change(initial, rows)], table, key, parts)
        return
    groups = _parts_at_once(rows, key, parts)
    if not groups:
        return
    changed = (
        change(read_parts(spark, table, schema, group), rows.where(part_of(key, parts).isin(group))) for group in groups
    )
    # Each group reads the new rows again.
    keep = len(groups) > 1 and not rows.is_cached
    if keep:
        rows.persist()
    try:
        publish_parts(spark, changed, table, key, parts, {part for group in groups for part in group})
    finally:
        if keep:
            rows.unpersist()


def read_latest(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The newest committed version of ``table``, or None when there is none."""
    path = latest_version(spark, table)
    if path is None:
        return None
    if exists(spark, f"{table.rstrip('/')}/files"):
        folders = list(part_folders(spark, table).values())
        return read_parts(spark, table, schema or spark.read.parquet(*folders).schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
