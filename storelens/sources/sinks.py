"""Saving result tables once, with a completion marker, and reading them back.

A saved table is a folder holding numbered versions (``v000001``, ``v000002``…), each a
Parquet dataset that Spark's committer closes with ``_SUCCESS``. Saving skips when a
complete version exists, writes the next version when overwrite is asked, and refuses to
go on when the newest version never completed (a stopped earlier write). Nothing is ever
deleted: older versions stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.runtime import new_run_folder

_MARKER = "_SUCCESS"


class IncompleteTableError(RuntimeError):
    """The target holds a version that an earlier write did not finish."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    """(number, folder, complete) of every version under ``path``, oldest first."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            folder = status.getPath().toString()
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(folder, _MARKER))
            out.append((int(name[1:]), folder, done))
    return sorted(out)


def latest_complete(spark: SparkSession, path: str, strict: bool = True) -> str | None:
    """Folder of the newest complete version, or None when there is none yet.

    With ``strict``, a newest version that never completed is an error; otherwise the
    newest complete one is used (a resumed job rewrites what a stop left unfinished).
    """
    versions = _versions(spark, path)
    if strict and versions and not versions[-1][2]:
        raise IncompleteTableError(f"{path}: version {versions[-1][0]} was never completed")
    done = [v for v in versions if v[2]]
    if not done:
        fs, hpath, _ = _fs(spark, path)
        if strict and fs.exists(hpath):
            raise IncompleteTableError(f"{path} exists but holds no complete table")
        return None
    return done[-1][1]


def saved_table(spark: SparkSession, path: str, strict: bool = True) -> DataFrame | None:
    """The newest complete version of a saved table, or None when there is none yet."""
    folder = latest_complete(spark, path, strict)
    return spark.read.parquet(folder) if folder else None


def child_tables(spark: SparkSession, root: str) -> list[str]:
    """Newest complete version folder of every saved table directly under ``root``."""
    fs, hpath, _ = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            folder = latest_complete(spark, status.getPath().toString(), strict=False)
            if folder:
                out.append(folder)
    return sorted(out)


def save_table(
    df: DataFrame, path: str, overwrite: bool = False, partition_by: list[str] | None = None,
    resume: bool = False,
) -> tuple[DataFrame, bool]:
    """Write ``df`` under ``path`` unless a complete table is already there.

    Returns the table as read back from storage, so later stages start from the saved
    files instead of recomputing the lineage, and whether this call wrote it. With
    ``resume``, an unfinished newest version is not an error: a new version is written.
    """
    spark = df.sparkSession
    if resume:
        versions = _versions(spark, path)
        newest_done = bool(versions) and versions[-1][2]
        existing = spark.read.parquet(versions[-1][1]) if newest_done else None
    else:
        existing = saved_table(spark, path)
    if existing is not None and not overwrite:
        return existing, False
    number = (_versions(spark, path) or [(0, "", True)])[-1][0] + 1
    folder = f"{path.rstrip('/')}/v{number:06d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return spark.read.parquet(folder), True


class ResultTables:
    """The result tables of a job, each under its own name in one folder.

    Without a folder, each run gets a fresh one in the shared checkpoint folder. Run again with
    the same folder, a job adds a new version of each table, and readers get the newest one.
    """

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.folder = (out_dir or new_run_folder(spark, job)).rstrip("/")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return it as read back, so that nothing is computed twice."""
        return save_table(df, f"{self.folder}/{name}", overwrite=True, resume=True)[0]

    def read(self, name: str) -> DataFrame | None:
        """The newest complete version of a table, or None."""
        return saved_table(self.spark, f"{self.folder}/{name}", strict=False)
