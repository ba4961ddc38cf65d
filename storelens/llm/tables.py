"""Reading the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.runtime import new_run_folder


#: Texts are long: batches of Spark's usual 64 MB would take a Python task several times that.
BATCH_SIZE = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def use_small_batches(spark: SparkSession) -> None:
    """Bounds what a Python task gets at once, unless the session has a bound of its own."""
    if spark.conf.get(BATCH_SIZE[0], None) is None:
        spark.conf.set(*BATCH_SIZE)


def read_columns(spark: SparkSession, tables: str, name: str, **types: str) -> DataFrame:
    """The named columns of one table, cast to the given types; other columns aren't read."""
    use_small_batches(spark)
    table = spark.read.parquet(f"{tables}/{name}.parquet")
    return table.select(*(F.col(c).cast(t).alias(c) for c, t in types.items()))


def sample_labels(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids, those with the smallest hashes, marked for broadcasting:
    their number is the proof of their size. Rows without an id or a label are left out."""
    known = labels.select("doc_id", label).dropna()
    return F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(rows))


#: Lets Spark delete a query's shuffle files as soon as the query ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, label: str) -> DataFrame:
    """The table written to the shared folder and read again, so that Spark knows its size when
    it chooses a join, lost executors take nothing with them, and what was shuffled to make it
    no longer fills their disks."""
    spark, folder = df.sparkSession, new_run_folder(df.sparkSession, label)
    use_small_batches(spark)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)
