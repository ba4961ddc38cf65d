"""Streaming reads of the raw tables as they land.

A micro-batch takes files up to a total size, or a fixed number of them when asked. Each batch has
costs of its own, so a table in many small files must not need as many batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.tables import (
    LINE_EXPORT_COLUMNS,
    ORDER_LINE_COLUMNS,
    schema_of,
    table_path,
)

# Bytes of stored files that one micro-batch takes at most; a larger file is a batch by itself.
BATCH_BYTES = 1 << 30


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream source watches a folder; a table stored as one file is named through
    a one-file glob so the same reader works for both layouts."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _stream(spark: SparkSession, path: str, columns: dict[str, str], files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema_of(columns))
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_stream_path(spark, path))


def stream_order_lines(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return _stream(spark, table_path(tables_dir, "order_lines"), ORDER_LINE_COLUMNS, files_per_batch)


def stream_line_exports(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return _stream(spark, table_path(tables_dir, "line_exports"), LINE_EXPORT_COLUMNS, files_per_batch)
