"""Small column expressions shared by the operators; all stay JVM-side and codegen'd."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_or_zero(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` when ``den > 0``, else 0; never divides by zero under ANSI mode."""
    return F.when(den > 0, F.lit(scale) * num / den).otherwise(F.lit(0.0))


def broadcast_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """Hints a broadcast of a table that is counted first and has at most ``rows`` rows; a
    larger one is left to Spark's own choice of join. For tables that are cheap to count."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def repartition_by_size(df: DataFrame, *keys: str, rows: int = 250_000) -> DataFrame:
    """Hash-partitions by ``keys`` into parts of about so many rows, and at least one per core: a
    task needs no more memory when the table grows. The table is counted first, which for stored
    Parquet reads only the footers."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))
    return df.repartition(parts, *keys)


def ceil_div(a: Column, b: Column) -> Column:
    """Exact ceiling of a / b for integers a >= 0 and b > 0.

    The numerator is first made a multiple of b, so the division is exact below 2**53.
    """
    x = a + b - F.lit(1)
    return ((x - F.pmod(x, b)) / b).cast("long")


def dense_order(*cols: str | Column) -> list[Column]:
    return [col_of(c) for c in cols]


def best_first(score: str | Column) -> Column:
    """Descending order in which scores that differ only by rounding are ties."""
    return F.round(col_of(score), 12).desc()


def small_table_rank(order: Sequence[Column], partition: Sequence[str | Column] = ()) -> Column:
    """row_number over a window, for tables whose size is bounded by a dimension
    (months, categories, regions, clusters), never by the number of lines or customers."""
    w = Window.orderBy(*order)
    if partition:
        w = Window.partitionBy(*[col_of(p) for p in partition]).orderBy(*order)
    return F.row_number().over(w)


def day_span(start: Column, end: Column) -> Column:
    """Days of 24 hours with their fractions between two wall-clock times, whatever the time zone."""
    return (end - start).cast("interval second").cast("decimal(20, 6)").cast("double") / 86_400


def sum_or_zero(c: str | Column) -> Column:
    """A sum that is 0 rather than null over no values."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0.0))


def safe_names(values: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """A column name for each value that any table format and query can hold: letters, digits
    and underscores, and different from all others without regard to case."""
    used, names = {t.lower() for t in taken}, []
    for value in values:
        base = re.sub(r"\W+", "_", value).strip("_") or "item"
        name, n = base, 1
        while name.lower() in used:
            n += 1
            name = f"{base}_{n}"
        used.add(name.lower())
        names.append(name)
    return names


def pivot_items(lists: DataFrame, key: str, present: Column, absent: Column) -> DataFrame:
    """One column per distinct item of the lists ``items``, ``present`` where a row's list holds it.
    There is one row per ``key``, and nothing is grouped: a task holds one wide row at a time.
    Columns are named after the items; each keeps its item's exact name in its metadata, as
    ``item``. The items must be a catalogue that fits into a schema."""
    values = sorted(r.item for r in lists.select(F.explode("items").alias("item")).distinct().collect())
    named = zip(safe_names(values, [key]), values, strict=True)
    cells = [
        F.when(F.array_contains("items", v), present).otherwise(absent).alias(n, metadata={"item": v})
        for n, v in named
    ]
    return lists.select(key, *cells)
