"""A global rank 1..n that never funnels all rows through one task.

``row_number()`` over a window without ``partitionBy`` sorts every row in a single task.
Here Spark deals the rows to partitions by ranges of the sort key. Each row keeps the number
of its partition, rows are numbered inside each one, and a table with one row per partition
holds how many come before it. The ranks depend only on the data, not on the partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.runtime import cut_lineage


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    weight: str | None = None,
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add ``name`` = running sum of ``weight`` (1 per row when None) in ascending order of
    ``keys`` within each group of ``by``; with no weight this is the rank 1..n.

    ``keys`` should make the order total (end with a unique key); rows equal in all keys
    get distinct ranks in an unspecified order. Null keys sort first. ``by`` must have few
    distinct values (strata, column names): the offset table has one row per group and
    partition.
    """
    by = list(by)
    amount = F.lit(1).cast("long") if weight is None else F.col(weight)
    order = [F.col(k).asc_nulls_first() for k in keys]
    dealt = df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in by], *order)
    # Written before it is read twice: the partitions must be the same both times.
    dealt = cut_lineage(dealt.withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*by, "_range").agg(F.sum(amount).alias("_n")).select(
        *[F.col(k).alias(f"_by_{k}") for k in by], F.col("_range").alias("_of"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    inside = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same = dealt["_range"] == offsets["_of"]
    for k in by:
        same &= dealt[k].eqNullSafe(offsets[f"_by_{k}"])
    return (
        dealt.join(F.broadcast(offsets), same)
        .withColumn(name, F.col("_offset") + F.sum(amount).over(inside))
        .select(*df.columns, name)
    )


def global_rank(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Rank 1..n in ascending order of ``keys`` within each group of ``by``
    (see :func:`running_total`)."""
    return running_total(df, keys, None, by, name).withColumn(name, F.col(name).cast("long"))
