"""Every version of each order line, with the time from which and until which it was valid.

A line is known first from the line table and then from each export that corrects it. Of the
exports of one moment the last record counts, found with a partial aggregate, so a record that was
exported many times is not a large group. What a line's window then sorts is one row per moment at
which the line was exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What makes a version: a change in any of these columns.
VERSIONED = ["order_id", "user_id", "order_date", "amount", "unit_price", "total_basket", "category4", "branch_region"]


def line_versions(lines: DataFrame, valid: DataFrame) -> DataFrame:
    """One row per version of a line, numbered from 1, from ``lines`` (each once) and valid exports.

    ``valid_from`` is the time of the export, null for what the line table holds; ``valid_to`` is
    when the next version begins, null for the current one. Exports that repeat the values before
    them make no version; a return to older values does.
    """
    values = F.struct(*VERSIONED).alias("values")
    last = F.max(F.struct("export_row", values)).alias("last")
    exported = valid.groupBy("line_id", F.col("exported_at").alias("valid_from")).agg(last)
    known = lines.select("line_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), values)
    known = known.union(exported.select("line_id", "valid_from", "last.values"))
    order = Window.partitionBy("line_id").orderBy(F.col("valid_from").asc_nulls_first())
    # A line's first row has nothing before it, and a struct never equals null.
    changed = known.withColumn("before", F.lag("values").over(order)).filter(~F.col("values").eqNullSafe(F.col("before")))
    return changed.select(
        "line_id", F.row_number().over(order).alias("version"), "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), "values.*",
    )


def lines_as_of(versions: DataFrame, moment: str) -> DataFrame:
    """The lines as they were known at a moment, given as text like ``2024-01-15 00:00:00``."""
    at = F.lit(moment).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return versions.filter(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
