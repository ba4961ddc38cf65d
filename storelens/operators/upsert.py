"""Merging re-exported lines into the order-line table.

For each line the winning export record is the latest by ``exported_at`` (ties: larger
``export_row``), picked with a ``max`` over a struct: a partial aggregate, so a line
exported in many batches is not a hot key. Winners then replace or add lines through one
full outer join on ``line_id``. The result depends only on the set of valid records, so
applying batches one by one in batch order gives the same table as applying them at once,
and re-applying the same exports changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_COLUMNS = [
    "line_id", "order_id", "user_id", "order_date", "order_year", "order_month", "amount",
    "unit_price", "total_basket", "category1", "category2", "category3", "category4",
    "branch_region", "ingested_at",
]
_TAKEN = [
    "order_id", "user_id", "order_date", "order_year", "order_month", "amount", "unit_price",
    "total_basket", "category4", "branch_region",
]
_KEPT_UNLESS_NULL = ["category1", "category2", "category3"]


def latest_exports(valid: DataFrame) -> DataFrame:
    """One winning valid export record per line."""
    payload = [c for c in valid.columns if c not in ("line_id",)]
    best = valid.groupBy("line_id").agg(
        F.max(F.struct("exported_at", "export_row", *[c for c in payload if c not in ("exported_at", "export_row")])).alias("_w")
    )
    return best.select("line_id", "_w.*")


def upsert_lines(lines: DataFrame, valid: DataFrame) -> DataFrame:
    """Lines (each once) with the winning exports applied; ``source`` tells which."""
    win = latest_exports(valid)
    old = lines.select(*LINE_COLUMNS)
    new = win.select(
        "line_id",
        *[F.col(c).alias(f"_x_{c}") for c in _TAKEN + _KEPT_UNLESS_NULL],
        F.col("exported_at").alias("_x_exported_at"),
        F.lit(True).alias("_x_hit"),
    )
    both = old.join(new, "line_id", "full_outer")
    hit = F.coalesce(F.col("_x_hit"), F.lit(False))
    cols = [F.col("line_id")]
    for c in LINE_COLUMNS[1:]:
        if c in _TAKEN:
            cols.append(F.when(hit, F.col(f"_x_{c}")).otherwise(F.col(c)).alias(c))
        elif c in _KEPT_UNLESS_NULL:
            # An export without a category path keeps the line's categories; the export
            # sets all three together or none.
            cols.append(
                F.when(hit & F.col("_x_category1").isNotNull(), F.col(f"_x_{c}"))
                .otherwise(F.col(c)).alias(c)
            )
        else:
            cols.append(F.when(hit, F.col("_x_exported_at")).otherwise(F.col(c)).alias(c))
    cols.append(F.when(hit, F.lit("export")).otherwise(F.lit("lines")).alias("source"))
    return both.select(*cols)
