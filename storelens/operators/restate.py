"""Restating revenue after corrections, by spreading again only the orders that they touch.

An exported line changes the order that it leaves and the one that it joins. All other orders
keep the revenue that was computed before; the result equals enriching the merged table anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import sum_or_zero
from storelens.operators.revenue import enrich_revenue
from storelens.operators.upsert import LINE_COLUMNS, upsert_lines
from storelens.runtime import cut_lineage

REVENUE_COLUMNS = ["gross_revenue", "net_revenue", "discount_amount"]


def touched_orders(lines: DataFrame, valid: DataFrame) -> DataFrame:
    """Orders that some valid export record takes a line from or puts one into."""
    exported = valid.select("line_id").distinct()
    left = lines.select("line_id", "order_id").join(exported, "line_id", "left_semi").select("order_id")
    return left.union(valid.select("order_id")).distinct()


def restate_revenue(enriched: DataFrame, valid: DataFrame, touched: DataFrame) -> DataFrame:
    """The merged lines with their revenue, from lines enriched before the corrections, the
    valid export records and the orders that these touch. ``source`` is export or lines."""
    columns = [*LINE_COLUMNS, *REVENUE_COLUMNS]
    kept = enriched.join(touched, "order_id", "left_anti").select(*columns, F.lit("lines").alias("source"))
    old = enriched.join(touched, "order_id", "left_semi")
    again = enrich_revenue(cut_lineage(upsert_lines(old, valid)), deduplicate=False)
    return kept.unionByName(again.select(*columns, "source"))


def revenue_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Net revenue per till month and top category in both tables, and the exported lines there.
    The tables are stacked and summed once, so groups found in only one of them stay."""
    keys = ["order_year", "order_month", "category1"]
    old = before.select(*keys, F.col("net_revenue").alias("revenue_before"))
    new = after.select(*keys, F.col("net_revenue").alias("revenue_after"), (F.col("source") == "export").alias("exported"))
    return old.unionByName(new, allowMissingColumns=True).groupBy(*keys).agg(
        sum_or_zero("revenue_before").alias("revenue_before"),
        sum_or_zero("revenue_after").alias("revenue_after"),
        F.count_if("exported").alias("export_lines"),
    )
