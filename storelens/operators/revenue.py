"""Revenue allocation and the revenue and discount reports.

The till records what the customer paid for the whole order (``total_basket``) on every
line. Enrichment spreads that payment over the order's lines in proportion to their gross
value, so that line-level reports add up to what was actually paid.

Plan shape: one hash exchange on ``order_id`` serves both the removal of re-delivered line
copies and the per-order window, so enrichment costs a single shuffle of the line table.
Every report afterwards is a partial (map-side) aggregate followed by one small exchange
on the report keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import ratio_or_zero, repartition_by_size, small_table_rank, sum_or_zero

ENRICHED_COLUMNS = [
    "line_id", "order_id", "user_id", "order_date", "order_year", "order_month",
    "amount", "unit_price", "total_basket", "category1", "category4", "branch_region",
    "gross_revenue", "net_revenue", "discount_amount",
]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; re-delivered copies are exact, so any copy may stay.

    Lines are dealt by ``line_id`` into parts of limited size, so no task needs more memory when
    the table grows.
    """
    return repartition_by_size(lines, "line_id").dropDuplicates(["line_id"])


def gross_revenue(lines: DataFrame) -> DataFrame:
    """``gross_revenue = amount * unit_price`` (amount is a quantity, not money)."""
    return lines.withColumn("gross_revenue", F.col("amount") * F.col("unit_price"))


def order_gross_total(lines: DataFrame) -> DataFrame:
    """The order's gross total on each of its lines, as ``order_gross``."""
    return lines.withColumn(
        "order_gross", F.sum("gross_revenue").over(Window.partitionBy("order_id"))
    )


def net_revenue(lines: DataFrame) -> DataFrame:
    """The paid total shared out by gross value; 0 for orders whose gross is not positive."""
    share = F.col("gross_revenue") / F.col("order_gross") * F.col("total_basket")
    return lines.withColumn(
        "net_revenue", F.when(F.col("order_gross") > 0, share).otherwise(F.lit(0.0))
    )


def enrich_revenue(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Add ``gross_revenue``, ``net_revenue`` and ``discount_amount`` to every line.

    Lines are first hash-partitioned by ``order_id``; copies of a line share its order, so
    dropping them on ``(order_id, line_id)`` and summing each order's gross both reuse that
    partitioning. Discounts are not clamped: they are negative when the order paid more
    than its gross. No line is dropped for nulls.
    """
    by_order = repartition_by_size(lines, "order_id")
    if deduplicate:
        by_order = by_order.dropDuplicates(["order_id", "line_id"])
    out = by_order.transform(gross_revenue).transform(order_gross_total).transform(net_revenue)
    return out.withColumn(
        "discount_amount", F.col("gross_revenue") - F.col("net_revenue")
    ).drop("order_gross")


def discount_measures(enriched: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Gross, net and discount sums and the discount rate (percent of gross) per group."""
    return enriched.groupBy(*keys).agg(
        sum_or_zero("gross_revenue").alias("total_gross_revenue"),
        sum_or_zero("net_revenue").alias("total_net_revenue"),
        sum_or_zero("discount_amount").alias("total_discount"),
    ).withColumn(
        "overall_discount_rate",
        ratio_or_zero(F.col("total_discount"), F.col("total_gross_revenue"), 100.0),
    )


def discount_by_month(enriched: DataFrame) -> DataFrame:
    """Discount measures per till year and month (null-date lines included), ranked
    chronologically."""
    out = discount_measures(enriched, ["order_year", "order_month"])
    rank = small_table_rank([F.col("order_year"), F.col("order_month")])
    return out.select(
        "order_year", "order_month", rank.cast("int").alias("rank"),
        "total_gross_revenue", "total_net_revenue", "total_discount", "overall_discount_rate",
    )


def discount_by_category(enriched: DataFrame) -> DataFrame:
    """Discount measures per top-level category, largest discount first."""
    out = discount_measures(enriched, ["category1"])
    rank = small_table_rank([F.col("total_discount").desc(), F.col("category1").asc()])
    return out.select(
        "category1", rank.cast("int").alias("rank"),
        "total_gross_revenue", "total_net_revenue", "total_discount", "overall_discount_rate",
    )


def top_discount_categories(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the largest total discount."""
    return discount_by_category(enriched).filter(F.col("rank") <= k)


def net_revenue_by(enriched: DataFrame, keys: Sequence[str | Column], name: str) -> DataFrame:
    """Sum of ``net_revenue`` per group, as column ``name``."""
    return enriched.groupBy(*keys).agg(sum_or_zero("net_revenue").alias(name))


def revenue_by_day(enriched: DataFrame) -> DataFrame:
    """Net revenue per calendar day of ``order_date``; days without lines are absent."""
    dated = enriched.filter(F.col("order_date").isNotNull())
    return net_revenue_by(dated, [F.to_date("order_date").alias("order_day")], "daily_revenue")


def revenue_by_month(enriched: DataFrame) -> DataFrame:
    """Net revenue per till year and month, null-date lines included."""
    return net_revenue_by(enriched, ["order_year", "order_month"], "monthly_revenue")


def revenue_by_year(enriched: DataFrame) -> DataFrame:
    """Net revenue per till year."""
    return net_revenue_by(enriched, ["order_year"], "yearly_revenue")


def revenue_by_region(enriched: DataFrame) -> DataFrame:
    """Net revenue per store region (exact text; null is its own group), largest first."""
    out = net_revenue_by(enriched, ["branch_region"], "region_revenue")
    rank = small_table_rank(
        [F.col("region_revenue").desc(), F.col("branch_region").asc_nulls_last()]
    )
    return out.select("branch_region", rank.cast("int").alias("rank"), "region_revenue")


def revenue_by_category(enriched: DataFrame) -> DataFrame:
    """Net revenue per top-level category, largest first."""
    out = net_revenue_by(enriched, ["category1"], "category_revenue")
    rank = small_table_rank([F.col("category_revenue").desc(), F.col("category1").asc()])
    return out.select("category1", rank.cast("int").alias("rank"), "category_revenue")


def top_revenue_categories(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the largest net revenue."""
    return revenue_by_category(enriched).filter(F.col("rank") <= k)


# Reports of the one-pass suite: name, grouping columns, and the text key built from them.
_SUITE_REPORTS = ("day", "month", "year", "region", "category")


def revenue_report_suite(enriched: DataFrame) -> DataFrame:
    """All five revenue and discount reports from one scan, as one long table.

    A single GROUPING SETS aggregate (an Expand feeding one partial aggregate and one
    exchange) replaces five separate scans of the enriched lines. ``report`` names the
    grouping; ``group_key`` is its key as text (``YYYY-MM-DD``, ``YYYY-MM``, ``YYYY``, the
    region or category). Null-date lines are left out of the day report only.
    """
    src = enriched.select(
        F.to_date("order_date").alias("order_day"),
        "order_year", "order_month", "branch_region", "category1",
        "gross_revenue", "net_revenue", "discount_amount",
    )
    agg = src.groupingSets(
        [["order_day"], ["order_year", "order_month"], ["order_year"],
         ["branch_region"], ["category1"]],
        "order_day", "order_year", "order_month", "branch_region", "category1",
    ).agg(
        F.grouping_id().alias("_gid"),
        sum_or_zero("gross_revenue").alias("gross_revenue"),
        sum_or_zero("net_revenue").alias("net_revenue"),
        sum_or_zero("discount_amount").alias("discount_amount"),
    )
    # grouping_id bits follow the column order day, year, month, region, category (1 = rolled up).
    gid = F.col("_gid")
    report = (
        F.when(gid == 0b01111, "day")
        .when(gid == 0b10011, "month")
        .when(gid == 0b10111, "year")
        .when(gid == 0b11101, "region")
        .when(gid == 0b11110, "category")
    )
    year_text = F.lpad(F.col("order_year").cast("string"), 4, "0")
    key = (
        F.when(gid == 0b01111, F.date_format("order_day", "yyyy-MM-dd"))
        .when(gid == 0b10011,
              F.concat(year_text, F.lit("-"), F.lpad(F.col("order_month").cast("string"), 2, "0")))
        .when(gid == 0b10111, year_text)
        .when(gid == 0b11101, F.col("branch_region"))
        .when(gid == 0b11110, F.col("category1"))
    )
    out = agg.select(
        report.alias("report"),
        key.alias("group_key"),
        "gross_revenue", "net_revenue", "discount_amount",
        ratio_or_zero(F.col("discount_amount"), F.col("gross_revenue"), 100.0).alias("discount_rate"),
    )
    return out.filter(~((F.col("report") == "day") & F.col("group_key").isNull()))


SUITE_REPORTS = _SUITE_REPORTS
