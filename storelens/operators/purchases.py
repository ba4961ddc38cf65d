"""What customers bought and when: the lines of chosen customers, days since each item was last
bought, items that are due again, and cohorts of customers by their first month.

Lines are first reduced to one row per customer and item, day or month, with partial sums in
every task, so a customer with very many lines is not a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.joins import spread_join
from storelens.operators.rfm import dated_customer_lines, days_between, snapshot_time

def lines_of_users(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Every line, once, of the customers in ``chosen`` (column ``user_id``; others are ignored)."""
    users = chosen.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    return spread_join(lines, users, "user_id", "line_id", "left_semi").select(*lines.columns)


def purchase_days(lines: DataFrame, item: str = "category4") -> DataFrame:
    """One row per customer, item and calendar day with a purchase, with its last time."""
    named = dated_customer_lines(lines).filter(F.col(item).isNotNull())
    day = F.to_date("order_date").alias("day")
    return named.groupBy("user_id", F.col(item).alias("item"), day).agg(F.max("order_date").alias("last_order_date"))


def item_recency(lines: DataFrame, item: str = "category4") -> DataFrame:
    """Per customer and item bought: the last order time, whole days from it to 24 hours after
    the latest order of all customers, and the first, last and number of purchase days."""
    now = snapshot_time(lines)
    pairs = purchase_days(lines, item).groupBy("user_id", "item").agg(
        F.max("last_order_date").alias("last_order_date"),
        F.count("*").alias("purchase_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    snapshot = F.lit(now.isoformat(sep=" ") if now else None).cast("timestamp_ntz")
    return pairs.withColumn("days_since", days_between(F.col("last_order_date"), snapshot))


def due_items(recency: DataFrame) -> DataFrame:
    """Items bought on several days whose usual gap between purchases has passed."""
    gaps, span = F.col("purchase_days") - 1, F.datediff("last_day", "first_day")
    due = (gaps > 0) & (F.col("days_since") * gaps >= span)  # whole numbers: nothing is rounded
    return recency.filter(due).select(
        "user_id", "item", "purchase_days", (span / gaps).alias("mean_gap_days"), "last_order_date", "days_since"
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and number of months since: the cohort's size, its customers
    who bought in that month, and their share."""
    month = F.trunc("order_date", "month").alias("month")
    active = dated_customer_lines(lines).select("user_id", month).distinct()
    # A customer has one row per month, a cohort one per later month.
    first = F.min("month").over(Window.partitionBy("user_id"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    cohorts = active.withColumn("cohort_month", first).groupBy("cohort_month", since).agg(F.count("*").alias("active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month", "months_since", size.alias("customers"), "active", (F.col("active") / size).alias("retention")
    )
