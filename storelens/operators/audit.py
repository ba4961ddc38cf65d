"""Orders whose lines contradict each other or what was paid, found in one aggregate per order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.baskets import lines_by_order


def differs(column: str) -> Column:
    """Whether a group holds more than one value of a column, null being a value of its own."""
    nulls = F.count_if(F.col(column).isNull())
    return F.coalesce(F.min(column) != F.max(column), F.lit(False)) | ((nulls > 0) & (nulls < F.count("*")))


def order_rules() -> dict[str, Column]:
    """Each rule's name and whether the order breaks it, as an aggregate over its lines."""
    dated_elsewhere = (F.year("order_date") != F.col("order_year")) | (F.month("order_date") != F.col("order_month"))
    gross = F.coalesce(F.sum(F.col("amount") * F.col("unit_price")), F.lit(0.0))
    return {
        "mixed_customer": differs("user_id"),
        "mixed_date": differs("order_date"),
        "mixed_region": differs("branch_region"),
        "mixed_total": differs("total_basket"),
        "wrong_month": F.coalesce(F.bool_or(dated_elsewhere), F.lit(False)),
        "paid_without_gross": ~(gross > 0) & F.coalesce(F.max("total_basket") > 0, F.lit(False)),
    }


def checked_orders(lines: DataFrame) -> DataFrame:
    """Per order: ``n_lines`` (distinct lines) and ``broken``, the names of the rules it breaks."""
    broken = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in order_rules().items())))
    return lines_by_order(lines).groupBy("order_id").agg(F.count("*").alias("n_lines"), broken.alias("broken"))


def findings(checked: DataFrame) -> DataFrame:
    """One row per order and rule that it breaks."""
    return checked.select("order_id", F.explode("broken").alias("rule"), "n_lines")


def summary(checked: DataFrame) -> DataFrame:
    """Per rule: the orders checked and those that break it, rules that none breaks included."""
    counts = [F.count_if(F.array_contains("broken", name)).alias(name) for name in order_rules()]
    totals = checked.agg(F.count("*").alias("orders_checked"), *counts)
    rows = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.col(n).alias("orders_broken")) for n in order_rules())))
    return totals.select(rows.alias("r"), "orders_checked").select("r.rule", "orders_checked", "r.orders_broken")
