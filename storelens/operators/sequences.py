"""Which items customers buy some time after a first one.

For two items a customer counts once: from their first purchase of the one to the next later
purchase of the other. A customer's purchases of an item therefore matter only up to the first one
after each of their first purchases of any item. All others are dropped by a partial aggregate
before a customer's items are put side by side, so a customer with very many lines needs no more
room than the square of the number of items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import broadcast_small, day_span
from storelens.functions.joins import dealt_join
from storelens.operators.rfm import dated_customer_lines
from storelens.runtime import cut_lineage

RULE_COLUMNS = "first_item string, next_item string, buyers bigint, followers bigint, support double, confidence double, lift double, mean_days double"


def item_buyers(purchases: DataFrame, customers: int, min_support: float) -> DataFrame:
    """Items (``item``, ``buyers``) that enough customers bought to be in any rule. Their number is
    at most the items of an average customer divided by the support."""
    buyers = purchases.groupBy("user_id", "item").count().groupBy("item").agg(F.count("*").alias("buyers"))
    return buyers.filter(F.col("buyers") / F.lit(customers) >= min_support)


def next_purchases(purchases: DataFrame) -> DataFrame:
    """Per customer and item: the times (``times``, ascending) of the first purchase and of the next
    one after each first purchase of any item. ``purchases`` has user_id, item, order_date, line_id."""
    first = purchases.groupBy("user_id", "item").agg(F.min("order_date").alias("at"))
    starts = first.groupBy("user_id").agg(F.array_sort(F.collect_set("at")).alias("starts"))
    dealt = dealt_join(purchases, starts, "user_id", "line_id")
    passed = F.size(F.filter("starts", lambda at: at < F.col("order_date"))).alias("passed")
    kept = dealt.select("user_id", "item", passed, "order_date").groupBy("user_id", "item", "passed").agg(F.min("order_date").alias("at"))
    return kept.groupBy("user_id", "item").agg(F.array_sort(F.collect_list("at")).alias("times"))


def next_purchase_rules(lines: DataFrame, min_support: float = 0.02, item: str = "category4") -> DataFrame:
    """Ordered pairs of items that at least a ``min_support`` share of customers bought one after the
    other, with the days between. Guests, lines without a time and unknown items don't count."""
    named = dated_customer_lines(lines).filter(F.col(item).isNotNull())
    purchases = named.select("user_id", F.col(item).alias("item"), "order_date", "line_id")
    customers = purchases.select("user_id").distinct().count()
    if not customers:
        return lines.sparkSession.createDataFrame([], RULE_COLUMNS)
    buyers = broadcast_small(cut_lineage(item_buyers(purchases, customers, min_support)))
    frequent = purchases.join(buyers.select("item"), "item", "left_semi")
    held = next_purchases(frequent).groupBy("user_id").agg(F.collect_list(F.struct("item", "times")).alias("items"))
    pairs = held.select("items", F.explode("items").alias("a")).select(
        F.col("a.item").alias("first_item"), F.col("a.times")[0].alias("at"), F.explode("items").alias("b")
    ).filter(F.col("first_item") != F.col("b.item"))
    times = F.col("b.times")
    later = F.when(times[0] > F.col("at"), times[0]).otherwise(F.get(F.filter(times, lambda t: t > F.col("at")), F.lit(0)))
    followed = pairs.select("first_item", F.col("b.item").alias("next_item"), "at", later.alias("then")).filter("then is not null")
    days = F.avg(day_span(F.col("at"), F.col("then"))).alias("mean_days")
    rules = followed.groupBy("first_item", "next_item").agg(F.count("*").alias("followers"), days)
    n = F.lit(customers)
    rules = rules.withColumn("support", F.col("followers") / n).filter(F.col("support") >= min_support)
    rules = rules.join(buyers.withColumnRenamed("item", "first_item"), "first_item")
    rules = rules.join(buyers.select(F.col("item").alias("next_item"), F.col("buyers").alias("next_buyers")), "next_item")
    confidence = F.col("followers") / F.col("buyers")
    return rules.select(
        "first_item", "next_item", "buyers", "followers", "support", confidence.alias("confidence"),
        (confidence / (F.col("next_buyers") / n)).alias("lift"), "mean_days",
    )
