"""Baskets: one array of items per order, and the preparation steps before mining.

Baskets keep repeated items (an item on two lines appears twice) until the very end,
because lengths and item counts include repeats: ``[x, x]`` is a multi-line basket and
counts toward the support denominator. Repeats collapse only in :func:`distinct_items`,
right before mining.

An order has a bounded number of lines, so ``collect_list`` per order never gathers an
unbounded group; and after the order-keyed exchange of the line table, exploding and
regrouping baskets reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import pivot_items, repartition_by_size, small_table_rank


def lines_by_order(lines: DataFrame) -> DataFrame:
    """Distinct lines hash-partitioned by order (copies of a line share its order)."""
    return repartition_by_size(lines, "order_id").dropDuplicates(["order_id", "line_id"])


def build_baskets(lines: DataFrame, item: str = "category4") -> DataFrame:
    """``items`` (sorted, repeats kept) and ``n_lines`` per order with a non-null item."""
    return (
        lines_by_order(lines)
        .filter(F.col(item).isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list(item)).alias("items"))
        .withColumn("n_lines", F.size("items"))
    )


def multi_item_baskets(baskets: DataFrame) -> DataFrame:
    """Baskets with more than one entry, repeats counting."""
    return baskets.filter(F.size("items") > 1)


def item_frequencies(baskets: DataFrame) -> DataFrame:
    """``occurrences`` (repeats count) and ``n_baskets`` per item.

    Counting per (order, item) first keeps the order partitioning; the item-level
    aggregate is then a partial aggregate, so a very popular item is not a hot task.
    """
    per_basket = (
        baskets.select("order_id", F.explode("items").alias("item"))
        .groupBy("order_id", "item")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_basket.groupBy("item").agg(
        F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("n_baskets")
    )


def top_items(frequencies: DataFrame, n: int = 500) -> DataFrame:
    """The n most frequent items: rank by occurrences, ties by item.

    The item table is bounded by the catalogue, not by the number of lines.
    """
    rank = small_table_rank([F.col("occurrences").desc(), F.col("item").asc()])
    return frequencies.select("item", rank.cast("int").alias("rank"), "occurrences").filter(
        F.col("rank") <= n
    )


def prune_baskets(baskets: DataFrame, keep: DataFrame) -> DataFrame:
    """Drop entries whose item is not in ``keep`` (repeats of kept items stay, order kept);
    keep baskets left with more than one entry.

    ``keep`` has at most n rows (the top-n item list), so it is broadcast.
    """
    entries = baskets.select("order_id", F.posexplode("items").alias("_pos", "item"))
    kept = entries.join(F.broadcast(keep.select("item")), "item", "left_semi")
    regrouped = kept.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "item"))).alias("_entries")
    )
    return (
        regrouped.select("order_id", F.col("_entries.item").alias("items"))
        .withColumn("n_lines", F.size("items"))
        .filter(F.col("n_lines") > 1)
    )


def distinct_items(baskets: DataFrame) -> DataFrame:
    """Presence encoding: each basket's items once, sorted."""
    return baskets.withColumn("items", F.array_sort(F.array_distinct("items")))


def encode_baskets_wide(baskets: DataFrame) -> DataFrame:
    """One boolean column per item, one row per basket: an export of the presence matrix
    (see :func:`storelens.functions.columns.pivot_items`)."""
    return pivot_items(baskets, "order_id", F.lit(True), F.lit(False))
