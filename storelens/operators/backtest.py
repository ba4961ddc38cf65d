"""How often a recommender finds an item that was hidden from a basket.

The latest month is set aside. In each of its baskets every item is hidden in turn, the others
are the cart, and recommenders that learned from earlier months only are asked for the hidden
one. All these carts are scored together, by the same operators that serve open carts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.baskets import distinct_items


def split_latest_month(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of earlier months, and those of the latest month (by the till's year and month)."""
    latest = lines.agg(F.max(F.struct("order_year", "order_month")).alias("m")).first().m
    if latest is None:
        return lines, lines
    test = (F.col("order_year") == latest.order_year) & (F.col("order_month") == latest.order_month)
    return lines.filter(~test), lines.filter(test)


def hidden_item_carts(baskets: DataFrame) -> DataFrame:
    """One cart per basket and distinct item of it: the other items. ``cart_id`` holds the
    order and the ``hidden`` item; baskets of a single item make no cart."""
    whole = distinct_items(baskets).filter(F.size("items") > 1)
    hidden = whole.select("order_id", "items", F.explode("items").alias("hidden"))
    return hidden.select(
        F.struct("order_id", "hidden").alias("cart_id"), F.array_remove("items", F.col("hidden")).alias("items")
    )


def hit_rates(carts: DataFrame, recommended: Mapping[str, DataFrame], ks: Sequence[int]) -> DataFrame:
    """Per recommender and k: the carts (``cases``), those whose hidden item is among its first
    k recommendations (``hits``), and their share. Carts without recommendations are misses;
    without carts there are no rows."""
    spark, cases = carts.sparkSession, carts.count()
    sizes = sorted(set(ks)) if cases else []
    hits = None
    for name, recs in recommended.items():
        found = recs.filter(F.col("item") == F.col("cart_id.hidden")).select(F.lit(name).alias("recommender"), "rank")
        hits = found if hits is None else hits.unionByName(found)
    reached = F.filter(F.lit(sizes).cast("array<int>"), lambda k: k >= F.col("rank"))
    counts = hits.select("recommender", F.explode(reached).alias("k")).groupBy("recommender", "k").agg(F.count("*").alias("hits"))
    grid = spark.createDataFrame([(name, k) for name in recommended for k in sizes], "recommender string, k int")
    found = F.coalesce("hits", F.lit(0)).cast("long")
    return grid.join(counts, ["recommender", "k"], "left").select(
        "recommender", "k", F.lit(cases).cast("long").alias("cases"), found.alias("hits"), (found / F.lit(float(max(cases, 1)))).alias("hit_rate")
    )
