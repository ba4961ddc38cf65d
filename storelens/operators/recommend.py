"""Cart recommendations from association rules (with a popularity fallback) and from item
similarity, and the explanation of each recommendation by a rule.

Every step is a join or an aggregate keyed by cart or item; no cart is looked up one at a
time. Per-cart candidate lists are bounded by the catalogue, so the per-cart top-k window
never holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import best_first, broadcast_small, repartition_by_size, small_table_rank
from storelens.operators.mining import needed_count


def cart_entries(carts: DataFrame) -> DataFrame:
    """One row per cart and distinct item in it."""
    return carts.select("cart_id", F.explode(F.array_distinct("items")).alias("item")).filter(
        F.col("item").isNotNull()
    )


def _top_k_per_cart(cands: DataFrame, k: int, extra: list[str]) -> DataFrame:
    w = Window.partitionBy("cart_id").orderBy(best_first("score"), F.col("item").asc())
    return (
        cands.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("cart_id", "rank", "item", "score", *extra)
    )


def rule_scores(carts: DataFrame, rules: DataFrame) -> DataFrame:
    """Best rule score of each consequent item outside the cart, per cart.

    A rule fires for a cart when any cart item is among its antecedents. An item's score is
    the maximum of ``0.5*lift + 0.4*confidence + 0.1*support`` over the rules that fire.
    """
    by_antecedent = rules.select(
        F.explode(F.array_distinct("antecedents")).alias("item"),
        "consequents",
        (0.5 * F.col("lift") + 0.4 * F.col("confidence") + 0.1 * F.col("support")).alias("score"),
    )
    entries = cart_entries(carts)
    fired = entries.join(by_antecedent, "item").select(
        "cart_id", F.explode("consequents").alias("item"), "score"
    )
    best = fired.groupBy("cart_id", "item").agg(F.max("score").alias("score"))
    return best.join(entries, ["cart_id", "item"], "left_anti")


def recommend_for_carts(
    carts: DataFrame, rules: DataFrame, popularity: DataFrame, k: int = 8
) -> DataFrame:
    """Up to k items per cart: rule scores first, then popular items at ``0.05*support``."""
    ruled = rule_scores(carts, rules).withColumn("source", F.lit("rule"))
    excluded = cart_entries(carts).unionByName(ruled.select("cart_id", "item")).distinct()
    fallback = popular_scores(carts, excluded, popularity, k)
    return _top_k_per_cart(ruled.unionByName(fallback), k, ["source"])


def recommend_popular_for_carts(carts: DataFrame, popularity: DataFrame, k: int = 8) -> DataFrame:
    """Up to k items per cart: the most popular ones that aren't in it."""
    return _top_k_per_cart(popular_scores(carts, cart_entries(carts), popularity, k), k, [])


def popular_scores(
    carts: DataFrame, excluded: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """At least the k most popular items of each cart that ``excluded`` doesn't name for it.

    With popular items ranked 1..P, each cart takes ranks 1..(k + number of its excluded
    items): exploded as a sequence and equi-joined on rank, so the candidate list per cart is
    bounded without pairing every cart with every popular item.
    """
    n_excluded = excluded.groupBy("cart_id").agg(F.count(F.lit(1)).alias("_x"))
    reach = carts.select("cart_id").join(n_excluded, "cart_id", "left").select(
        "cart_id",
        F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce(F.col("_x"), F.lit(0)).cast("int")))
        .alias("_prank"),
    )
    # The popular list is bounded: items with support >= s number at most (mean basket size) / s.
    ranked_pop = popularity.select(
        "item",
        (0.05 * F.col("support")).alias("score"),
        small_table_rank([F.col("support").desc(), F.col("item").asc()]).alias("_prank"),
    )
    return (
        reach.join(broadcast_small(ranked_pop), "_prank")
        .join(excluded, ["cart_id", "item"], "left_anti")
        .select("cart_id", "item", "score", F.lit("popularity").alias("source"))
    )


def first_rule_per_item(rules: DataFrame) -> DataFrame:
    """For each consequent item, the first rule in the order confidence desc, lift desc,
    then antecedents and consequents as joined text: a ``min`` over a struct, which
    aggregates map-side even for an item found in very many rules."""
    key = F.struct(
        (-F.col("confidence")).alias("nc"), (-F.col("lift")).alias("nl"),
        F.array_join("antecedents", " + ").alias("a"), F.array_join("consequents", " + ").alias("c"),
        "antecedents", "lift", "confidence", "support",
    )
    per_item = rules.select(F.explode(F.array_distinct("consequents")).alias("item"), key.alias("_k"))
    best = per_item.groupBy("item").agg(F.min("_k").alias("_k"))
    return best.select(
        "item", "_k.antecedents", "_k.lift", "_k.confidence", "_k.support"
    )


def explain_recommendations(recs: DataFrame, rules: DataFrame) -> DataFrame:
    """Each recommendation with the metrics of the first rule recommending its item."""
    return recs.select("cart_id", "rank", "item").join(
        first_rule_per_item(rules), "item", "left"
    ).select("cart_id", "rank", "item", "antecedents", "lift", "confidence", "support")


def recommend_similar_for_carts(carts: DataFrame, similarity: DataFrame, k: int = 10) -> DataFrame:
    """Up to k items per cart scored by their highest similarity to a known cart item.

    An item's list of similar items is needed only as far as its first k entries outside the
    cart can reach: whatever comes later is beaten by k others.
    """
    other = F.struct((-F.round("similarity", 12)).alias("order"), "other_item", "similarity")
    lists = similarity.filter(F.col("item") != F.col("other_item")).groupBy("item").agg(
        F.array_sort(F.collect_list(other)).alias("_others")
    )
    # Each cart has up to a few hundred candidates, so a task takes few carts.
    dealt = repartition_by_size(carts, "cart_id", rows=10_000)
    held = dealt.select("cart_id", F.array_compact(F.array_distinct("items")).alias("_cart"))
    cands = (
        held.select("cart_id", "_cart", F.explode("_cart").alias("item"))
        .join(lists, "item")
        .select("cart_id", "_cart", F.explode(F.slice("_others", 1, k + F.size("_cart"))).alias("_o"))
        .filter(~F.array_contains("_cart", F.col("_o.other_item")))
        .groupBy("cart_id", F.col("_o.other_item").alias("item"))
        .agg(F.max("_o.similarity").alias("score"))
    )
    return _top_k_per_cart(cands, k, [])


def rule_coverage(carts: DataFrame, itemsets: DataFrame, rules: DataFrame, min_supports: Sequence[float]) -> DataFrame:
    """Per support threshold: all carts, those that some rule offers an item, and their share.

    ``itemsets`` and ``rules`` are mined once, with the lowest threshold. The rules of a higher
    one are those among them whose items occur together often enough, so each cart needs only
    the most frequent rule that offers it anything; that is compared with all thresholds.
    """
    spark = carts.sparkSession
    size = itemsets.select("n_baskets").first()
    n = size.n_baskets if size else 0
    # The most frequent rule from one item to another: at most one row per pair of items.
    offers = rules.select(F.explode("antecedents").alias("item"), "consequents", F.round(F.col("support") * n).cast("long").alias("freq"))
    offers = offers.select("item", "freq", F.explode("consequents").alias("offer")).groupBy("item", "offer").agg(F.max("freq").alias("freq"))
    lists = offers.groupBy("item").agg(F.collect_list(F.struct("freq", "offer")).alias("offers"))
    held = carts.select("cart_id", F.array_compact(F.array_distinct("items")).alias("_cart"))
    outside = F.filter("offers", lambda o: ~F.array_contains("_cart", o["offer"]))
    best = held.select("cart_id", "_cart", F.explode("_cart").alias("item")).join(lists, "item").groupBy("cart_id").agg(
        F.max(F.array_max(outside)["freq"]).alias("freq")
    )
    needed = sorted({float(s): needed_count(s, n) for s in min_supports}.items())
    reached = best.agg(*(F.count_if(F.col("freq") >= least).alias(str(i)) for i, (_, least) in enumerate(needed))).first()
    total = carts.count()
    rows = [(s, total, reached[i], reached[i] / total if total else None) for i, (s, _) in enumerate(needed)]
    return spark.createDataFrame(rows, "min_support double, carts bigint, covered bigint, coverage double")
