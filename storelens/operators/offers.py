"""What to offer each customer: their home region, favourite category and items they don't have yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.recommend import recommend_similar_for_carts
from storelens.runtime import cut_lineage


def usual_values(lines: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Per customer, the value on most of their lines (each line once) for each of ``columns``, given as
    result name to column. Ties go to the smaller text; null only if there is no other value.

    Lines are counted per customer and value first, so a customer with very many is a small group.
    """
    values = F.array(*(F.struct(F.lit(name).alias("name"), F.col(c).alias("value")) for name, c in columns.items()))
    named = lines.filter("user_id is not null").select("user_id", F.explode(values).alias("v")).select("user_id", "v.*")
    counts = named.groupBy("user_id", "name", "value").agg(F.count("*").alias("n"))

    def most(name: str) -> Column:
        known = (F.col("name") == name) & F.col("value").isNotNull()
        return F.min(F.when(known, F.struct(-F.col("n"), "value")))["value"].alias(name)

    return counts.groupBy("user_id").agg(*map(most, columns))


def items_to_offer(interactions: DataFrame, similarity: DataFrame, k: int = 10) -> DataFrame:
    """Per customer, up to k items (``offers``, best first) that they never bought, by their highest
    similarity to an item bought. A customer's purchases are treated as one large cart."""
    bought = interactions.groupBy(F.col("user_id").alias("cart_id")).agg(F.collect_set("item").alias("items"))
    ranked = recommend_similar_for_carts(cut_lineage(bought), similarity, k)
    best = F.array_sort(F.collect_list(F.struct("rank", "item")))["item"]
    return ranked.groupBy(F.col("cart_id").alias("user_id")).agg(best.alias("offers"))
