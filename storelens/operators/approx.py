"""Approximate summaries for very large inputs: sketch-based distinct counts, quantile
edges and heavy hitters, each a mergeable aggregate with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import small_table_rank
from storelens.operators.rfm import RECENCY_QUANTILES


def approx_distinct_customers_by_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per till year and month."""
    return (
        lines.filter(F.col("user_id").isNotNull())
        .groupBy("order_year", "order_month")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("customers"))
    )


def approx_recency_edges(rfm: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Recency quintile edges from a Greenwald-Khanna summary (rank error ~ n / accuracy)."""
    edges = rfm.agg(F.percentile_approx("Recency", RECENCY_QUANTILES, accuracy).alias("e"))
    return edges.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in RECENCY_QUANTILES]).alias("quantile"),
                               F.col("e").alias("edge"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.edge").cast("double").alias("edge"))


def approx_top_items(lines: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The k most frequent items with estimated line counts, from a frequent-items sketch
    tracking at most ``tracked`` items per partition."""
    top = lines.filter(F.col("category4").isNotNull()).agg(
        F.expr(f"approx_top_k(category4, {int(k)}, {int(tracked)})").alias("t")
    )
    items = top.select(F.explode("t").alias("e")).select(
        F.col("e.item").alias("item"), F.col("e.count").cast("double").alias("est_lines")
    )
    # At most k rows reach this window.
    rank = small_table_rank([F.col("est_lines").desc(), F.col("item").asc()])
    return items.select(rank.cast("int").alias("rank"), "item", "est_lines")
