"""Recency, frequency and monetary (RFM) metrics, quintile scores and named segments.

Metrics are two aggregates: per order (reusing the order partitioning of the enriched
lines) and then per customer, a partial aggregate that is safe for a customer holding a
large share of all lines. Scores need global order statistics: recency uses exact
percentile edges (four numbers), frequency and monetary use the distributed global rank.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import ceil_div, small_table_rank
from storelens.operators.ranking import global_rank
from storelens.runtime import cut_lineage

RECENCY_QUANTILES = [0.2, 0.4, 0.6, 0.8]


def dated_customer_lines(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())


def snapshot_time(enriched: DataFrame):
    """Latest order time over dated customer lines plus exactly 24 hours (a scalar)."""
    row = dated_customer_lines(enriched).agg(
        (F.max("order_date") + F.expr("INTERVAL 24 HOURS")).alias("snapshot")
    ).first()
    return row.snapshot if row else None


def rfm_metrics(enriched: DataFrame, snapshot=None) -> DataFrame:
    """Per customer: ``Recency`` (whole 24-hour periods from the last order to the
    snapshot), ``Frequency`` (distinct orders) and ``Monetary`` (net revenue).

    Without a ``snapshot`` it is 24 hours after the last order of all, taken from the
    customers' own rows, so the lines are read once. Money is added up as decimals: equal
    totals are equal, in whatever order Spark adds them.
    """
    orders = dated_customer_lines(enriched).groupBy("order_id", "user_id").agg(
        F.max("order_date").alias("_last"),
        F.sum(F.col("net_revenue").cast("decimal(38, 8)")).alias("_net"),
    )
    per_user = cut_lineage(orders.groupBy("user_id").agg(
        F.max("_last").alias("_last"),
        F.count(F.lit(1)).alias("Frequency"),
        F.sum("_net").alias("Monetary"),
    ))
    if snapshot is None:
        last = per_user.agg(F.max("_last")).first()[0]
        snapshot = last + timedelta(hours=24) if last else None
    now = F.lit(snapshot.isoformat(sep=" ") if snapshot else None).cast("timestamp_ntz")
    return per_user.select(
        "user_id",
        days_between(F.col("_last"), now).alias("Recency"),
        F.col("Frequency").cast("long").alias("Frequency"),
        F.col("Monetary").cast("double").alias("Monetary"),
    )


def recency_edges(rfm: DataFrame) -> list[float]:
    """Exact 20/40/60/80 % percentiles of Recency, interpolated at q*(n-1).

    The aggregation buffer holds one count per distinct Recency value (days), which is
    bounded by the history length.
    """
    row = rfm.agg(F.percentile("Recency", RECENCY_QUANTILES).alias("e")).first()
    return list(row.e) if row and row.e is not None else []


def recency_score(rfm: DataFrame, edges: list[float] | None = None) -> DataFrame:
    """``R_score`` = 5 minus the number of edges strictly below Recency."""
    edges = recency_edges(rfm) if edges is None else edges
    below = sum((F.col("Recency") > F.lit(e)).cast("int") for e in edges) if edges else F.lit(0)
    return rfm.withColumn("R_score", (F.lit(5) - below).cast("int"))


def rank_score(rank: Column, n: Column) -> Column:
    """Score 1..5 of rank r of n: max(1, ceil(5 (r-1) / (n-1))), in integer arithmetic."""
    score = F.greatest(F.lit(1), ceil_div(F.lit(5) * (rank - F.lit(1)), n - F.lit(1)))
    return F.when(n <= 1, F.lit(1)).otherwise(score).cast("int")


def days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods. Wall-clock times are subtracted as they are: no time zone can
    lengthen or shorten a day."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def frequency_monetary_scores(rfm: DataFrame) -> DataFrame:
    """``F_score`` and ``M_score`` 1..5 from the customer's rank (ties by user_id)."""
    n = F.lit(rfm.count())
    ranked = global_rank(rfm, ["Frequency", "user_id"], name="_rf")
    ranked = global_rank(ranked, ["Monetary", "user_id"], name="_rm")
    return ranked.withColumn("F_score", rank_score(F.col("_rf"), n)).withColumn(
        "M_score", rank_score(F.col("_rm"), n)
    ).drop("_rf", "_rm")


def rfm_scores(rfm: DataFrame) -> DataFrame:
    """All three scores on each customer row."""
    return frequency_monetary_scores(recency_score(rfm))


def rfm_composite(scores: DataFrame) -> DataFrame:
    """``RFM_Score`` (the three digits as text) and ``RFM_Sum``."""
    return scores.withColumn(
        "RFM_Score",
        F.concat(*[F.col(c).cast("string") for c in ("R_score", "F_score", "M_score")]),
    ).withColumn("RFM_Sum", (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("int"))


def segment_compact(r: Column, f: Column) -> Column:
    """Five named segments and Others, from the recency and frequency scores."""
    return (
        F.when((r >= 4) & (f >= 4), "Champions")
        .when((r >= 4) & (f == 3), "Loyal & Potential")
        .when(r >= 4, "New & Promising")
        .when((r == 3) & (f >= 3), "Loyal & Potential")
        .when(r == 3, "Others")
        .when(f >= 3, "At Risk")
        .otherwise("Lost")
    )


def segment_detailed(r: Column, f: Column) -> Column:
    """Eight named segments from the recency and frequency scores."""
    return (
        F.when((r == 5) & (f == 1), "New Customers")
        .when((r >= 4) & (f >= 4), "Champions")
        .when((r == 4) & (f == 1), "Promising")
        .when(r >= 4, "Potential")
        .when((r == 3) & (f >= 4), "Loyal")
        .when(r == 3, "Need Attention")
        .when(f >= 3, "At Risk")
        .otherwise("Hibernating/Lost")
    )


def rfm_segments(scores: DataFrame, detailed: bool = False) -> DataFrame:
    rule = segment_detailed if detailed else segment_compact
    return scores.withColumn("Segment", rule(F.col("R_score"), F.col("F_score")))


def segment_profile(segmented: DataFrame) -> DataFrame:
    """Mean recency, frequency and monetary value and customer count per segment,
    largest first (ties by name); the segment list is a fixed handful of names."""
    prof = segmented.groupBy("Segment").agg(
        F.avg("Recency").alias("Avg_Recency"),
        F.avg("Frequency").alias("Avg_Frequency"),
        F.avg("Monetary").alias("Avg_Monetary"),
        F.count(F.lit(1)).alias("Customer_Count"),
    )
    rank = small_table_rank([F.col("Customer_Count").desc(), F.col("Segment").asc()])
    return prof.select(
        "Segment", rank.cast("int").alias("rank"),
        "Avg_Recency", "Avg_Frequency", "Avg_Monetary", "Customer_Count",
    )


def rfm_log_features(rfm: DataFrame) -> DataFrame:
    """Recency as is, ln(1 + Frequency), ln(1 + Monetary); Monetary below -1 left out."""
    return rfm.filter(F.col("Monetary") >= -1).select(
        "user_id",
        F.col("Recency").cast("double").alias("Recency"),
        F.log1p("Frequency").alias("Frequency_log"),
        F.log1p("Monetary").alias("Monetary_log"),
    ).filter(F.col("Monetary_log").isNotNull())
