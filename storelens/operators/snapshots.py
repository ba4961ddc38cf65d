"""Customer segments as of the end of every quarter, from one pass over the lines.

Each customer has a row per quarter from their first one on, with the number of orders and the
last order time up to then: running totals over the few quarters in which they bought, repeated
for those in which they didn't. Scores compare a quarter's customers with each other, so ranks
and quintile edges are found for all quarters at once, grouped by quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators import rfm
from storelens.operators.ranking import global_rank
from storelens.runtime import cut_lineage


def customer_quarters(lines: DataFrame) -> DataFrame:
    """``Frequency`` (orders so far) and ``last`` (the latest order time so far) per customer
    and ``quarter`` (its first day), from the customer's first quarter to the last of all."""
    quarter = F.trunc("order_date", "quarter").alias("quarter")
    orders = rfm.dated_customer_lines(lines).groupBy("user_id", "order_id", quarter).agg(F.max("order_date").alias("last"))
    # Lines of one order may be dated in different quarters; it counts from the first one.
    first = F.min("quarter").over(Window.partitionBy("user_id", "order_id"))
    counted = orders.withColumn("new", (F.col("quarter") == first).cast("long"))
    active = cut_lineage(counted.groupBy("user_id", "quarter").agg(F.max("last").alias("last"), F.sum("new").alias("new")))
    end = F.lit(active.agg(F.max("quarter")).first()[0]).cast("date")
    by_time = Window.partitionBy("user_id").orderBy("quarter")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("quarter").over(by_time), -3), end)
    return active.withColumns(
        {"Frequency": F.sum("new").over(so_far), "last": F.max("last").over(so_far), "until": until}
    ).select("user_id", "Frequency", "last", F.explode(F.sequence("quarter", "until", F.expr("interval 3 months"))).alias("quarter"))


def quarterly_segments(lines: DataFrame) -> DataFrame:
    """Every customer's recency and frequency, their scores and compact segment as of the end
    of each quarter; recency counts from 24 hours after the last order known by then."""
    known = cut_lineage(customer_quarters(lines))
    # One row per quarter.
    snapshots = known.groupBy("quarter").agg(
        (F.max("last") + F.expr("INTERVAL 24 HOURS")).alias("snapshot"), F.count("*").alias("n")
    )
    aged = known.join(F.broadcast(snapshots), "quarter").withColumn("Recency", rfm.days_between(F.col("last"), F.col("snapshot")))
    edges = aged.groupBy("quarter").agg(F.percentile("Recency", rfm.RECENCY_QUANTILES).alias("edges"))
    ranked = global_rank(aged.drop("snapshot", "last"), ["Frequency", "user_id"], ["quarter"])
    below = F.size(F.filter("edges", lambda e: e < F.col("Recency")))
    scored = ranked.join(F.broadcast(edges), "quarter").select(
        "quarter", "user_id", "Recency", "Frequency",
        (F.lit(5) - below).cast("int").alias("R_score"),
        rfm.rank_score(F.col("rank"), F.col("n")).alias("F_score"),
    )
    return scored.withColumn("Segment", rfm.segment_compact(F.col("R_score"), F.col("F_score")))


def segment_moves(segments: DataFrame) -> DataFrame:
    """Customers per quarter, segment one quarter earlier (null for new customers) and segment.
    ``segments`` must hold every quarter of a customer from the first one on."""
    before = F.lag("Segment").over(Window.partitionBy("user_id").orderBy("quarter"))
    moves = segments.select("quarter", before.alias("from_segment"), F.col("Segment").alias("to_segment"))
    return moves.groupBy("quarter", "from_segment", "to_segment").agg(F.count("*").alias("customers"))
