"""Exact-size seeded sampling and shuffling without replacement.

Spark's ``sample``/``sampleBy`` give only an expected size. Here each row gets a seeded
64-bit hash of its key; a sample of size n is the n rows with the smallest (hash, key), so the
choice is uniform, reproducible for a seed and independent of how the input is partitioned.

Rows are not ranked for that. Hashes are spread evenly, so the n-th smallest must lie close to
n / rows of their range: only the few keys around there are sorted, the others are counted. What
is found is a cut, and the sample is a filter: no row is moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.ranking import global_rank
from storelens.runtime import cut_lineage


def seeded_hash(key: str, seed: int):
    return F.xxhash64(F.lit(seed).cast("long"), F.col(key))


def shuffle_rows(df: DataFrame, key: str, seed: int = 42, name: str = "position") -> DataFrame:
    """A seeded random permutation: ``position`` 1..n, one per row (``key`` is unique)."""
    hashed = df.withColumn("_h", seeded_hash(key, seed))
    return global_rank(hashed, ["_h", key], name=name).drop("_h")


def sample_cuts(keys: DataFrame, key: str, quotas: DataFrame, by: str, spread: float = 8.0) -> DataFrame:
    """The largest (hash, key) of each stratum's sample, as ``_cut``; none for quotas of 0.

    ``keys`` has ``key``, ``_h`` and ``by``; ``quotas`` has ``by``, ``n_lines`` and ``quota``.
    A cut lies within ``spread`` standard deviations of where it is expected. Should one not be
    found there, all keys are sorted.
    """
    margin = spread * F.sqrt("quota") + spread
    place = F.col("_h") / F.lit(2.0**64) + 0.5
    # One row per stratum: the quota table is as small as the stratum dimension.
    placed = keys.join(F.broadcast(quotas.filter("quota > 0")), by).select(
        by, "quota", F.struct("_h", key).alias("_cut"),
        (place < (F.col("quota") - margin) / F.col("n_lines")).alias("_below"),
        (place <= (F.col("quota") + margin) / F.col("n_lines")).alias("_upto"),
    )
    before = placed.groupBy(by).agg(F.count_if("_below").alias("_n"))
    order = Window.partitionBy(by).orderBy("_cut")
    near = placed.filter("_upto and not _below").withColumn("_r", F.row_number().over(order))
    cuts = cut_lineage(near.join(F.broadcast(before), by).filter(F.col("_n") + F.col("_r") == F.col("quota")).select(by, "_cut"))
    if spread < float("inf") and cuts.count() < quotas.filter("quota > 0").count():
        return sample_cuts(keys, key, quotas, by, float("inf"))
    return cuts


def sample_exact(df: DataFrame, key: str, n: int | None, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) distinct rows chosen uniformly; ``n=None`` keeps every row."""
    if n is None:
        return df
    return stratified_sample(df.withColumn("_all", F.lit(0)), key, n, "_all", seed).drop("_all")


def stratum_counts(df: DataFrame, by: str = "order_year") -> DataFrame:
    """Rows per stratum as ``n_lines``."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("n_lines"))


def stratum_quotas(counts: DataFrame, n: int, by: str = "order_year") -> DataFrame:
    """Proportional quotas that add up to min(n, total).

    quota = round(count / total * m), halves up. The remainder m - sum(quotas) goes to the
    largest stratum (ties: smallest key); whatever would push a quota outside
    [0, count] passes on to the next-largest stratum, and so on. That cascade is a running
    sum of the strata's spare room in size order. The table has one row per stratum, so
    its windows are tiny.
    """
    everything = Window.partitionBy(F.lit(1))
    size_order = Window.orderBy(F.col("n_lines").desc(), F.col(by).asc())
    earlier = size_order.rowsBetween(Window.unboundedPreceding, -1)
    t = counts.withColumn("_total", F.sum("n_lines").over(everything))
    t = t.withColumn("_m", F.least(F.lit(n).cast("long"), F.col("_total")))
    # In whole numbers, since a quotient of doubles can fall just below a half.
    t = t.withColumn("_base", F.expr(
        "cast((2 * cast(n_lines as decimal(19, 0)) * _m + _total) div (2 * _total) as long)"
    ))
    t = t.withColumn("_rest", F.col("_m") - F.sum("_base").over(everything))
    t = t.withColumn("_room_up", F.col("n_lines") - F.col("_base"))
    t = t.withColumn("_room_down", F.col("_base"))
    t = t.withColumn("_used_up", F.coalesce(F.sum("_room_up").over(earlier), F.lit(0)))
    t = t.withColumn("_used_down", F.coalesce(F.sum("_room_down").over(earlier), F.lit(0)))
    add = F.when(
        F.col("_rest") >= 0,
        F.least(F.greatest(F.col("_rest") - F.col("_used_up"), F.lit(0)), F.col("_room_up")),
    ).otherwise(
        -F.least(F.greatest(-F.col("_rest") - F.col("_used_down"), F.lit(0)), F.col("_room_down"))
    )
    return t.select(by, "n_lines", (F.col("_base") + add).cast("long").alias("quota"))


def stratified_sample(
    df: DataFrame, key: str, n: int | None, by: str = "order_year", seed: int = 42
) -> DataFrame:
    """Exactly each stratum's quota of rows, chosen uniformly without replacement."""
    if n is None:
        return df
    keys = cut_lineage(df.select(by, key, seeded_hash(key, seed).alias("_h")))
    quotas = cut_lineage(stratum_quotas(stratum_counts(keys, by), n, by))
    cuts = sample_cuts(keys, key, quotas, by)
    return df.join(F.broadcast(cuts), by).filter(F.struct(seeded_hash(key, seed).alias("_h"), key) <= F.col("_cut")).select(*df.columns)
