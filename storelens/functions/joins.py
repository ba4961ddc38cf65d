"""Joins for keys of which one may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts into which the rows of every key are dealt.
PARTS = 16


def dealt_join(rows: DataFrame, small: DataFrame, key: str, row_id: str, how: str = "inner") -> DataFrame:
    """Joins ``rows`` with ``small``, which has each ``key`` once; the task of a row is in ``_part``.

    The rows of a key are dealt to several tasks by their ids and ``small`` is repeated for each,
    so a key with very many rows overloads none.
    """
    part = F.pmod(F.xxhash64(row_id), F.lit(PARTS)).cast("int")
    repeated = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.withColumn("_part", part).join(repeated, [key, "_part"], how)


def spread_join(rows: DataFrame, small: DataFrame, key: str, row_id: str, how: str = "inner") -> DataFrame:
    """A :func:`dealt_join` in which rows with equal ids, which meet in one task, stay only once."""
    joined = dealt_join(rows, small, key, row_id, how)
    return joined.dropDuplicates([key, "_part", row_id]).drop("_part")
