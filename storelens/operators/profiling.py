"""Table profiling: shape, per-column types and null counts, and numeric summaries.

Null counts for every column come from one aggregate. Exact quartiles take two steps: sketches of
a known error give a narrow bracket around each quartile, and only the values inside are counted
one by one, with the number of values below. The values at the two positions around q*(n-1) are
then interpolated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.ranking import running_total
from storelens.runtime import cut_lineage

NUMERIC = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType,
           T.DecimalType)
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def profile_shape(df: DataFrame) -> DataFrame:
    """Stored row count and schema column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Name, 1-based position, SQL type name and null count of every column."""
    counts = df.agg(
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_{i}") for i, c in enumerate(df.columns)]
    )
    meta = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("spark_type"),
            F.col(f"_{i}").cast("long").alias("null_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ])
    return counts.select(F.explode(meta).alias("c")).select("c.*")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


#: Error of the sketches, as a share of all rows, and rows from which they are used.
ERROR, MANY = 0.001, 100_000


def brackets(df: DataFrame, counts: dict[str, int], ends: dict[str, tuple]) -> list[tuple[int, str, float, float, float]]:
    """(number, column, q, low, high) for each quartile: values that surely enclose it. Short
    columns take their smallest and largest value, ``ends``."""
    large = [c for c, n in counts.items() if n >= MANY]
    asked = [p for q in QUARTILES.values() for p in (q - 3 * ERROR, q + 3 * ERROR)]
    sketched = dict(zip(large, df.approxQuantile(large, asked, ERROR) if large else [], strict=True))
    found = []
    for c in (c for c, n in counts.items() if n):
        for i, q in enumerate(QUARTILES.values()):
            low, high = sketched[c][2 * i : 2 * i + 2] if c in sketched else ends[c]
            found.append((len(found), c, q, float(low), float(high)))
    return found


def profile_describe(df: DataFrame) -> DataFrame:
    """count, null_count, mean, sample std, min, exact q25/median/q75 and max per numeric
    column (in schema order); nulls are left out of every statistic but null_count.

    The moments come from one aggregate over the table (one row of scalars). Of the values in the
    quartiles' brackets, only those at the positions around q*(count-1) reach the driver.
    """
    columns = numeric_columns(df)
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], _DESCRIBE_SCHEMA)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), F.count_if(x.isNull()).alias(f"z{i}"),
            F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
        ]
    moments = df.agg(*aggs).first()
    counts = {c: moments[f"n{i}"] for i, c in enumerate(columns)}
    marks = brackets(df, counts, {c: (moments[f"lo{i}"], moments[f"hi{i}"]) for i, c in enumerate(columns)})
    found: dict[tuple[str, int], float] = {}
    if marks:
        value = {c: F.col(f"`{c}`").cast("double") for c in columns}
        below = df.agg(*(F.count_if(value[c] < low).alias(str(b)) for b, c, _, low, _ in marks)).first()
        inside = F.array(*(F.when(value[c].between(low, high), F.struct(F.lit(b).alias("b"), value[c].alias("value"))) for b, c, _, low, high in marks))
        near = df.select(F.explode(F.array_compact(inside)).alias("p")).select("p.*")
        near = cut_lineage(near.groupBy("b", "value").agg(F.count(F.lit(1)).alias("_n")))
        upto = running_total(near, ["value"], "_n", by=["b"], name="_upto").withColumn("_from", F.col("_upto") - F.col("_n"))
        hit, places = F.lit(False), {}
        for b, c, q, _, _ in marks:
            places[b] = [at for at in {math.floor(q * (counts[c] - 1)), math.ceil(q * (counts[c] - 1))}]
            for at in places[b]:
                rest = at - below[b]
                hit = hit | ((F.col("b") == b) & (F.col("_from") <= rest) & (F.lit(rest) < F.col("_upto")))
        for row in upto.filter(hit).collect():
            for at in places[row.b]:
                if row._from <= at - below[row.b] < row._upto:
                    found[(marks[row.b][1], at)] = row.value
    rows = []
    for i, c in enumerate(columns):
        n = counts[c]
        quart = []
        for q in QUARTILES.values():
            if not n:
                quart.append(None)
                continue
            pos = q * (n - 1)
            lo, hi = found[(c, math.floor(pos))], found[(c, math.ceil(pos))]
            quart.append(lo + (pos - math.floor(pos)) * (hi - lo))
        rows.append((
            c, n, moments[f"z{i}"], moments[f"m{i}"], moments[f"s{i}"], moments[f"lo{i}"],
            *quart, moments[f"hi{i}"],
        ))
    return spark.createDataFrame(rows, _DESCRIBE_SCHEMA)


_DESCRIBE_SCHEMA = (
    "column_name string, count bigint, null_count bigint, mean double, std double, min double, "
    "q25 double, median double, q75 double, max double"
)
