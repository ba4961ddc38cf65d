"""Profiling queries over the raw order-line table as stored (copies included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import profiling as pf
from storelens.sources.tables import ORDER_LINE_COLUMNS, read_order_lines


def profile_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.profile_shape(read_order_lines(spark, tables_dir))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.profile_columns(read_order_lines(spark, tables_dir))


def profile_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.profile_describe(read_order_lines(spark, tables_dir))


PROFILE_SHAPE_SQL = "select count(*) as n_rows, cast(16 as int) as n_columns from order_lines"

_NUMERIC = ["line_id", "order_id", "line_no", "user_id", "order_year", "order_month",
            "amount", "unit_price", "total_basket"]

PROFILE_DESCRIBE_SQL = "\nunion all\n".join(
    f"""select '{c}' as column_name, count({c}) as count, count(*) - count({c}) as null_count,
       avg({c}) as mean, stddev_samp({c}) as std, cast(min({c}) as double) as min,
       quantile_cont({c}, 0.25) as q25, quantile_cont({c}, 0.5) as median,
       quantile_cont({c}, 0.75) as q75, cast(max({c}) as double) as max
from order_lines"""
    for c in _NUMERIC
)

PROFILE_COLUMNS_SQL = "\nunion all\n".join(
    f"""select '{c}' as column_name, {i} as position, '{t}' as spark_type,
       count(*) - count({c}) as null_count
from order_lines"""
    for i, (c, t) in enumerate(ORDER_LINE_COLUMNS.items(), start=1)
)
