"""Approximate summary queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import approx as ap
from storelens.operators.revenue import distinct_lines
from storelens.plans.customers import customer_rfm
from storelens.sources.tables import read_order_lines


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of lines repeat a customer and so change nothing; no de-duplication needed."""
    return ap.approx_distinct_customers_by_month(read_order_lines(spark, tables_dir))


def approx_recency_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.approx_recency_edges(customer_rfm(spark, tables_dir))


def approx_top_items(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return ap.approx_top_items(distinct_lines(read_order_lines(spark, tables_dir)), k)
