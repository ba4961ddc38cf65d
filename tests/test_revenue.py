"""Revenue enrichment and reports against their SQL statements, plus allocation laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.operators import revenue as rv
from storelens.plans import revenue as q
from tests.compare import assert_same, duckdb_frame

CASES = [
    (q.dedupe_order_lines, q.DISTINCT_LINES_SQL, ["line_id"]),
    (q.enrich_lines, q.ENRICHED_LINES_SQL, ["line_id"]),
    (q.discount_by_month, q.DISCOUNT_BY_MONTH_SQL, ["order_year", "order_month"]),
    (q.discount_by_category, q.DISCOUNT_BY_CATEGORY_SQL, ["category1"]),
    (q.top_discount_categories, q.TOP_DISCOUNT_CATEGORIES_SQL, ["category1"]),
    (q.revenue_by_day, q.REVENUE_BY_DAY_SQL, ["order_day"]),
    (q.revenue_by_month, q.REVENUE_BY_MONTH_SQL, ["order_year", "order_month"]),
    (q.revenue_by_year, q.REVENUE_BY_YEAR_SQL, ["order_year"]),
    (q.revenue_by_region, q.REVENUE_BY_REGION_SQL, ["branch_region"]),
    (q.revenue_by_category, q.REVENUE_BY_CATEGORY_SQL, ["category1"]),
    (q.top_revenue_categories, q.TOP_REVENUE_CATEGORIES_SQL, ["category1"]),
    (q.revenue_report_suite, q.REVENUE_REPORT_SUITE_SQL, ["report", "group_key"]),
    (q.preview_rows, q.PREVIEW_ROWS_SQL, ["rank"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql, key):
    assert_same(query(spark, sf001), duckdb_frame(sf001, sql), key)


@pytest.mark.parametrize("query,sql,key", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, data_root, query, sql, key):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), duckdb_frame(odd, sql), key)


def _lines(spark, rows):
    schema = (
        "line_id bigint, order_id bigint, user_id bigint, order_date timestamp_ntz, "
        "order_year int, order_month int, amount double, unit_price double, total_basket double, "
        "category1 string, category4 string, branch_region string"
    )
    return spark.createDataFrame(rows, schema)


def test_worked_example_and_surcharge(spark):
    t = dt.datetime
    rows = [
        (1, 1, 1, t(2023, 1, 5, 10), 2023, 1, 3.0, 20.0, 76.5, "TECH", "mouse", "North"),
        (2, 1, 1, t(2023, 1, 5, 10), 2023, 1, 5.0, 5.0, 76.5, "HOME", "book", "North"),
        (2, 1, 1, t(2023, 1, 5, 10), 2023, 1, 5.0, 5.0, 76.5, "HOME", "book", "North"),
        (3, 2, 2, t(2023, 1, 31, 18), 2023, 1, 1.0, 10.0, 33.0, "HOME", "book", "Süd"),
        (4, 2, 2, t(2023, 1, 31, 18), 2023, 1, 2.0, 10.0, 33.0, "HOME", "book", "Süd"),
        (5, 3, 1, t(2023, 3, 2, 9), 2023, 3, 1.0, 0.0, 5.0, "TECH", "cable", None),
    ]
    out = {r.line_id: r for r in rv.enrich_revenue(_lines(spark, rows)).collect()}
    assert len(out) == 5
    assert (out[1].gross_revenue, out[1].net_revenue, out[1].discount_amount) == (60.0, 54.0, 6.0)
    assert out[2].net_revenue == pytest.approx(22.5)
    assert out[3].discount_amount == pytest.approx(-1.0)
    assert out[5].net_revenue == 0.0
    months = {(r.order_year, r.order_month): r for r in
              rv.discount_by_month(rv.enrich_revenue(_lines(spark, rows))).collect()}
    jan = months[(2023, 1)]
    assert (jan.total_gross_revenue, jan.total_net_revenue) == (115.0, pytest.approx(109.5))
    assert jan.overall_discount_rate == pytest.approx(4.782609, abs=1e-6)
    assert months[(2023, 3)].overall_discount_rate == 0.0


def test_net_adds_up_to_paid_total(spark, sf001):
    e = q.enriched_lines(spark, sf001)
    per_order = e.groupBy("order_id").agg(
        F.sum("net_revenue").alias("net"), F.sum("gross_revenue").alias("gross"),
        F.first("total_basket").alias("paid"),
    )
    bad = per_order.filter(
        ((F.col("gross") > 0) & (F.abs(F.col("net") - F.col("paid")) > 1e-6 * (1 + F.col("paid"))))
        | ((F.col("gross") <= 0) & (F.col("net") != 0))
    )
    assert bad.count() == 0


def test_save_once_skip_overwrite_and_partial(spark, sf0001, tmp_path):
    from storelens.sources.sinks import IncompleteTableError, save_table, saved_table

    target = str(tmp_path / "enriched")
    first = q.enrich_and_save_revenue(spark, sf0001, target)
    n = first.count()
    assert n == q.enrich_lines(spark, sf0001).count()
    _, wrote = save_table(first.limit(1), target)
    assert not wrote and saved_table(spark, target).count() == n
    _, wrote = save_table(first.limit(1), target, overwrite=True)
    assert wrote and saved_table(spark, target).count() == 1
    (tmp_path / "enriched" / "v000003").mkdir()
    with pytest.raises(IncompleteTableError):
        q.enrich_and_save_revenue(spark, sf0001, target)


def test_large_tables_are_enriched_in_more_parts(spark):
    # 2.1 million lines of made-up orders: more than the session's 8 shuffle partitions should hold.
    lines = spark.range(2_100_000).select(
        F.col("id").alias("line_id"), F.col("id").alias("order_id"), F.lit(1.0).alias("amount"),
        F.lit(2.0).alias("unit_price"), F.lit(1.0).alias("total_basket"),
    )
    parts = rv.enrich_revenue(lines).groupBy(F.spark_partition_id()).agg(F.sum("net_revenue").alias("net")).collect()
    assert len(parts) == 9 and sum(r.net for r in parts) == 2_100_000


def test_copies_are_dropped_in_more_parts_of_a_large_table(spark):
    lines = spark.range(1_100_000).select(F.col("id").alias("line_id"))
    parts = rv.distinct_lines(lines.union(lines)).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 9 and sum(r["count"] for r in parts) == 1_100_000
