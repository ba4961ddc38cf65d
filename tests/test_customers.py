"""RFM metrics, scores, segments, scaling and clustering on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from storelens.operators import rfm as rf
from storelens.operators.revenue import enrich_revenue
from storelens.operators.sampling import sample_exact, shuffle_rows, stratified_sample, stratum_quotas
from storelens.plans import customers as q
from tests.compare import assert_same, duckdb_frame

SQL_CASES = [
    (q.snapshot_date, q.SNAPSHOT_DATE_SQL, None),
    (q.rfm_metrics, q.RFM_METRICS_SQL, ["user_id"]),
    (q.recency_score, q.RECENCY_SCORE_SQL, ["user_id"]),
    (q.frequency_monetary_scores, q.FREQUENCY_MONETARY_SCORES_SQL, ["user_id"]),
    (q.rfm_composite, q.RFM_COMPOSITE_SQL, ["user_id"]),
    (q.rfm_segments_compact, q.RFM_SEGMENTS_COMPACT_SQL, ["user_id"]),
    (q.rfm_segments_detailed, q.RFM_SEGMENTS_DETAILED_SQL, ["user_id"]),
    (q.segment_profile, q.SEGMENT_PROFILE_SQL, ["Segment"]),
    (q.rfm_log_features, q.RFM_LOG_FEATURES_SQL, ["user_id"]),
    (q.standardize_features, q.STANDARDIZE_FEATURES_SQL, ["user_id"]),
    (q.segment_monthly_revenue, q.SEGMENT_MONTHLY_REVENUE_SQL, ["Segment", "month"]),
]


@pytest.mark.parametrize("query,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf001, query, sql, key):
    assert_same(query(spark, sf001), duckdb_frame(sf001, sql), key)


@pytest.mark.parametrize("query,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, data_root, query, sql, key):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), duckdb_frame(odd, sql), key)


def _rfm(spark, rows):
    return spark.createDataFrame(rows, "user_id long, Recency long, Frequency long, Monetary double")


def test_recency_counts_whole_days(spark):
    t = dt.datetime
    lines = spark.createDataFrame(
        [
            (1, 1, 1, t(2023, 1, 5, 10), 2023, 1, 3.0, 20.0, 76.5, "A", "x", "N"),
            (2, 1, 1, t(2023, 1, 5, 10), 2023, 1, 5.0, 5.0, 76.5, "A", "y", "N"),
            (3, 2, 2, t(2023, 1, 31, 18), 2023, 1, 1.0, 10.0, 33.0, "A", "y", "N"),
            (4, 3, 1, t(2023, 3, 2, 9), 2023, 3, 1.0, 0.0, 5.0, "A", "z", "N"),
            (5, 4, None, t(2023, 3, 2, 9), 2023, 3, 1.0, 1.0, 1.0, "A", "z", "N"),
        ],
        "line_id long, order_id long, user_id long, order_date timestamp_ntz, order_year int, "
        "order_month int, amount double, unit_price double, total_basket double, category1 string, "
        "category4 string, branch_region string",
    )
    enriched = enrich_revenue(lines)
    assert rf.snapshot_time(enriched) == t(2023, 3, 3, 9)
    got = {r.user_id: (r.Recency, r.Frequency, r.Monetary) for r in rf.rfm_metrics(enriched).collect()}
    assert got == {1: (1, 2, pytest.approx(76.5)), 2: (30, 1, pytest.approx(33.0))}


def test_recency_score_edges(spark):
    rfm = _rfm(spark, [(i, r, 1, 1.0) for i, r in enumerate([1, 2, 2, 5, 9, 20, 40])])
    assert rf.recency_edges(rfm) == pytest.approx([2, 3.2, 7.4, 17.8])
    scores = [r.R_score for r in rf.recency_score(rfm).orderBy("user_id").collect()]
    assert scores == [5, 5, 5, 3, 2, 1, 1]
    flat = _rfm(spark, [(i, r, 1, 1.0) for i, r in enumerate([1, 1, 1, 1, 1, 1, 2, 3, 4, 5])])
    assert [r.R_score for r in rf.recency_score(flat).orderBy("user_id").collect()] == [
        5, 5, 5, 5, 5, 5, 2, 2, 1, 1
    ]


def _qcut_like(n):
    return [max(1, math.ceil(5 * (r - 1) / (n - 1))) if n > 1 else 1 for r in range(1, n + 1)]


@pytest.mark.parametrize("n", [1, 2, 7, 12, 23])
def test_rank_scores_follow_rank_quintiles(spark, n):
    rfm = _rfm(spark, [(100 - i, 1, 3, 1.0 * (i % 4)) for i in range(n)])
    got = rf.frequency_monetary_scores(rfm).orderBy("user_id").collect()
    assert [r.F_score for r in got] == _qcut_like(n)
    by_money = sorted(got, key=lambda r: (r.Monetary, r.user_id))
    assert [r.M_score for r in by_money] == _qcut_like(n)


@pytest.mark.parametrize("partitions", [1, 7, 200])
def test_ranks_do_not_depend_on_partitions(spark, partitions):
    rfm = _rfm(spark, [(i, 1, i % 3, float(i % 7)) for i in range(2000)]).repartition(partitions)
    from storelens.operators.ranking import global_rank

    ranked = global_rank(rfm, ["Frequency", "user_id"]).toPandas()
    expected = rfm.toPandas().sort_values(["Frequency", "user_id"]).user_id.tolist()
    assert ranked.sort_values("rank").user_id.tolist() == expected
    assert sorted(ranked["rank"]) == list(range(1, 2001))


COMPACT = {
    (5, 5): "Champions", (4, 4): "Champions", (5, 3): "Loyal & Potential", (4, 1): "New & Promising",
    (3, 3): "Loyal & Potential", (3, 5): "Loyal & Potential", (3, 2): "Others", (3, 1): "Others",
    (2, 3): "At Risk", (1, 5): "At Risk", (2, 2): "Lost", (1, 1): "Lost", (4, 2): "New & Promising",
}
DETAILED = {
    (5, 1): "New Customers", (5, 2): "Potential", (5, 3): "Potential", (5, 4): "Champions",
    (4, 1): "Promising", (4, 3): "Potential", (4, 5): "Champions", (3, 1): "Need Attention",
    (3, 3): "Need Attention", (3, 4): "Loyal", (2, 2): "Hibernating/Lost", (1, 3): "At Risk",
    (2, 5): "At Risk", (1, 1): "Hibernating/Lost",
}


def test_segment_grids(spark):
    grid = spark.createDataFrame(
        [(r, f) for r in range(1, 6) for f in range(1, 6)], "R_score int, F_score int"
    )
    compact = {(x.R_score, x.F_score): x.Segment for x in rf.rfm_segments(grid).collect()}
    detailed = {(x.R_score, x.F_score): x.Segment for x in rf.rfm_segments(grid, True).collect()}
    assert all(compact[k] == v for k, v in COMPACT.items())
    assert all(detailed[k] == v for k, v in DETAILED.items())
    assert "Others" not in detailed.values() and len(compact) == 25


def test_quotas_cascade(spark):
    counts = spark.createDataFrame([(2021, 5), (2022, 4), (2023, 4)], "order_year int, n_lines long")
    got = {r.order_year: r.quota for r in stratum_quotas(counts, 5).collect()}
    assert got == {2021: 1, 2022: 2, 2023: 2}
    assert {r.order_year: r.quota for r in stratum_quotas(counts, 100).collect()} == {
        2021: 5, 2022: 4, 2023: 4
    }


def test_samples_exact_and_layout_free(spark):
    df = spark.createDataFrame([(i, 2021 + i % 3) for i in range(1000)], "line_id long, order_year int")
    a = {r.line_id for r in sample_exact(df, "line_id", 137).collect()}
    b = {r.line_id for r in sample_exact(df.repartition(7), "line_id", 137).collect()}
    assert len(a) == 137 and a == b
    strat = stratified_sample(df, "line_id", 100, "order_year")
    per_year = {r.order_year: r["count"] for r in strat.groupBy("order_year").count().collect()}
    assert per_year == {2021: 34, 2022: 33, 2023: 33}
    pos = sorted(r.position for r in shuffle_rows(df, "line_id").collect())
    assert pos == list(range(1, 1001))
    assert sample_exact(df, "line_id", 5000).count() == 1000
    assert strat.select(F.count_distinct("line_id")).first()[0] == 100


def test_stratum_counts_match_sql(spark, data_root):
    from storelens.plans import jobs

    for tables in ("sf0.01", "odd"):
        folder = f"{data_root}/{tables}"
        assert_same(jobs.stratum_counts(spark, folder),
                    duckdb_frame(folder, jobs.STRATUM_COUNTS_SQL), ["order_year"])
        assert_same(jobs.stratum_quotas(spark, folder),
                    duckdb_frame(folder, jobs.STRATUM_QUOTAS_SQL), ["order_year"])


def test_monthly_segment_revenue_counts_orders_and_customers_apart(spark, sf0001):
    plan = q.segment_monthly_revenue(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
