"""Trend queries against their SQL statements, and the small worked series."""

from __future__ import annotations

import datetime as dt

import pytest
from storelens.plans import forecast as q
from tests.compare import assert_same, duckdb_frame

CASES = [
    (q.monthly_series, q.MONTHLY_SERIES_SQL, ["month"]),
    (q.holdout_split, q.HOLDOUT_SPLIT_SQL, ["month"]),
    (q.fit_trend, q.FIT_TREND_SQL, None),
    (q.predict_trend, q.PREDICT_TREND_SQL, ["month"]),
    (q.trend_rmse, q.TREND_RMSE_SQL, ["split"]),
    (q.trend_r2, q.TREND_R2_SQL, None),
    (q.forecast_revenue, q.FORECAST_REVENUE_SQL, ["month_future"]),
    (q.forecast_timeline, q.FORECAST_TIMELINE_SQL, ["month"]),
    (q.revenue_forecast_job, q.REVENUE_FORECAST_JOB_SQL, ["month"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql, key):
    assert_same(query(spark, sf001), duckdb_frame(sf001, sql), key)


def _indexed(spark, values):
    rows = [(dt.date(2023 + (i // 12), i % 12 + 1, 1), float(v), i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "month date, net_revenue double, t long")


@pytest.mark.parametrize(
    "query,sql,key",
    [
        (q.regional_trend_forecast, q.REGIONAL_TREND_FORECAST_SQL, ["branch_region", "month_future"]),
        (q.category_trend_forecast, q.CATEGORY_TREND_FORECAST_SQL, ["category1", "month_future"]),
    ],
    ids=["regional", "category"],
)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_keyed_forecasts_match_sql(spark, data_root, tables, query, sql, key):
    folder = f"{data_root}/{tables}"
    assert_same(query(spark, folder), duckdb_frame(folder, sql), key)
