"""Jobs that combine several operators: their results against SQL that states them plainly, and
the tables that they write."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from storelens.plans import baskets, campaigns, customers, exports, forecast, purchases, recommend, revenue
from storelens.sources.sinks import saved_table
from tests.compare import assert_same, duckdb_frame

CASES = [
    (purchases.filter_to_users, purchases.FILTER_TO_USERS_SQL, ["line_id"]),
    (purchases.customer_item_recency, purchases.CUSTOMER_ITEM_RECENCY_SQL, ["user_id", "item"]),
    (purchases.repeat_purchase_reminders, purchases.REPEAT_PURCHASE_REMINDERS_SQL, ["user_id", "item"]),
    (purchases.customer_cohort_retention, purchases.CUSTOMER_COHORT_RETENTION_SQL, ["cohort_month", "months_since"]),
    (revenue.order_consistency_audit, revenue.ORDER_CONSISTENCY_AUDIT_SQL, ["order_id", "rule"]),
    (forecast.seasonal_forecast_job, forecast.SEASONAL_FORECAST_JOB_SQL, ["month"]),
    (forecast.save_trend_models, forecast.SAVE_TREND_MODELS_SQL, ["scope", "series"]),
    (exports.restate_revenue_job, exports.RESTATE_REVENUE_JOB_SQL, ["order_year", "order_month", "category1"]),
    (customers.segment_migration_job, customers.SEGMENT_MIGRATION_JOB_SQL, ["quarter", "from_segment", "to_segment"]),
    (recommend.cart_rule_coverage, recommend.CART_RULE_COVERAGE_SQL, ["min_support"]),
    (recommend.recommender_backtest_job, recommend.RECOMMENDER_BACKTEST_JOB_SQL, ["recommender", "k"]),
    (revenue.revenue_change_drivers, revenue.REVENUE_CHANGE_DRIVERS_SQL, ["order_year", "order_month", "category1"]),
    (exports.line_history_job, exports.LINE_HISTORY_JOB_SQL, ["line_id", "version"]),
    (campaigns.next_purchase_rules_job, campaigns.NEXT_PURCHASE_RULES_JOB_SQL, ["first_item", "next_item"]),
    (campaigns.customer_offers_job, campaigns.CUSTOMER_OFFERS_JOB_SQL, ["user_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, tables, query, sql, key):
    folder = f"{data_root}/{tables}"
    assert_same(query(spark, folder), duckdb_frame(folder, sql), key)


# Each job's tables, and those of its tables that must not be empty on the sample.
WRITTEN = [
    (revenue.dedupe_order_lines, ["lines", "removed_copies"]),
    (revenue.order_consistency_audit, ["findings", "summary"]),
    (revenue.revenue_report_suite, ["report_day", "report_month", "report_year", "report_region", "report_category"]),
    (exports.ingest_line_exports, ["valid_lines", "quarantine"]),
    (exports.upsert_export_lines, ["lines", "quarantine", "applied_batches"]),
    (exports.restate_revenue_job, ["enriched", "comparison"]),
    (forecast.revenue_forecast_job, ["series", "coefficients", "scores", "forecast"]),
    (forecast.seasonal_forecast_job, ["coefficients", "scores", "forecast"]),
    (forecast.save_trend_models, ["models"]),
    (baskets.basket_rules_job, ["itemsets", "rules", "steps"]),
    (recommend.item_similarity_job, ["pairs", "similar_items"]),
    (recommend.recommender_backtest_job, ["scores"]),
    (customers.segment_migration_job, ["segments", "moves"]),
    (exports.line_history_job, ["history"]),
    (campaigns.next_purchase_rules_job, ["rules"]),
    (campaigns.customer_offers_job, ["similarity", "offers"]),
    (campaigns.churn_risk_job, ["model", "quality", "scores"]),
]


@pytest.mark.parametrize("job,names", WRITTEN, ids=[c[0].__name__ for c in WRITTEN])
def test_writes_its_tables_and_returns_one(spark, sf0001, tmp_path, job, names):
    result = job(spark, sf0001, out_dir=str(tmp_path))
    tables = {name: saved_table(spark, f"{tmp_path}/{name}") for name in names}
    assert all(t is not None and (t.count() > 0 or name == "findings") for name, t in tables.items())
    assert all(str(tmp_path) in f for f in result.inputFiles())


def test_segmentation_writes_profiles_elbow_and_assignments(spark, sf0001, tmp_path):
    found = customers.customer_segmentation_job(spark, sf0001, str(tmp_path), n_init=1)
    n = found.count()
    tables = {t: saved_table(spark, f"{tmp_path}/{t}") for t in ("customers", "segment_profile", "elbow", "assignments", "cluster_profile")}
    assert tables["customers"].count() == n == tables["segment_profile"].agg(F.sum("Customer_Count")).first()[0]
    assert tables["assignments"].count() == tables["cluster_profile"].agg(F.sum("Customer_Count")).first()[0]
    wcss = [r.wcss for r in tables["elbow"].orderBy("k").collect()]
    assert len(wcss) == 10 and wcss[0] == max(wcss)


def test_removed_copies_are_reported(spark, sf0001, tmp_path):
    read = spark.read.parquet(f"{sf0001}/order_lines.parquet").count()
    kept = revenue.dedupe_order_lines(spark, sf0001, str(tmp_path)).count()
    report = saved_table(spark, f"{tmp_path}/removed_copies").collect()
    assert [tuple(r) for r in report] == [(read, kept, read - kept)] and read > kept


def test_applied_batches_are_skipped(spark, sf0001, tmp_path, monkeypatch):
    """A run with nothing new merges nothing; one more batch gives what a merge of all gives."""
    records = spark.read.parquet(f"{sf0001}/line_exports.parquet")
    spark.read.parquet(f"{sf0001}/order_lines.parquet").write.parquet(f"{tmp_path}/in/order_lines.parquet")
    records.filter("batch_no < 30").write.parquet(f"{tmp_path}/in/line_exports.parquet")
    first = exports.upsert_export_lines(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    with monkeypatch.context() as m:
        m.setattr(exports, "upsert_lines", None)
        again = exports.upsert_export_lines(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert again.inputFiles() == first.inputFiles()
    records.filter("batch_no >= 30").write.mode("append").parquet(f"{tmp_path}/in/line_exports.parquet")
    merged = exports.upsert_export_lines(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    whole = exports.upsert_export_lines(spark, sf0001)
    assert merged.count() == whole.count() and merged.exceptAll(whole).isEmpty()


def test_seasons_are_never_worse_on_the_months_they_learned_from(spark, sf001, tmp_path):
    forecast.seasonal_forecast_job(spark, sf001, str(tmp_path))
    scores = {(r.model, r.metric): r.value for r in saved_table(spark, f"{tmp_path}/scores").collect()}
    assert len(scores) == 6 and scores["seasonal", "train_rmse"] <= scores["trend", "train_rmse"]
