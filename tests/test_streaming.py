"""Streaming upkeep ends where the batch queries are, and a replay changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from storelens.operators import rfm as rf
from storelens.plans import exports as ex
from storelens.plans import revenue as rv
from storelens.plans import streams
from storelens.streaming import upkeep
from storelens.streaming.sources import stream_order_lines
from tests.compare import assert_same, duckdb_frame


def test_daily_revenue_matches_batch_and_replays_cleanly(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    out = str(tmp_path / "daily")
    got = streams.stream_daily_revenue(spark, tables, out)
    assert_same(got, duckdb_frame(tables, rv.REVENUE_BY_DAY_SQL), ["order_day"])
    upkeep.run_daily_revenue(stream_order_lines(spark, tables), out)
    assert_same(upkeep.daily_revenue(spark, out), duckdb_frame(tables, rv.REVENUE_BY_DAY_SQL), ["order_day"])


def test_customer_activity_matches_rfm_inputs(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    got = streams.stream_customer_activity(spark, tables, str(tmp_path / "cust"))
    enriched = rv.enriched_lines(spark, tables)
    rfm = rf.rfm_metrics(enriched)
    last = rf.dated_customer_lines(enriched).groupBy("user_id").agg(F.max("order_date").alias("last"))
    joined = got.join(rfm, "user_id", "full_outer").join(last, "user_id", "left")
    bad = joined.filter(
        F.col("orders").isNull() | F.col("Frequency").isNull()
        | (F.col("orders") != F.col("Frequency"))
        | (F.abs(F.col("net_spend") - F.col("Monetary")) > 1e-6 * (1 + F.abs(F.col("Monetary"))))
        | (F.col("last_order_date") != F.col("last"))
    )
    assert bad.count() == 0


def test_export_validation_counts(spark, sf001, tmp_path):
    got = {r.batch_no: r for r in streams.stream_export_validation(spark, sf001, str(tmp_path / "v")).collect()}
    valid = ex.ingest_line_exports(spark, sf001)
    bad = ex.quarantine_line_exports(spark, sf001)
    v = {r.batch_no: (r["count"], r.d) for r in valid.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("count"), F.count_distinct("line_id").alias("d")).collect()}
    q = {r.batch_no: r["count"] for r in bad.groupBy("batch_no").count().collect()}
    for batch, row in got.items():
        assert row.valid == v.get(batch, (0, 0))[0]
        assert row.quarantined == q.get(batch, 0)
        assert row.records == row.valid + row.quarantined
        assert row.distinct_lines == v.get(batch, (0, 0))[1]
    assert sum(r.records for r in got.values()) == valid.count() + bad.count()


def test_stream_final_states_match_sql(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    activity = streams.stream_customer_activity(spark, tables, str(tmp_path / "activity"))
    assert_same(activity, duckdb_frame(tables, streams.STREAM_CUSTOMER_ACTIVITY_SQL), ["user_id"])
    checked = streams.stream_export_validation(spark, tables, str(tmp_path / "checked"))
    assert_same(checked, duckdb_frame(tables, streams.STREAM_EXPORT_VALIDATION_SQL), ["batch_no"])


def test_daily_revenue_over_many_batches_matches_batch(spark, data_root, tmp_path):
    # The odd rows split into four files by arrival time: each file is one micro-batch, so
    # orders, copies and late lines spread over batches and earlier days change again.
    tables = f"{data_root}/odd"
    folder = tmp_path / "tables"
    lines = spark.read.parquet(f"{tables}/order_lines.parquet")
    lines.repartitionByRange(4, "ingested_at").write.parquet(str(folder / "order_lines.parquet"))
    out = str(tmp_path / "daily")
    upkeep.run_daily_revenue(stream_order_lines(spark, str(folder), files_per_batch=1), out)
    assert len([p for p in (tmp_path / "daily" / "orders").iterdir()]) == 4
    assert_same(upkeep.daily_revenue(spark, out), duckdb_frame(tables, rv.REVENUE_BY_DAY_SQL),
                ["order_day"])


def test_customer_activity_over_many_batches_matches_sql(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    lines = spark.read.parquet(f"{tables}/order_lines.parquet")
    lines.repartitionByRange(4, "ingested_at").write.parquet(f"{tmp_path}/order_lines.parquet")
    upkeep.run_customer_activity(stream_order_lines(spark, str(tmp_path), files_per_batch=1), f"{tmp_path}/out")
    assert_same(upkeep.customer_activity(spark, f"{tmp_path}/out"),
                duckdb_frame(tables, streams.STREAM_CUSTOMER_ACTIVITY_SQL), ["user_id"])


def test_many_small_files_do_not_need_as_many_batches(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/odd/order_lines.parquet")
    lines.repartition(6).write.parquet(f"{tmp_path}/order_lines.parquet")
    streams.stream_daily_revenue(spark, str(tmp_path), f"{tmp_path}/daily")
    streams.stream_customer_activity(spark, str(tmp_path), f"{tmp_path}/activity")
    assert [len(list((tmp_path / job / "orders").iterdir())) for job in ("daily", "activity")] == [1, 1]
