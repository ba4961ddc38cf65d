"""Results at the edges of their rules, on small built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storelens.operators import baskets, rfm, sampling
from storelens.plans import jobs
from storelens.sources.exports import parse_iso_time
from storelens.sources.tables import SchemaError, read_line_exports


def test_quotas_round_halves_up(spark):
    counts = spark.createDataFrame([(2021, 15), (2022, 29)], "order_year int, n_lines long")
    got = {r.order_year: r.quota for r in sampling.stratum_quotas(counts, 22).collect()}
    assert got == {2021: 8, 2022: 14}


@pytest.mark.parametrize("text, valid", [("2024-01-01 10:00:59", True), ("2024-01-01 10:00:60", False), ("2024-02-30", False)])
def test_only_real_times_are_parsed(spark, text, valid):
    parsed = spark.createDataFrame([(text,)], "t string").select(parse_iso_time(F.col("t"))).first()[0]
    assert (parsed is not None) == valid


def test_recency_ignores_the_time_zone(spark):
    lines = spark.sql(
        "select 1L as order_id, 7L as user_id, timestamp_ntz'2023-03-12 02:30:00' as order_date, 2.5D as net_revenue"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rfm.rfm_metrics(lines).first().asDict() == {"user_id": 7, "Recency": 1, "Frequency": 1, "Monetary": 2.5}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_an_export_without_a_column_is_refused(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/line_exports.parquet").drop("qty").write.parquet(f"{tmp_path}/line_exports.parquet")
    with pytest.raises(SchemaError, match="qty"):
        read_line_exports(spark, str(tmp_path))


def test_a_finished_batch_job_computes_nothing_again(spark, sf0001, tmp_path, monkeypatch):
    first = sorted(map(tuple, jobs.run_all_stages(spark, sf0001, str(tmp_path), kmeans_restarts=1).collect()))
    monkeypatch.setattr(jobs, "save_table", None)
    assert sorted(map(tuple, jobs.run_all_stages(spark, sf0001, str(tmp_path), kmeans_restarts=1).collect())) == first
    assert len(first) == len(jobs.TABLES) and all(n > 0 for _, n in first)


def test_wide_tables_are_built_without_grouping_wide_rows(spark, capsys):
    lists = spark.createDataFrame([(1, ["a", "b"]), (2, ["b"])], "order_id long, items array<string>")
    baskets.encode_baskets_wide(lists).explain()
    assert "Aggregate" not in capsys.readouterr().out
