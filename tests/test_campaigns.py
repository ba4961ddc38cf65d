"""Churn scores, follow-up items, offers, line versions and revenue drivers on rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from storelens.operators import churn as ch
from storelens.operators.drivers import revenue_change_drivers
from storelens.operators.history import VERSIONED, line_versions, lines_as_of
from storelens.operators.offers import items_to_offer, usual_values
from storelens.operators.recommend import recommend_similar_for_carts
from storelens.operators.sequences import next_purchase_rules
from storelens.plans import campaigns, exports
from storelens.sources.sinks import saved_table

T = dt.datetime


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_churn_scores_beat_the_share_and_the_last_purchase(spark, data_root, tmp_path, tables):
    scores = campaigns.churn_risk_job(spark, f"{data_root}/{tables}", out_dir=str(tmp_path))
    quality = {r.metric: r.value for r in saved_table(spark, f"{tmp_path}/quality").collect()}
    assert quality["customers"] == scores.filter("kind = 'test' and churned is not null").count() >= 1000
    assert quality["squared_error"] <= quality["squared_error_of_share"]
    assert quality["roc_area"] >= quality["roc_area_of_recency"]
    assert scores.filter("churn_probability is null or churn_probability not between 0 and 1").isEmpty()
    assert scores.filter("kind = 'current' and churned is not null").isEmpty()
    assert scores.groupBy("kind", "user_id").count().filter("count > 1").isEmpty()


def test_test_scores_know_nothing_later(spark, sf001, tmp_path):
    """Without the lines after the cut, but one that keeps the time, all test scores stay the same."""
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    known = lines.filter("user_id is not null and order_date is not null")
    last = known.agg(F.max("order_date")).first()[0]
    cut = last + dt.timedelta(hours=24) - dt.timedelta(days=90)
    text = F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")
    lines.filter((F.col("order_date") < text) | (F.col("order_date") == F.lit(last.isoformat(sep=" ")).cast("timestamp_ntz"))).write.parquet(f"{tmp_path}/order_lines.parquet")
    found = [
        {r.user_id: r.churn_probability for r in campaigns.churn_risk_job(spark, folder).filter("kind = 'test'").collect()}
        for folder in (sf001, str(tmp_path))
    ]
    assert found[0].keys() == found[1].keys()
    assert all(math.isclose(p, found[1][u], rel_tol=1e-9) for u, p in found[0].items())


@pytest.mark.parametrize("churned,expected", [([], 0.5), ([True] * 3, 0.8), ([False] * 3, 0.2)])
def test_one_kind_of_customers_teaches_their_share(spark, churned, expected):
    rows = spark.createDataFrame([(c,) for c in churned], "churned boolean")
    assert math.isclose(spark.range(1).select(ch.churn_probability(ch.fit_churn(rows))).first()[0], expected)


def purchases(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_id long, user_id long, category4 string, order_date timestamp_ntz")


def test_followers_buy_strictly_later(spark):
    day = [T(2023, 1, d, 12) for d in range(1, 20)]
    rows = [
        (1, "a", day[0]), (1, "b", day[0]), (1, "b", day[2]),  # b after a: counted from the later purchase
        (2, "b", day[0]), (2, "a", day[4]), (2, "b", day[5]),  # both ways
        (3, "a", day[3]), (3, "b", day[3]),  # at once: neither follows
        (None, "a", day[0]), (None, "b", day[1]), (4, None, day[1]), (4, "a", None),
    ]
    found = {(r.first_item, r.next_item): r for r in next_purchase_rules(purchases(spark, rows * 2), 0.3).collect()}
    assert set(found) == {("a", "b"), ("b", "a")}
    ab, ba = found["a", "b"], found["b", "a"]
    assert (ab.buyers, ab.followers, ba.followers) == (3, 2, 1)
    assert math.isclose(ab.mean_days, 1.5) and math.isclose(ba.mean_days, 4) and math.isclose(ab.lift, 2 / 3)
    assert next_purchase_rules(purchases(spark, rows[-4:]), 0.3).isEmpty()


def test_offers_are_new_and_complete(spark):
    items = ["a", "b", "c", "d"]
    near = {("a", "b"): 0.9, ("a", "c"): 0.5, ("a", "d"): 0.5, ("b", "c"): -0.2, ("b", "d"): 0.1, ("c", "d"): 0.0}
    pairs = [(x, y, 1.0 if x == y else near.get((x, y), near.get((y, x)))) for x in items for y in items]
    similarity = spark.createDataFrame(pairs, "item string, other_item string, similarity double")
    bought = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), *((3, i) for i in items)], "user_id long, item string")
    found = {r.user_id: r.offers for r in items_to_offer(bought, similarity, 3).collect()}
    assert found == {1: ["b", "c", "d"], 2: ["a", "d"]}


def test_usual_values_prefer_more_lines_then_the_smaller_text(spark):
    rows = [(1, "N", "x"), (1, None, "x"), (1, None, "y"), (2, "S", "y"), (2, "N", "x"), (3, None, "x"), (None, "S", "y")]
    lines = spark.createDataFrame(rows, "user_id long, region string, category string")
    found = usual_values(lines, {"home": "region", "favourite": "category"}).collect()
    assert sorted(tuple(r) for r in found if r.user_id) == [(1, "N", "x"), (2, "N", "x"), (3, None, "x")]


def test_versions_skip_repeats_and_keep_returns(spark):
    def row(*key, amount):
        return (*key, 1, None, T(2023, 1, 1), amount, 2.0, 9.0, "tea", None)

    kinds = dict(zip(VERSIONED, ["long", "long", "timestamp_ntz", "double", "double", "double", "string", "string"], strict=True))
    schema = ", ".join(f"{c} {t}" for c, t in kinds.items())
    lines = spark.createDataFrame([row(1, amount=1.0)], f"line_id long, {schema}")
    day = [T(2024, 1, d) for d in range(1, 9)]
    records = [
        row(1, 10, day[0], amount=1.0),  # what is known already
        row(1, 11, day[1], amount=5.0), row(1, 12, day[1], amount=2.0),  # of one moment the last counts
        row(1, 13, day[2], amount=2.0), row(1, 14, day[3], amount=1.0), row(2, 15, day[3], amount=7.0),
    ]
    valid = spark.createDataFrame(records, f"line_id long, export_row long, exported_at timestamp_ntz, {schema}")
    versions = line_versions(lines, valid)
    found = [(r.line_id, r.version, r.valid_from, r.valid_to, r.amount) for r in versions.orderBy("line_id", "version").collect()]
    assert found == [(1, 1, None, day[1], 1.0), (1, 2, day[1], day[3], 2.0), (1, 3, day[3], None, 1.0), (2, 1, day[3], None, 7.0)]
    assert [(r.line_id, r.amount) for r in lines_as_of(versions, "2024-01-03 12:00:00").collect()] == [(1, 2.0)]


def test_current_versions_are_the_merged_lines(spark, sf0001):
    current = exports.line_history_job(spark, sf0001).filter("valid_to is null").select("line_id", *VERSIONED)
    merged = exports.upsert_export_lines(spark, sf0001).select("line_id", *VERSIONED)
    assert current.count() == merged.count() and current.exceptAll(merged).isEmpty()


def test_effects_add_up(spark):
    rows = [
        (2022, 5, "food", "tea", 10.0, 20.0, 18.0), (2023, 5, "food", "tea", 8.0, 24.0, 12.0),
        (2022, 5, "food", None, 1.0, 5.0, 5.0), (2023, 5, "food", "jam", 2.0, 6.0, 6.0), (2023, 6, "food", "tea", 1.0, 1.0, 1.0),
        (2022, 5, "toys", "kite", 1.0, 0.0, 0.0), (2023, 5, "toys", "kite", 1.0, 4.0, 4.0),
    ]
    lines = spark.createDataFrame(rows, "order_year int, order_month int, category1 string, category4 string, amount double, gross_revenue double, net_revenue double")
    found = {r.category1: tuple(r)[3:] for r in revenue_change_drivers(lines).collect()}
    # Tea: 10 x 2 x 0.9 became 8 x 3 x 0.5.
    assert found["food"] == pytest.approx((23.0, 18.0, -3.6, 7.2, -9.6, 1.0))
    assert found["toys"] == pytest.approx((0.0, 4.0, 0.0, 0.0, 0.0, 4.0)) and len(found) == 2


def test_many_customers_get_their_offers_in_more_parts(spark):
    # 90,001 made-up customers: more than the session's 8 shuffle partitions should hold.
    carts = spark.range(90_001).select(F.col("id").alias("cart_id"), F.array(F.lit("a")).alias("items"))
    similarity = spark.createDataFrame([("a", "b", 0.5)], "item string, other_item string, similarity double")
    found = recommend_similar_for_carts(carts, similarity)
    parts = found.groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 10 and sum(r["count"] for r in parts) == 90_001
