"""Baskets, item sets, rules and recommendations on small baskets built here, checked
against brute-force enumeration."""

from __future__ import annotations

from itertools import combinations

import duckdb
import pytest

from storelens.operators import baskets as bk
from storelens.plans import baskets as bq
from storelens.plans import recommend as rq
from tests.compare import assert_same, duckdb_frame


def _baskets(spark, rows):
    return spark.createDataFrame(
        [(i + 1, sorted(b)) for i, b in enumerate(rows)], "order_id long, items array<string>"
    )


def _brute_itemsets(baskets, min_support):
    sets = [set(b) for b in baskets]
    n = len(sets)
    items = sorted(set().union(*sets))
    out = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in combinations(items, size):
            freq = sum(1 for s in sets if set(combo) <= s)
            if freq >= min_support * n:
                out[combo] = freq
                found = True
        if not found:
            break
    return out, n


def test_prepare_keeps_repeats(spark):
    raw = _baskets(spark, [["A", "B", "C"], ["A", "B", "C"], ["A", "B"], ["C", "D"], ["A"], ["B", "B"]])
    multi = bk.multi_item_baskets(raw)
    assert multi.count() == 5
    freq = {r.item: (r.occurrences, r.n_baskets) for r in bk.item_frequencies(multi).collect()}
    assert freq["B"] == (5, 4)
    top = bk.top_items(bk.item_frequencies(multi), 2)
    assert sorted(r.item for r in top.collect()) == ["A", "B"]
    pruned = {r.order_id: r.items for r in bk.prune_baskets(multi, top).collect()}
    assert pruned == {1: ["A", "B"], 2: ["A", "B"], 3: ["A", "B"], 6: ["B", "B"]}


SIMILARITY_CASES = [
    (rq.user_item_interactions, rq.USER_ITEM_INTERACTIONS_SQL, ["user_id", "item"]),
    (rq.center_user_items, rq.CENTER_USER_ITEMS_SQL, ["user_id", "item"]),
    (rq.item_similarity, rq.ITEM_SIMILARITY_SQL, ["item", "other_item"]),
    (rq.similar_items, rq.SIMILAR_ITEMS_SQL, ["item", "rank"]),
]


@pytest.mark.parametrize("query,sql,key", SIMILARITY_CASES, ids=[c[0].__name__ for c in SIMILARITY_CASES])
def test_similarity_matches_brute_force_sql(spark, sf001, query, sql, key):
    assert_same(query(spark, sf001), duckdb_frame(sf001, sql), key)


def test_similarity_matches_brute_force_sql_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(rq.item_similarity(spark, odd), duckdb_frame(odd, rq.ITEM_SIMILARITY_SQL),
                ["item", "other_item"])


PREPARATION_CASES = [
    (bq.build_baskets, bq.BUILD_BASKETS_SQL, ["order_id"]),
    (bq.multi_item_baskets, bq.MULTI_ITEM_BASKETS_SQL, ["order_id"]),
    (bq.item_frequencies, bq.ITEM_FREQUENCIES_SQL, ["item"]),
    (bq.top_items, bq.TOP_ITEMS_SQL, ["item"]),
    (bq.prune_baskets, bq.PRUNE_BASKETS_SQL, ["order_id"]),
]


@pytest.mark.parametrize("query,sql,key", PREPARATION_CASES, ids=[c[0].__name__ for c in PREPARATION_CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_basket_preparation_matches_sql(spark, data_root, tables, query, sql, key):
    folder = f"{data_root}/{tables}"
    assert_same(query(spark, folder), duckdb_frame(folder, sql), key)


MINING_CASES = [
    (bq.frequent_itemsets, bq.FREQUENT_ITEMSETS_SQL, ["items"]),
    (bq.association_rules, bq.ASSOCIATION_RULES_SQL, ["antecedents", "consequents"]),
    (bq.item_popularity, bq.ITEM_POPULARITY_SQL, ["item"]),
    (bq.top_itemsets, bq.TOP_ITEMSETS_SQL, ["rank"]),
    (bq.top_rules_by_lift, bq.TOP_RULES_BY_LIFT_SQL, ["rank"]),
    (bq.top_rules_by_confidence, bq.TOP_RULES_BY_CONFIDENCE_SQL, ["rank"]),
    (bq.basket_rules_job, bq.BASKET_RULES_JOB_SQL, ["antecedents", "consequents"]),
    (bq.basket_funnel, bq.BASKET_FUNNEL_SQL, ["step_no"]),
]


@pytest.mark.parametrize("query,sql,key", MINING_CASES, ids=[c[0].__name__ for c in MINING_CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_mining_matches_level_wise_sql(spark, data_root, tables, query, sql, key):
    folder = f"{data_root}/{tables}"
    assert_same(query(spark, folder), duckdb_frame(folder, sql), key)


CART_CASES = [
    (rq.recommend_for_carts, rq.RECOMMEND_FOR_CARTS_SQL),
    (rq.explain_recommendations, rq.EXPLAIN_RECOMMENDATIONS_SQL),
    (rq.recommend_similar_for_carts, rq.RECOMMEND_SIMILAR_FOR_CARTS_SQL),
]


@pytest.mark.parametrize("query,sql", CART_CASES, ids=[c[0].__name__ for c in CART_CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_cart_recommendations_match_sql(spark, data_root, tables, query, sql):
    folder = f"{data_root}/{tables}"
    assert_same(query(spark, folder), duckdb_frame(folder, sql), ["cart_id", "rank"])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rules_by_region_match_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(bq.rules_by_region(spark, folder), duckdb_frame(folder, bq.RULES_BY_REGION_SQL),
                ["branch_region", "antecedents", "consequents"])
