"""Sampling queries and the batch job that runs every stage and writes its tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import baskets as bk
from storelens.operators import clustering as cl
from storelens.operators import forecast as fc
from storelens.operators import mining as mn
from storelens.operators import revenue as rv
from storelens.operators import rfm as rf
from storelens.operators import sampling as sp
from storelens.operators import similarity as sm
from storelens.runtime import cut_lineage, new_run_folder
from storelens.sources.sinks import IncompleteTableError, save_table, saved_table
from storelens.sources.tables import read_order_lines

SAMPLE_COLUMNS = [
    "line_id", "order_id", "user_id", "order_date", "order_year", "order_month",
    "category1", "category4", "branch_region", "net_revenue",
]


def stratum_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.stratum_counts(rv.distinct_lines(read_order_lines(spark, tables_dir)))


def stratum_quotas(spark: SparkSession, tables_dir: str, n: int = 5_000_000) -> DataFrame:
    return sp.stratum_quotas(stratum_counts(spark, tables_dir), n)


def stratified_sample(
    spark: SparkSession, tables_dir: str, n: int = 5_000_000, seed: int = 42
) -> DataFrame:
    """Exactly each year's quota of enriched lines (enriched before sampling)."""
    enriched = rv.enrich_revenue(read_order_lines(spark, tables_dir)).select(*SAMPLE_COLUMNS)
    return sp.stratified_sample(enriched, "line_id", n, "order_year", seed)


def shuffle_rows(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    ids = read_order_lines(spark, tables_dir).select("line_id").distinct()
    return sp.shuffle_rows(cut_lineage(ids), "line_id", seed)


TABLES = [
    "enriched", "report_day", "report_month", "report_year", "report_region",
    "report_category", "forecast", "rules", "itemsets", "similar_items", "customers",
    "segment_profile", "elbow", "cluster_profile",
]


def run_all_stages(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None,
    kmeans_restarts: int = 10,
) -> DataFrame:
    """Enrichment, reports, forecast, basket rules, item similarity and segmentation as
    one batch job writing every result table under ``out_dir``.

    The enriched table is written first and every later stage reads it back, so the raw
    lines are scanned and shuffled once. A table already complete from an earlier run is
    kept as is (the job resumes after a stop); a failing stage fails the run. Returns the
    row count of every table.
    """
    out = (out_dir or new_run_folder(spark, "all-stages")).rstrip("/")

    def save(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        try:
            table = saved_table(spark, f"{out}/{name}")
        except IncompleteTableError:
            table = None
        return save_table(build(), f"{out}/{name}", resume=True)[0] if table is None else table

    enriched = save("enriched", lambda: rv.enrich_revenue(read_order_lines(spark, tables_dir))
                    .select(*rv.ENRICHED_COLUMNS))

    # What several tables are made from is computed when the first of them is missing.
    suite = cache(lambda: cut_lineage(rv.revenue_report_suite(enriched)))
    rfm = cache(lambda: rf.rfm_metrics(enriched))
    segmented = cache(lambda: cut_lineage(rf.rfm_segments(rf.rfm_composite(rf.rfm_scores(rfm())))))
    features = cache(lambda: cut_lineage(cl.standardize_features(rf.rfm_log_features(rfm()))))
    clusters = cache(lambda: cut_lineage(cl.kmeans_assign(features(), 3, kmeans_restarts)))

    def forecast() -> DataFrame:
        series = cut_lineage(fc.monthly_series(enriched))
        split = fc.holdout_split(series)
        model = fc.fit_trend(split)
        timeline = fc.forecast_timeline(fc.predict_trend(split, model), fc.forecast_revenue(series, model))
        return timeline.select("month", "t", "kind", "actual", F.col("value").alias("pred"))

    def mined() -> DataFrame:
        multi = cut_lineage(bk.multi_item_baskets(bk.build_baskets(enriched)))
        return mn.frequent_itemsets(bk.prune_baskets(multi, bk.top_items(bk.item_frequencies(multi), 500)), 0.02)

    for report in rv.SUITE_REPORTS:
        save(f"report_{report}", lambda report=report: suite().filter(F.col("report") == report))
    save("forecast", forecast)
    itemsets = save("itemsets", mined)
    save("rules", lambda: mn.association_rules(itemsets, 1.0).select(
        "antecedents", "consequents", "antecedent_support", "consequent_support", "support",
        "confidence", "lift",
    ))
    save("similar_items", lambda: sm.similar_items(sm.item_similarity(sm.user_item_interactions(enriched)), 10))
    save("customers", lambda: segmented().join(clusters(), "user_id", "left").select(
        "user_id", "Recency", "Frequency", "Monetary", "R_score", "F_score", "M_score",
        "RFM_Score", "RFM_Sum", "Segment", "Cluster_KMeans",
    ))
    save("segment_profile", lambda: rf.segment_profile(segmented()))
    save("elbow", lambda: spark.createDataFrame(
        cl.kmeans_elbow(features(), range(1, 11), kmeans_restarts), "k int, wcss double"))
    save("cluster_profile", lambda: cl.cluster_profile(rfm(), clusters()))

    counts = [(name, saved_table(spark, f"{out}/{name}").count()) for name in TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


STRATUM_COUNTS_SQL = """
with lines as (select distinct on (line_id) * from order_lines order by line_id)
select order_year, count(*) as n_lines from lines group by order_year
"""

# Quotas for n lines: rounded shares, with the remainder passed down the strata by size.
STRATUM_QUOTAS_SQL = f"""
with c as ({STRATUM_COUNTS_SQL}),
t as (
  select *, sum(n_lines) over () as total,
         least(5000000, sum(n_lines) over ()) as m
  from c
),
b as (select *, cast((2 * n_lines * m + total) // (2 * total) as bigint) as base from t),
r as (
  select *, m - sum(base) over () as rest,
         coalesce(sum(n_lines - base) over (order by n_lines desc, order_year
                  rows between unbounded preceding and 1 preceding), 0) as used_up,
         coalesce(sum(base) over (order by n_lines desc, order_year
                  rows between unbounded preceding and 1 preceding), 0) as used_down
  from b
)
select order_year, n_lines,
       cast(base + case when rest >= 0 then least(greatest(rest - used_up, 0), n_lines - base)
                        else -least(greatest(-rest - used_down, 0), base) end as bigint) as quota
from r
"""
