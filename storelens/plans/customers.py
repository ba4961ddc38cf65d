"""Customer queries: RFM metrics, scores and segments, clustering features, K-Means
clusters and the cluster and segment reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import repartition_by_size
from storelens.functions.joins import dealt_join
from storelens.operators import clustering as cl
from storelens.operators import rfm as rf
from storelens.operators import snapshots as sn
from storelens.operators.revenue import distinct_lines, enrich_revenue
from storelens.plans.revenue import ENRICHED_LINES_SQL
from storelens.runtime import cut_lineage
from storelens.sources.sinks import ResultTables
from storelens.sources.tables import read_order_lines

RFM_COLUMNS = ["user_id", "Recency", "Frequency", "Monetary"]


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM metrics per customer of the whole line table."""
    return rf.rfm_metrics(enrich_revenue(read_order_lines(spark, tables_dir)))


def snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recency reference time and the number of distinct lines behind it."""
    dated = read_order_lines(spark, tables_dir).filter(
        F.col("user_id").isNotNull() & F.col("order_date").isNotNull()
    )
    return dated.agg(
        (F.max("order_date") + F.expr("INTERVAL 24 HOURS")).alias("snapshot"),
        F.count_distinct("line_id").alias("lines"),
    )


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_rfm(spark, tables_dir)


def recency_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rf.recency_score(customer_rfm(spark, tables_dir)).select("user_id", "Recency", "R_score")


def frequency_monetary_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rf.frequency_monetary_scores(customer_rfm(spark, tables_dir)).select(
        "user_id", "F_score", "M_score"
    )


def scored_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rf.rfm_composite(rf.rfm_scores(customer_rfm(spark, tables_dir)))


def rfm_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_customers(spark, tables_dir).select(
        "user_id", "R_score", "F_score", "M_score", "RFM_Score", "RFM_Sum"
    )


def rfm_segments_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rf.rfm_segments(scored_customers(spark, tables_dir)).select(
        "user_id", "R_score", "F_score", "M_score", "Segment"
    )


def rfm_segments_detailed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rf.rfm_segments(scored_customers(spark, tables_dir), detailed=True).select(
        "user_id", "R_score", "F_score", "M_score", "Segment"
    )


def segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rf.segment_profile(rf.rfm_segments(scored_customers(spark, tables_dir)))


def rfm_log_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rf.rfm_log_features(customer_rfm(spark, tables_dir))


def scaled_features(rfm: DataFrame) -> DataFrame:
    return cut_lineage(cl.standardize_features(rf.rfm_log_features(rfm)))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaled_features(customer_rfm(spark, tables_dir))


def kmeans_elbow(
    spark: SparkSession, tables_dir: str, ks=range(1, 11), n_init: int = 10, seed: int = 42
) -> DataFrame:
    """Within-cluster sum of squares for each k, the input of the elbow chart."""
    feats = standardize_features(spark, tables_dir)
    rows = cl.kmeans_elbow(feats, ks, n_init, seed)
    return spark.createDataFrame(rows, "k int, wcss double")


def assignments(rfm: DataFrame, k: int = 3, n_init: int = 10, seed: int = 42) -> DataFrame:
    return cut_lineage(cl.kmeans_assign(scaled_features(rfm), k, n_init, seed))


def kmeans_assign(
    spark: SparkSession, tables_dir: str, k: int = 3, n_init: int = 10, seed: int = 42
) -> DataFrame:
    return assignments(customer_rfm(spark, tables_dir), k, n_init, seed)


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    rfm = customer_rfm(spark, tables_dir)
    return cl.cluster_profile(rfm, assignments(rfm))


def attach_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_order_lines(spark, tables_dir)
    return cl.attach_clusters(lines, assignments(customer_rfm(spark, tables_dir))).select(
        "line_id", "user_id", "category1", "branch_region", "Cluster_KMeans"
    )


def _cluster_share(spark: SparkSession, tables_dir: str, dimension: str) -> DataFrame:
    lines = distinct_lines(read_order_lines(spark, tables_dir))
    return cl.cluster_share(lines, assignments(customer_rfm(spark, tables_dir)), dimension)


def cluster_region_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cluster_share(spark, tables_dir, "branch_region")


def cluster_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cluster_share(spark, tables_dir, "category1")


def top_regions_per_cluster(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return cl.top_share_per_cluster(cluster_region_share(spark, tables_dir), "branch_region", k)


def top_categories_per_cluster(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return cl.top_share_per_cluster(cluster_category_share(spark, tables_dir), "category1", k)


def segment_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue, active customers and orders per compact RFM segment and month."""
    enriched = enrich_revenue(read_order_lines(spark, tables_dir))
    rfm = rf.rfm_metrics(enriched)
    segments = rf.rfm_segments(rf.rfm_composite(rf.rfm_scores(rfm))).select("user_id", "Segment")
    # Lines are added up within their orders first: fewer rows move to their customer's segment.
    orders = rf.dated_customer_lines(enriched).groupBy(
        "order_id", "user_id", F.trunc("order_date", "month").alias("month")
    ).agg(F.sum("net_revenue").alias("net_revenue"))
    placed = cut_lineage(dealt_join(orders, segments, "user_id", "order_id"))
    keys = ["Segment", "month"]
    # Counted in two steps each: counting both at once would hold every order and customer twice.
    customers = placed.select(*keys, "user_id").distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    revenue = repartition_by_size(placed, "order_id").groupBy(*keys, "order_id").agg(
        F.sum("net_revenue").alias("net_revenue")
    ).groupBy(*keys).agg(F.sum("net_revenue").alias("net_revenue"), F.count(F.lit(1)).alias("orders"))
    return revenue.join(customers, keys).select(*keys, "net_revenue", "active_customers", "orders")


def customer_segmentation_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_init: int = 10, seed: int = 42
) -> DataFrame:
    """Per customer: RFM metrics, scores, compact segment and K-Means cluster (k = 3).

    Writes ``customers``, which is returned, ``segment_profile``, ``elbow`` (the sum of squares
    for 1 to 10 clusters), ``assignments`` and ``cluster_profile``.
    """
    out = ResultTables(spark, "customer-segments", out_dir)
    rfm = customer_rfm(spark, tables_dir)
    features = scaled_features(rfm)
    clusters = out.save("assignments", cl.kmeans_assign(features, 3, n_init, seed))
    segmented = rf.rfm_segments(rf.rfm_composite(rf.rfm_scores(rfm)))
    customers = out.save("customers", segmented.join(clusters, "user_id", "left").select(
        "user_id", "Recency", "Frequency", "Monetary", "R_score", "F_score", "M_score",
        "RFM_Score", "RFM_Sum", "Segment", "Cluster_KMeans",
    ))
    out.save("segment_profile", rf.segment_profile(customers))
    out.save("cluster_profile", cl.cluster_profile(rfm, clusters))
    elbow = cl.kmeans_elbow(features, range(1, 11), n_init, seed)
    out.save("elbow", spark.createDataFrame(elbow, "k int, wcss double"))
    return customers


def segment_migration_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers who moved from one segment to another, or stayed, in every quarter.

    Writes ``segments``, every customer's segment as of the end of each quarter, and ``moves``,
    which is returned.
    """
    out = ResultTables(spark, "segment-migration", out_dir)
    segments = out.save("segments", sn.quarterly_segments(read_order_lines(spark, tables_dir)))
    return out.save("moves", sn.segment_moves(segments))


# The same customer results stated in SQL over the enriched lines.
_RFM_SQL = f"""
with e as ({ENRICHED_LINES_SQL}),
d as (select * from e where user_id is not null and order_date is not null),
s as (select max(order_date) + interval 24 hours as snapshot from d),
m as (
  select user_id, max(order_date) as last_order, count(distinct order_id) as Frequency,
         sum(cast(net_revenue as decimal(38, 8))) as Monetary
  from d group by user_id
)
select user_id,
       cast((epoch_us(s.snapshot) - epoch_us(last_order)) // 86400000000 as bigint) as Recency,
       cast(Frequency as bigint) as Frequency, cast(Monetary as double) as Monetary
from m, s
"""

SNAPSHOT_DATE_SQL = """
select max(order_date) + interval 24 hours as snapshot, count(distinct line_id) as lines
from order_lines where user_id is not null and order_date is not null
"""

RFM_METRICS_SQL = _RFM_SQL

_SCORED_SQL = f"""
with r as ({_RFM_SQL}),
edges as (select quantile_cont(Recency, [0.2, 0.4, 0.6, 0.8]) as e from r),
ranked as (
  select r.*, row_number() over (order by Frequency, user_id) as rf,
         row_number() over (order by Monetary, user_id) as rm, count(*) over () as n
  from r
),
scored as (
  select user_id, Recency, Frequency, Monetary,
         cast(5 - (cast(Recency > e[1] as int) + cast(Recency > e[2] as int)
                   + cast(Recency > e[3] as int) + cast(Recency > e[4] as int)) as int) as R_score,
         cast(case when n = 1 then 1 else greatest(1, (5 * (rf - 1) + n - 2) // (n - 1)) end
              as int) as F_score,
         cast(case when n = 1 then 1 else greatest(1, (5 * (rm - 1) + n - 2) // (n - 1)) end
              as int) as M_score
  from ranked, edges
)
select *, cast(R_score as varchar) || cast(F_score as varchar) || cast(M_score as varchar)
          as RFM_Score,
       cast(R_score + F_score + M_score as int) as RFM_Sum
from scored
"""

RECENCY_SCORE_SQL = f"select user_id, Recency, R_score from ({_SCORED_SQL})"

FREQUENCY_MONETARY_SCORES_SQL = f"select user_id, F_score, M_score from ({_SCORED_SQL})"

RFM_COMPOSITE_SQL = (
    f"select user_id, R_score, F_score, M_score, RFM_Score, RFM_Sum from ({_SCORED_SQL})"
)

_COMPACT_SEGMENT_SQL = """
case when R_score >= 4 and F_score >= 4 then 'Champions'
     when R_score >= 4 and F_score = 3 then 'Loyal & Potential'
     when R_score >= 4 then 'New & Promising'
     when R_score = 3 and F_score >= 3 then 'Loyal & Potential'
     when R_score = 3 then 'Others'
     when F_score >= 3 then 'At Risk'
     else 'Lost' end
"""

_DETAILED_SEGMENT_SQL = """
case when R_score = 5 and F_score = 1 then 'New Customers'
     when R_score >= 4 and F_score >= 4 then 'Champions'
     when R_score = 4 and F_score = 1 then 'Promising'
     when R_score >= 4 then 'Potential'
     when R_score = 3 and F_score >= 4 then 'Loyal'
     when R_score = 3 then 'Need Attention'
     when F_score >= 3 then 'At Risk'
     else 'Hibernating/Lost' end
"""

RFM_SEGMENTS_COMPACT_SQL = f"""
select user_id, R_score, F_score, M_score, {_COMPACT_SEGMENT_SQL} as Segment from ({_SCORED_SQL})
"""

RFM_SEGMENTS_DETAILED_SQL = f"""
select user_id, R_score, F_score, M_score, {_DETAILED_SEGMENT_SQL} as Segment
from ({_SCORED_SQL})
"""

SEGMENT_PROFILE_SQL = f"""
with s as (select *, {_COMPACT_SEGMENT_SQL} as Segment from ({_SCORED_SQL})),
p as (
  select Segment, avg(Recency) as Avg_Recency, avg(Frequency) as Avg_Frequency,
         avg(Monetary) as Avg_Monetary, count(*) as Customer_Count
  from s group by Segment
)
select Segment, cast(row_number() over (order by Customer_Count desc, Segment) as int) as rank,
       Avg_Recency, Avg_Frequency, Avg_Monetary, Customer_Count
from p
"""

RFM_LOG_FEATURES_SQL = f"""
select user_id, cast(Recency as double) as Recency, ln(1 + Frequency) as Frequency_log,
       ln(1 + Monetary) as Monetary_log
from ({_RFM_SQL}) where Monetary > -1
"""

STANDARDIZE_FEATURES_SQL = f"""
with f as ({RFM_LOG_FEATURES_SQL}),
s as (
  select avg(Recency) as mr, stddev_pop(Recency) as sr, avg(Frequency_log) as mf,
         stddev_pop(Frequency_log) as sf, avg(Monetary_log) as mm, stddev_pop(Monetary_log) as sm
  from f
)
select user_id,
       case when sr > 0 then (Recency - mr) / sr else 0.0 end as Recency_z,
       case when sf > 0 then (Frequency_log - mf) / sf else 0.0 end as Frequency_z,
       case when sm > 0 then (Monetary_log - mm) / sm else 0.0 end as Monetary_z
from f, s
"""

SEGMENT_MONTHLY_REVENUE_SQL = f"""
with e as ({ENRICHED_LINES_SQL}),
d as (select * from e where user_id is not null and order_date is not null),
seg as (select user_id, {_COMPACT_SEGMENT_SQL} as Segment from ({_SCORED_SQL}))
select Segment, cast(date_trunc('month', order_date) as date) as month,
       sum(net_revenue) as net_revenue, count(distinct user_id) as active_customers,
       count(distinct order_id) as orders
from d join seg using (user_id) group by all
"""

# Every quarter scores all customers anew from all lines before its end.
SEGMENT_MIGRATION_JOB_SQL = f"""
with d as (select * from order_lines where user_id is not null and order_date is not null),
q as (select cast(unnest(generate_series(date_trunc('quarter', min(order_date)), date_trunc('quarter', max(order_date)),
                                         interval 3 months)) as date) as quarter from d),
m as (select quarter, user_id, max(order_date) as last_order, count(distinct order_id) as Frequency
      from q join d on d.order_date < q.quarter + interval 3 months group by all),
a as (select *, (epoch_us(max(last_order) over (partition by quarter)) + 86400000000 - epoch_us(last_order)) // 86400000000 as Recency,
             row_number() over (partition by quarter order by Frequency, user_id) as rf, count(*) over (partition by quarter) as n
      from m),
e as (select quarter, quantile_cont(Recency, [0.2, 0.4, 0.6, 0.8]) as e from a group by quarter),
s as (select quarter, user_id,
             5 - len(list_filter(e.e, lambda x: x < Recency)) as R_score,
             case when n = 1 then 1 else greatest(1, (5 * (rf - 1) + n - 2) // (n - 1)) end as F_score
      from a join e using (quarter)),
g as (select quarter, user_id, {_COMPACT_SEGMENT_SQL} as Segment from s)
select g.quarter, p.Segment as from_segment, g.Segment as to_segment, count(*) as customers
from g left join g p on p.user_id = g.user_id and p.quarter + interval 3 months = g.quarter
group by all
"""
