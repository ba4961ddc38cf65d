"""Jobs that prepare campaigns: who may stop buying, what to offer whom, and when."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import churn as ch
from storelens.operators import offers as of
from storelens.operators import similarity as sm
from storelens.operators.revenue import distinct_lines
from storelens.operators.rfm import snapshot_time
from storelens.operators.sequences import next_purchase_rules
from storelens.plans.customers import RFM_SEGMENTS_COMPACT_SQL, rfm_segments_compact
from storelens.plans.recommend import ITEM_SIMILARITY_SQL
from storelens.runtime import cut_lineage
from storelens.sources.sinks import ResultTables
from storelens.sources.tables import read_order_lines


def next_purchase_rules_job(
    spark: SparkSession, tables_dir: str, min_support: float = 0.02, out_dir: str | None = None
) -> DataFrame:
    """Items that customers buy some time after a first one, and how many days later.

    Writes ``rules``, which is returned.
    """
    out = ResultTables(spark, "next-purchases", out_dir)
    return out.save("rules", next_purchase_rules(read_order_lines(spark, tables_dir), min_support))


def customer_offers_job(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The campaign list: each customer's segment, home region, favourite category and offers.

    Writes ``similarity``, of all items, and ``offers``, which is returned.
    """
    out, lines = ResultTables(spark, "customer-offers", out_dir), read_order_lines(spark, tables_dir)
    bought = sm.user_item_interactions(lines)
    similarity = out.save("similarity", sm.item_similarity(bought))
    usual = of.usual_values(distinct_lines(lines), {"home_region": "branch_region", "favourite_category": "category1"})
    listed = rfm_segments_compact(spark, tables_dir).select("user_id", "Segment").join(usual, "user_id", "left")
    listed = listed.join(of.items_to_offer(bought, similarity, k), "user_id", "left")
    none = F.array().cast("array<string>")
    return out.save("offers", listed.withColumn("offers", F.coalesce("offers", none)))


def churn_risk_job(spark: SparkSession, tables_dir: str, horizon_days: int = 90, out_dir: str | None = None) -> DataFrame:
    """The chance that each customer buys nothing within the horizon: as of now, and as of one horizon
    ago, which shows how good such scores are.

    The latter come from a model that knows nothing later. Writes ``model``, which scores the current
    customers, ``quality`` and ``scores``, which are returned.
    """
    out, lines = ResultTables(spark, "churn-risk", out_dir), read_order_lines(spark, tables_dir)
    now, horizon = snapshot_time(lines), timedelta(days=horizon_days)
    if now is None:
        return out.save("scores", spark.createDataFrame([], "kind string, user_id bigint, churn_probability double, churned boolean"))
    moments = [now - i * horizon for i in range(ch.LESSONS + 2)]
    customers = cut_lineage(ch.customers_at(lines, moments, horizon))

    def at(*chosen):
        return customers.filter(F.col("moment").isin([F.lit(m.isoformat(sep=" ")).cast("timestamp_ntz") for m in chosen]))

    fields = "feature string, weight double"
    model = out.save("model", spark.createDataFrame(ch.fit_churn(at(*moments[1:-1])), fields)).collect()
    test = at(moments[1]).withColumn("churn_probability", ch.churn_probability(ch.fit_churn(at(*moments[2:]))))
    out.save("quality", ch.churn_quality(test))
    current = at(now).withColumn("churn_probability", ch.churn_probability(model)).withColumn("churned", F.lit(None).cast("boolean"))
    columns = ["user_id", "churn_probability", "churned"]
    return out.save("scores", test.select(F.lit("test").alias("kind"), *columns).union(current.select(F.lit("current"), *columns)))


# Each pair of purchases is compared by itself.
NEXT_PURCHASE_RULES_JOB_SQL = """
with d as (select distinct user_id, category4 as item, order_date from order_lines
           where user_id is not null and order_date is not null and category4 is not null),
f as (select user_id, item, min(order_date) as began from d group by all),
n as (select count(distinct user_id) as n from d),
b as (select item, count(*) as buyers from f group by item),
p as (select f.item as first_item, d.item as next_item, f.user_id, f.began, min(d.order_date) as later
      from f join d on d.user_id = f.user_id and d.item <> f.item and d.order_date > f.began group by all),
r as (select first_item, next_item, count(*) as followers, avg((epoch_us(later) - epoch_us(began)) / 86400000000) as mean_days
      from p group by all)
select first_item, next_item, b.buyers, followers, followers / n as support, followers / b.buyers as confidence,
       followers / b.buyers / (c.buyers / n) as lift, mean_days
from r join b on b.item = first_item join b c on c.item = next_item, n
where followers / n >= 0.02
"""

# Every item that a customer lacks is scored against every item that they bought. Ties are taken at
# nine decimals, below which two computations may round apart.
CUSTOMER_OFFERS_JOB_SQL = f"""
with lines as (select distinct on (line_id) * from order_lines order by line_id),
s as (select user_id, Segment from ({RFM_SEGMENTS_COMPACT_SQL})),
r as (select user_id, branch_region as home_region from lines where branch_region is not null group by user_id, branch_region
      qualify row_number() over (partition by user_id order by count(*) desc, branch_region) = 1),
c as (select user_id, category1 as favourite_category from lines group by user_id, category1
      qualify row_number() over (partition by user_id order by count(*) desc, category1) = 1),
b as (select distinct user_id, category4 as item from lines where user_id is not null and category4 is not null),
sim as materialized ({ITEM_SIMILARITY_SQL}),
o as (select user_id, other_item as item, round(max(similarity), 9) as score from b join sim using (item) group by all),
k as (select * from o anti join b using (user_id, item)
      qualify row_number() over (partition by user_id order by score desc, item) <= 10),
l as (select user_id, list(item order by score desc, item) as offers from k group by user_id)
select user_id, Segment, home_region, favourite_category, coalesce(offers, []) as offers
from s left join r using (user_id) left join c using (user_id) left join l using (user_id)
"""
