"""Revenue queries over the order-line table: enrichment and the reports built on it.

Each query takes a session and the folder holding the tables, and returns an uncollected
DataFrame. The SQL constants state the same results for DuckDB over views named after the
tables; the test suite compares the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import small_table_rank
from storelens.operators import audit, drivers
from storelens.operators import revenue as rv
from storelens.runtime import cut_lineage, new_run_folder
from storelens.sources.sinks import ResultTables, save_table
from storelens.sources.tables import read_order_lines

log = logging.getLogger(__name__)


def enriched_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order lines with gross, net and discount revenue."""
    return rv.enrich_revenue(read_order_lines(spark, tables_dir))


def dedupe_order_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The validated order-line feed with one row per line.

    Writes ``lines`` and ``removed_copies``, the numbers of lines read, kept and removed, which
    are counted while the lines are written.
    """
    out, read = ResultTables(spark, "distinct-lines", out_dir), Observation()
    feed = read_order_lines(spark, tables_dir).observe(read, F.count(F.lit(1)).alias("n"))
    lines = out.save("lines", rv.distinct_lines(feed))
    kept = lines.count()
    removed = read.get["n"] - kept
    log.info("removed %d copies of %d order lines", removed, kept)
    out.save("removed_copies", spark.createDataFrame([(read.get["n"], kept, removed)], "lines_read bigint, lines_kept bigint, copies_removed bigint"))
    return lines


def order_consistency_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders and the rules that their lines break.

    Writes ``findings`` and ``summary``: per rule, the orders checked and those that break it.
    """
    out = ResultTables(spark, "order-audit", out_dir)
    checked = cut_lineage(audit.checked_orders(read_order_lines(spark, tables_dir)))
    for row in out.save("summary", audit.summary(checked)).collect():
        log.info("%s: %d of %d orders", row.rule, row.orders_broken, row.orders_checked)
    return out.save("findings", audit.findings(checked))


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's change of net revenue against a year earlier, by what drove it, per category."""
    return drivers.revenue_change_drivers(enrich_lines(spark, tables_dir))


def enrich_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_lines(spark, tables_dir).select(*rv.ENRICHED_COLUMNS)


def discount_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.discount_by_month(enriched_lines(spark, tables_dir))


def discount_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.discount_by_category(enriched_lines(spark, tables_dir))


def top_discount_categories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return rv.top_discount_categories(enriched_lines(spark, tables_dir), k)


def revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.revenue_by_day(enriched_lines(spark, tables_dir))


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.revenue_by_month(enriched_lines(spark, tables_dir))


def revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.revenue_by_year(enriched_lines(spark, tables_dir))


def revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.revenue_by_region(enriched_lines(spark, tables_dir))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.revenue_by_category(enriched_lines(spark, tables_dir))


def top_revenue_categories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return rv.top_revenue_categories(enriched_lines(spark, tables_dir), k)


def revenue_report_suite(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All revenue and discount reports from one pass over the enriched lines.

    Writes ``all_reports``, which is returned, and one table per report (``report_day`` and so on).
    """
    out = ResultTables(spark, "revenue-reports", out_dir)
    suite = out.save("all_reports", rv.revenue_report_suite(enriched_lines(spark, tables_dir)))
    for report in rv.SUITE_REPORTS:
        out.save(f"report_{report}", suite.filter(F.col("report") == report))
    return suite


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n enriched lines by order date (nulls last), then line id."""
    top = (
        enriched_lines(spark, tables_dir)
        .orderBy(F.col("order_date").asc_nulls_last(), F.col("line_id").asc())
        .limit(n)
    )
    # At most n rows remain after the limit, so the rank window is tiny.
    order = [F.col("order_date").asc_nulls_last(), F.col("line_id").asc()]
    return top.select(
        small_table_rank(order).cast("int").alias("rank"),
        "line_id", "order_id", "user_id", "order_date", "category4",
        "amount", "unit_price", "total_basket", "net_revenue",
    )


# Distinct lines with the three revenue columns, in SQL.
ENRICHED_LINES_SQL = """
with lines as (
  select distinct on (line_id) * from order_lines order by line_id
), g as (
  select *, amount * unit_price as gross_revenue,
         sum(amount * unit_price) over (partition by order_id) as order_gross
  from lines
), n as (
  select *, case when order_gross > 0 then gross_revenue / order_gross * total_basket
                 else 0.0 end as net_revenue
  from g
)
select line_id, order_id, user_id, order_date, order_year, order_month, amount, unit_price,
       total_basket, category1, category4, branch_region, gross_revenue, net_revenue,
       gross_revenue - net_revenue as discount_amount
from n
"""

DISTINCT_LINES_SQL = "select distinct on (line_id) * from order_lines order by line_id"

DISCOUNT_BY_MONTH_SQL = f"""
with e as ({ENRICHED_LINES_SQL}),
a as (
  select order_year, order_month, sum(gross_revenue) as g, sum(net_revenue) as n,
         sum(discount_amount) as d
  from e group by all
)
select order_year, order_month,
       cast(row_number() over (order by order_year, order_month) as int) as rank,
       g as total_gross_revenue, n as total_net_revenue, d as total_discount,
       case when g > 0 then 100.0 * d / g else 0.0 end as overall_discount_rate
from a
"""

DISCOUNT_BY_CATEGORY_SQL = f"""
with e as ({ENRICHED_LINES_SQL}),
a as (
  select category1, sum(gross_revenue) as g, sum(net_revenue) as n, sum(discount_amount) as d
  from e group by all
)
select category1, cast(row_number() over (order by d desc, category1) as int) as rank,
       g as total_gross_revenue, n as total_net_revenue, d as total_discount,
       case when g > 0 then 100.0 * d / g else 0.0 end as overall_discount_rate
from a
"""

TOP_DISCOUNT_CATEGORIES_SQL = f"select * from ({DISCOUNT_BY_CATEGORY_SQL}) where rank <= 10"

REVENUE_BY_DAY_SQL = f"""
with e as ({ENRICHED_LINES_SQL})
select cast(order_date as date) as order_day, sum(net_revenue) as daily_revenue
from e where order_date is not null group by 1
"""

REVENUE_BY_MONTH_SQL = f"""
with e as ({ENRICHED_LINES_SQL})
select order_year, order_month, sum(net_revenue) as monthly_revenue from e group by all
"""

REVENUE_BY_YEAR_SQL = f"""
with e as ({ENRICHED_LINES_SQL})
select order_year, sum(net_revenue) as yearly_revenue from e group by all
"""

REVENUE_BY_REGION_SQL = f"""
with e as ({ENRICHED_LINES_SQL}),
a as (select branch_region, sum(net_revenue) as r from e group by all)
select branch_region,
       cast(row_number() over (order by r desc, branch_region asc nulls last) as int) as rank,
       r as region_revenue
from a
"""

REVENUE_BY_CATEGORY_SQL = f"""
with e as ({ENRICHED_LINES_SQL}),
a as (select category1, sum(net_revenue) as r from e group by all)
select category1, cast(row_number() over (order by r desc, category1) as int) as rank,
       r as category_revenue
from a
"""

TOP_REVENUE_CATEGORIES_SQL = f"select * from ({REVENUE_BY_CATEGORY_SQL}) where rank <= 10"

REVENUE_REPORT_SUITE_SQL = f"""
with e as ({ENRICHED_LINES_SQL}),
parts as (
  select 'day' as report, strftime(cast(order_date as date), '%Y-%m-%d') as group_key,
         gross_revenue, net_revenue, discount_amount from e where order_date is not null
  union all
  select 'month', lpad(cast(order_year as varchar), 4, '0') || '-' ||
         lpad(cast(order_month as varchar), 2, '0'), gross_revenue, net_revenue, discount_amount
  from e
  union all
  select 'year', lpad(cast(order_year as varchar), 4, '0'), gross_revenue, net_revenue,
         discount_amount from e
  union all
  select 'region', branch_region, gross_revenue, net_revenue, discount_amount from e
  union all
  select 'category', category1, gross_revenue, net_revenue, discount_amount from e
)
select report, group_key, sum(gross_revenue) as gross_revenue, sum(net_revenue) as net_revenue,
       sum(discount_amount) as discount_amount,
       case when sum(gross_revenue) > 0 then 100.0 * sum(discount_amount) / sum(gross_revenue)
            else 0.0 end as discount_rate
from parts group by all
"""

PREVIEW_ROWS_SQL = f"""
with e as ({ENRICHED_LINES_SQL})
select cast(row_number() over (order by order_date asc nulls last, line_id) as int) as rank,
       line_id, order_id, user_id, order_date, category4, amount, unit_price, total_basket,
       net_revenue
from e qualify rank <= 5
"""


def enrich_and_save_revenue(
    spark: SparkSession, tables_dir: str, target: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Enrich the distinct lines and save them once; returns the saved table.

    Without a target, the table goes to a fresh folder under the checkpoint root.
    """
    path = target or new_run_folder(spark, "enriched")
    saved, _ = save_table(enrich_lines(spark, tables_dir), path, overwrite=overwrite)
    return saved

# Every rule stated on its own over the lines of each order.
ORDER_CONSISTENCY_AUDIT_SQL = """
with lines as (select distinct on (line_id) * from order_lines order by line_id),
n as (select order_id, count(*) as n_lines from lines group by order_id),
values_of as (
  select distinct order_id, 'mixed_customer' as rule, cast(user_id as varchar) as v from lines
  union all select distinct order_id, 'mixed_date', cast(order_date as varchar) from lines
  union all select distinct order_id, 'mixed_region', branch_region from lines
  union all select distinct order_id, 'mixed_total', cast(total_basket as varchar) from lines
),
broken as (
  select order_id, rule from values_of group by order_id, rule having count(*) > 1
  union all
  select distinct order_id, 'wrong_month' from lines
  where year(order_date) <> order_year or month(order_date) <> order_month
  union all
  select order_id, 'paid_without_gross' from lines group by order_id
  having not sum(amount * unit_price) > 0 and max(total_basket) > 0
)
select order_id, rule, n_lines from broken join n using (order_id)
"""

# Both months are joined item by item.
REVENUE_CHANGE_DRIVERS_SQL = f"""
with i as (
  select order_year as y, order_month as m, category1, category4 as item, sum(amount) as q, sum(gross_revenue) as g, sum(net_revenue) as n
  from ({ENRICHED_LINES_SQL}) group by all
), months as (select distinct y, m from i),
compared as (select a.y, a.m from months a join months b on b.y = a.y - 1 and b.m = a.m),
p as (
  select coalesce(a.y, b.y + 1) as y, coalesce(a.m, b.m) as m, coalesce(a.category1, b.category1) as category1,
         coalesce(b.n, 0) as n0, coalesce(a.n, 0) as n1, b.q as q0, a.q as q1, b.g / b.q as p0, a.g / a.q as p1, b.n / b.g as d0, a.n / a.g as d1,
         coalesce(b.q > 0 and a.q > 0 and b.g > 0 and a.g > 0, false) as comparable
  from i a full join i b on b.y = a.y - 1 and b.m = a.m and b.category1 = a.category1 and b.item is not distinct from a.item
)
select y as order_year, m as order_month, category1, sum(n0) as revenue_before, sum(n1) as revenue_after,
       coalesce(sum((q1 - q0) * p0 * d0) filter (where comparable), 0) as quantity_effect,
       coalesce(sum(q1 * (p1 - p0) * d0) filter (where comparable), 0) as price_effect,
       coalesce(sum(q1 * p1 * (d1 - d0)) filter (where comparable), 0) as discount_effect,
       coalesce(sum(n1 - n0) filter (where not comparable), 0) as range_effect
from p join compared using (y, m) group by all
"""
