"""Streaming queries: each drains the table through its streaming job into a fresh folder
under the checkpoint root and returns the current result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.plans.exports import CHECKED_EXPORTS_SQL
from storelens.plans.revenue import ENRICHED_LINES_SQL, REVENUE_BY_DAY_SQL
from storelens.runtime import new_run_folder
from storelens.streaming import upkeep
from storelens.streaming.sources import stream_line_exports, stream_order_lines


def stream_daily_revenue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_folder(spark, "daily-revenue")
    upkeep.run_daily_revenue(stream_order_lines(spark, tables_dir), out)
    return upkeep.daily_revenue(spark, out)


def stream_customer_activity(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_folder(spark, "customer-activity")
    upkeep.run_customer_activity(stream_order_lines(spark, tables_dir), out)
    return upkeep.customer_activity(spark, out)


def stream_export_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_folder(spark, "export-validation")
    upkeep.run_export_validation(stream_line_exports(spark, tables_dir), out)
    return upkeep.export_validation_counts(spark, out)


# What each stream holds once the whole table has been read, stated in SQL.
STREAM_DAILY_REVENUE_SQL = REVENUE_BY_DAY_SQL

STREAM_CUSTOMER_ACTIVITY_SQL = f"""
with e as ({ENRICHED_LINES_SQL})
select user_id, max(order_date) as last_order_date, count(distinct order_id) as orders,
       sum(net_revenue) as net_spend
from e where user_id is not null and order_date is not null group by user_id
"""

STREAM_EXPORT_VALIDATION_SQL = CHECKED_EXPORTS_SQL + """
select batch_no, count(*) as records, count(*) filter (where reason is null) as valid,
       count(*) filter (where reason is not null) as quarantined,
       count(distinct case when reason is null then cast(t_line_ref as bigint) end)
         as distinct_lines
from r group by batch_no
"""
