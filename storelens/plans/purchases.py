"""Queries on what customers bought when: lines of chosen customers, reminders, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import purchases as pc
from storelens.sources.tables import read_carts, read_order_lines


def filter_to_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line of the customers who have an open cart."""
    return pc.lines_of_users(read_order_lines(spark, tables_dir), read_carts(spark, tables_dir))


def customer_item_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since each customer last bought each item."""
    return pc.item_recency(read_order_lines(spark, tables_dir)).select("user_id", "item", "last_order_date", "days_since")


def repeat_purchase_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that customers buy repeatedly and are due to buy again."""
    return pc.due_items(pc.item_recency(read_order_lines(spark, tables_dir)))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again in each later month."""
    return pc.cohort_retention(read_order_lines(spark, tables_dir))


FILTER_TO_USERS_SQL = """
select distinct on (line_id) * from order_lines where user_id in (select user_id from carts) order by line_id
"""

CUSTOMER_ITEM_RECENCY_SQL = """
with d as (select * from order_lines where user_id is not null and order_date is not null),
s as (select max(order_date) as latest from d)
select user_id, category4 as item, max(order_date) as last_order_date,
       (epoch_us(any_value(latest)) + 86400000000 - epoch_us(max(order_date))) // 86400000000 as days_since
from d, s where category4 is not null group by user_id, category4
"""

REPEAT_PURCHASE_REMINDERS_SQL = f"""
with p as (
  select user_id, category4 as item, count(distinct cast(order_date as date)) as purchase_days,
         date_diff('day', min(cast(order_date as date)), max(cast(order_date as date))) as span
  from order_lines where order_date is not null group by all
)
select user_id, item, purchase_days, span / (purchase_days - 1) as mean_gap_days, last_order_date, days_since
from ({CUSTOMER_ITEM_RECENCY_SQL}) join p using (user_id, item)
where purchase_days > 1 and days_since * (purchase_days - 1) >= span
"""

CUSTOMER_COHORT_RETENTION_SQL = """
with d as (select user_id, cast(date_trunc('month', order_date) as date) as month
           from order_lines where user_id is not null and order_date is not null),
c as (select user_id, min(month) as cohort_month from d group by user_id),
n as (select cohort_month, count(*) as customers from c group by cohort_month)
select cohort_month, cast(date_diff('month', cohort_month, month) as int) as months_since,
       any_value(customers) as customers, count(distinct user_id) as active, count(distinct user_id) / any_value(customers) as retention
from d join c using (user_id) join n using (cohort_month) group by all
"""
