"""Export ingestion queries: validation into typed lines, the quarantine of failing
records, date normalisation, and the merge of the latest exports into the line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import restate
from storelens.operators.history import line_versions
from storelens.operators.ranking import global_rank
from storelens.operators.revenue import distinct_lines, enrich_revenue
from storelens.operators.upsert import upsert_lines
from storelens.plans.revenue import ENRICHED_LINES_SQL
from storelens.runtime import cut_lineage
from storelens.sources import exports as ex
from storelens.sources.sinks import ResultTables
from storelens.sources.tables import read_line_exports, read_order_lines


def checked_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.with_checks(read_line_exports(spark, tables_dir))


def ingest_line_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed order lines from the valid export records.

    Writes ``valid_lines``, which is returned, and the failing records as ``quarantine``.
    """
    out, checked = ResultTables(spark, "line-exports", out_dir), checked_exports(spark, tables_dir)
    out.save("quarantine", ex.quarantined(checked))
    return out.save("valid_lines", ex.valid_lines(checked))


def quarantine_line_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.quarantined(checked_exports(spark, tables_dir))


def normalize_export_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records with a parseable order time, ranked chronologically."""
    exports = read_line_exports(spark, tables_dir)
    column = ex.date_column(exports)
    parsed = exports.select(
        "export_row", ex.parse_iso_time(ex.trim_text(F.col(f"`{column}`"))).alias("order_date")
    ).filter(F.col("order_date").isNotNull())
    return global_rank(parsed, ["order_date", "export_row"]).select("rank", "export_row", "order_date")


def upsert_export_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The order lines with the latest valid export of each line merged in.

    Writes the merged ``lines``, the failing records as ``quarantine`` and, when both are
    complete, ``applied_batches``. A run whose batches are all applied already returns the
    merged lines as they are; otherwise the merge starts from the raw lines, so the result
    depends on the exports alone and not on the runs that brought them in.
    """
    out, checked = ResultTables(spark, "merged-lines", out_dir), checked_exports(spark, tables_dir)
    batches = checked.select("batch_no").distinct()
    merged, applied = out.read("lines"), out.read("applied_batches")
    if merged is not None and applied is not None and batches.join(applied, "batch_no", "left_anti").isEmpty():
        return merged
    out.save("quarantine", ex.quarantined(checked))
    lines = distinct_lines(read_order_lines(spark, tables_dir))
    merged = out.save("lines", upsert_lines(lines, ex.valid_lines(checked)))
    out.save("applied_batches", batches)
    return merged


def restate_revenue_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How the exports change net revenue per month and category.

    Writes the restated ``enriched`` lines and the ``comparison``, which is returned.
    """
    out = ResultTables(spark, "restated-revenue", out_dir)
    before = cut_lineage(enrich_revenue(read_order_lines(spark, tables_dir)))
    valid = cut_lineage(ex.valid_lines(checked_exports(spark, tables_dir)))
    touched = cut_lineage(restate.touched_orders(before, valid))
    after = out.save("enriched", restate.restate_revenue(before, valid, touched))
    return out.save("comparison", restate.revenue_changes(before, after))


def line_history_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each order line, as the exports corrected it. Writes ``history``, which is
    returned; :func:`storelens.operators.history.lines_as_of` looks lines up in it as of any time."""
    out = ResultTables(spark, "line-history", out_dir)
    lines = distinct_lines(read_order_lines(spark, tables_dir))
    return out.save("history", line_versions(lines, ex.valid_lines(checked_exports(spark, tables_dir))))


# Validation rules in SQL (DuckDB regular expressions), shared by the statements below.
CHECKED_EXPORTS_SQL = r"""
with t as (
  select *,
    regexp_replace(line_ref, '^\s+|\s+$', '', 'g') as t_line_ref,
    regexp_replace(order_ref, '^\s+|\s+$', '', 'g') as t_order_ref,
    regexp_replace(customer_ref, '^\s+|\s+$', '', 'g') as t_customer_ref,
    regexp_replace(Order_Date, '^\s+|\s+$', '', 'g') as t_date,
    regexp_replace(qty, '^\s+|\s+$', '', 'g') as t_qty,
    regexp_replace(unit_price, '^\s+|\s+$', '', 'g') as t_price,
    regexp_replace(basket_total, '^\s+|\s+$', '', 'g') as t_total,
    regexp_replace(item, '^\s+|\s+$', '', 'g') as t_item,
    regexp_replace(category_path, '^\s+|\s+$', '', 'g') as t_path,
    regexp_replace(branch, '^\s+|\s+$', '', 'g') as t_branch
  from line_exports
), p as (
  select *,
    case when regexp_full_match(t_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
         then try_strptime(replace(t_date, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) end as d,
    case when regexp_full_match(t_qty, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then cast(t_qty as double) end as q,
    case when regexp_full_match(t_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then cast(t_price as double) end as pr,
    case when regexp_full_match(t_total, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then cast(t_total as double) end as tt
  from t
), r as (
  select *,
    case
      when not coalesce(regexp_full_match(t_line_ref, '[0-9]{1,18}'), false) then 'bad_line_ref'
      when not coalesce(regexp_full_match(t_order_ref, '[0-9]{1,18}'), false) then 'bad_order_ref'
      when t_customer_ref is not null and not regexp_full_match(t_customer_ref, '[0-9]{1,18}') then 'bad_customer_ref'
      when d is null then 'bad_order_date'
      when not coalesce(q > 0, false) then 'bad_qty'
      when not coalesce(pr >= 0, false) then 'bad_unit_price'
      when not coalesce(tt >= 0, false) then 'bad_basket_total'
      when not coalesce(length(t_item) > 0, false) then 'missing_item'
    end as reason
  from p
)
"""

QUARANTINE_LINE_EXPORTS_SQL = CHECKED_EXPORTS_SQL + """
select export_row, batch_no, reason, line_ref, order_ref, customer_ref, Order_Date, qty,
       unit_price, basket_total, item
from r where reason is not null
"""

INGEST_LINE_EXPORTS_SQL = CHECKED_EXPORTS_SQL + r"""
, s as (select *, list_transform(string_split(t_path, '>'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) as parts from r where reason is null)
select export_row, batch_no, exported_at, cast(t_line_ref as bigint) as line_id,
       cast(t_order_ref as bigint) as order_id, cast(t_customer_ref as bigint) as user_id,
       cast(d as timestamp) as order_date, cast(year(d) as int) as order_year,
       cast(month(d) as int) as order_month, q as amount, pr as unit_price, tt as total_basket,
       case when len(parts) = 3 and list_bool_and(list_transform(parts, lambda x: length(x) > 0)) then parts[1] end as category1,
       case when len(parts) = 3 and list_bool_and(list_transform(parts, lambda x: length(x) > 0)) then parts[2] end as category2,
       case when len(parts) = 3 and list_bool_and(list_transform(parts, lambda x: length(x) > 0)) then parts[3] end as category3,
       lower(t_item) as category4,
       case when length(t_branch) > 0 then nfc_normalize(t_branch) end as branch_region
from s
"""

NORMALIZE_EXPORT_DATES_SQL = CHECKED_EXPORTS_SQL + """
select row_number() over (order by d, export_row) as rank, export_row, cast(d as timestamp) as order_date
from r where d is not null
"""

# Columns an export replaces, and the categories it replaces only when it has them.
_TAKEN_COLUMNS = [
    "order_id", "user_id", "order_date", "order_year", "order_month", "amount", "unit_price",
    "total_basket", "category4", "branch_region",
]
_MERGED_COLUMNS = [
    "order_id", "user_id", "order_date", "order_year", "order_month", "amount", "unit_price",
    "total_basket", "category1", "category2", "category3", "category4", "branch_region",
]
_MERGED_SQL = ",\n       ".join(
    f"case when w.line_id is not null then w.{c} else l.{c} end as {c}" if c in _TAKEN_COLUMNS
    else f"case when w.line_id is not null then coalesce(w.{c}, l.{c}) else l.{c} end as {c}"
    for c in _MERGED_COLUMNS
)

UPSERT_EXPORT_LINES_SQL = f"""
with lines as (select distinct on (line_id) * from order_lines order by line_id),
v as ({INGEST_LINE_EXPORTS_SQL}),
w as (
  select * from v
  qualify row_number() over (partition by line_id order by exported_at desc, export_row desc) = 1
)
select coalesce(w.line_id, l.line_id) as line_id,
       {_MERGED_SQL},
       case when w.line_id is not null then w.exported_at else l.ingested_at end as ingested_at,
       case when w.line_id is not null then 'export' else 'lines' end as source
from lines l full outer join w on w.line_id = l.line_id
"""

# A full recomputation: the merged table is enriched from scratch.
RESTATE_REVENUE_JOB_SQL = f"""
with b as (select order_year, order_month, l.category1, net_revenue
           from ({ENRICHED_LINES_SQL}) e join (select distinct on (line_id) line_id, category1 from order_lines order by line_id) l using (line_id)),
u as (select *, amount * unit_price as gross, sum(amount * unit_price) over (partition by order_id) as order_gross
      from ({UPSERT_EXPORT_LINES_SQL})),
a as (select *, case when order_gross > 0 then gross / order_gross * total_basket else 0.0 end as net_revenue from u)
select order_year, order_month, category1, sum(b) as revenue_before, sum(a) as revenue_after, cast(sum(x) as bigint) as export_lines
from (select order_year, order_month, category1, net_revenue as b, 0.0 as a, 0 as x from b
      union all
      select order_year, order_month, category1, 0.0, net_revenue, cast(source = 'export' as int) from a)
group by all
"""

# Versions are numbered after repeats of the values before them are dropped.
LINE_HISTORY_JOB_SQL = f"""
with v as (
  select line_id, cast(null as timestamp) as valid_from, order_id, user_id, order_date, amount, unit_price, total_basket, category4, branch_region
  from (select distinct on (line_id) * from order_lines order by line_id)
  union all
  select line_id, exported_at, order_id, user_id, order_date, amount, unit_price, total_basket, category4, branch_region
  from ({INGEST_LINE_EXPORTS_SQL})
  qualify row_number() over (partition by line_id, exported_at order by export_row desc) = 1
), b as (
  select *, row(order_id, user_id, order_date, amount, unit_price, total_basket, category4, branch_region) as now,
         lag(now) over (partition by line_id order by valid_from nulls first) as before
  from v
), c as (select * from b where before is null or now is distinct from before)
select line_id, cast(row_number() over w as int) as version, valid_from, lead(valid_from) over w as valid_to,
       order_id, user_id, order_date, amount, unit_price, total_basket, category4, branch_region
from c window w as (partition by line_id order by valid_from nulls first)
"""
