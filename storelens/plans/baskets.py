"""Basket queries: baskets per order, item counts, frequent item sets, rules and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import baskets as bk
from storelens.operators import mining as mn
from storelens.operators.sampling import sample_exact
from storelens.runtime import cut_lineage
from storelens.sources.sinks import ResultTables
from storelens.sources.tables import read_order_lines


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.build_baskets(read_order_lines(spark, tables_dir))


def multi_line_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.multi_item_baskets(baskets(spark, tables_dir))


def build_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets(spark, tables_dir).select("order_id", "items", F.col("n_lines").cast("int"))


def multi_item_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.multi_item_baskets(build_baskets(spark, tables_dir))


def item_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.item_frequencies(multi_line_baskets(spark, tables_dir))


def top_items(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    return bk.top_items(item_frequencies(spark, tables_dir), n)


def sample_baskets(
    spark: SparkSession, tables_dir: str, n: int = 500_000, seed: int = 42
) -> DataFrame:
    """Exactly min(n, baskets) multi-line baskets, uniformly at random for the seed."""
    return sample_exact(multi_item_baskets(spark, tables_dir), "order_id", n, seed)


def pruned_baskets(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    multi = multi_line_baskets(spark, tables_dir)
    return bk.prune_baskets(multi, bk.top_items(bk.item_frequencies(multi), n))


def prune_baskets(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    return pruned_baskets(spark, tables_dir, n).select(
        "order_id", "items", F.col("n_lines").cast("int")
    )


def encode_baskets_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.encode_baskets_wide(multi_line_baskets(spark, tables_dir))


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.02) -> DataFrame:
    return mn.frequent_itemsets(multi_line_baskets(spark, tables_dir), min_support)


def association_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.02, min_lift: float = 1.0
) -> DataFrame:
    return mn.association_rules(frequent_itemsets(spark, tables_dir, min_support), min_lift)


def top_itemsets(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return mn.top_itemsets(frequent_itemsets(spark, tables_dir), k)


def top_rules_by_lift(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return mn.top_rules(association_rules(spark, tables_dir), k)


def top_rules_by_confidence(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return mn.top_rules(association_rules(spark, tables_dir), k, by_confidence=True)


def item_popularity(spark: SparkSession, tables_dir: str, min_support: float = 0.02) -> DataFrame:
    return mn.item_popularity(frequent_itemsets(spark, tables_dir, min_support))


RULE_COLUMNS = [
    "antecedents", "consequents", "antecedent_support", "consequent_support", "support",
    "confidence", "lift",
]


def mine_pruned(
    spark: SparkSession, tables_dir: str, top_n: int = 500, min_support: float = 0.02,
    min_lift: float = 1.0,
) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Item sets and rules over the baskets pruned to the ``top_n`` items, plus the
    intermediate tables of each preparation step."""
    all_baskets = cut_lineage(baskets(spark, tables_dir))
    multi = bk.multi_item_baskets(all_baskets)
    keep = bk.top_items(bk.item_frequencies(multi), top_n)
    pruned = bk.prune_baskets(multi, keep)
    itemsets = mn.frequent_itemsets(pruned, min_support)
    rules = mn.association_rules(itemsets, min_lift)
    steps = {
        "baskets": all_baskets, "multi_line_baskets": multi, "top_items": keep,
        "pruned_baskets": pruned, "itemsets": itemsets, "rules": rules,
    }
    return itemsets, rules, steps


def basket_rules_job(
    spark: SparkSession, tables_dir: str, min_support: float = 0.02, min_lift: float = 1.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Rules over baskets restricted to the 500 most frequent items.

    Writes ``itemsets`` with their counts, ``rules``, which are returned, and ``steps``, the
    number of rows after each step.
    """
    out = ResultTables(spark, "basket-rules", out_dir)
    itemsets, rules, steps = mine_pruned(spark, tables_dir, 500, min_support, min_lift)
    out.save("itemsets", itemsets)
    rules = out.save("rules", rules.select(*RULE_COLUMNS))
    out.save("steps", step_counts(steps | {"rules": rules}))
    return rules


def basket_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts after each preparation and mining step, as one small table."""
    return step_counts(mine_pruned(spark, tables_dir)[2])


def step_counts(steps: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(i + 1).cast("int").alias("step_no"), F.lit(name).alias("step"), "count"
        )
        for i, (name, df) in enumerate(steps.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rules_by_region(
    spark: SparkSession, tables_dir: str, min_support: float = 0.02, min_lift: float = 1.0
) -> DataFrame:
    """Rules mined separately within each store region's multi-line baskets.

    One FP-Growth fit per region; the region list is a small dimension. An order whose
    lines name different regions belongs to the region of its lowest line id.
    """
    lines = read_order_lines(spark, tables_dir)
    region_of = (
        bk.lines_by_order(lines).groupBy("order_id")
        .agg(F.min(F.struct("line_id", "branch_region")).alias("_r"))
        .select("order_id", F.col("_r.branch_region").alias("branch_region"))
    )
    regional = bk.multi_item_baskets(bk.build_baskets(lines)).join(region_of, "order_id")
    regional = regional.persist()
    regions = [r.branch_region for r in regional.select("branch_region").distinct().collect()]
    parts = []
    for region in regions:
        cond = F.col("branch_region").isNull() if region is None else F.col("branch_region") == region
        itemsets = mn.frequent_itemsets(regional.filter(cond).select("order_id", "items"), min_support)
        rules = mn.association_rules(itemsets, min_lift)
        n_baskets = itemsets.select(F.max("n_baskets")).first()[0]
        parts.append(
            rules.select(
                F.lit(region).cast("string").alias("branch_region"), "antecedents", "consequents",
                F.lit(n_baskets).cast("long").alias("n_baskets"), "support", "confidence", "lift",
            )
        )
    schema = (
        "branch_region string, antecedents array<string>, consequents array<string>, "
        "n_baskets bigint, support double, confidence double, lift double"
    )
    out = spark.createDataFrame([], schema)
    for p in parts:
        out = out.unionByName(p)
    return out


# The basket preparation steps stated in SQL.
BUILD_BASKETS_SQL = """
with lines as (select distinct on (line_id) * from order_lines order by line_id)
select order_id, list(category4 order by category4) as items, cast(count(*) as int) as n_lines
from lines where category4 is not null group by order_id
"""

MULTI_ITEM_BASKETS_SQL = f"select * from ({BUILD_BASKETS_SQL}) where n_lines > 1"

ITEM_FREQUENCIES_SQL = f"""
select item, count(*) as occurrences, count(distinct order_id) as n_baskets
from (select order_id, unnest(items) as item from ({MULTI_ITEM_BASKETS_SQL}))
group by item
"""

TOP_ITEMS_SQL = f"""
select item, cast(rank as int) as rank, occurrences from (
  select *, row_number() over (order by occurrences desc, item) as rank
  from ({ITEM_FREQUENCIES_SQL})
) where rank <= 500
"""

PRUNE_BASKETS_SQL = f"""
with entries as (select order_id, unnest(items) as item from ({MULTI_ITEM_BASKETS_SQL}))
select order_id, list(item order by item) as items, cast(count(*) as int) as n_lines
from entries where item in (select item from ({TOP_ITEMS_SQL}))
group by order_id having count(*) > 1
"""


def _itemsets_sql(baskets_sql: str, min_support: float = 0.02) -> str:
    """Frequent item sets of the baskets of ``baskets_sql`` (order_id, items), level by
    level: a set of size k+1 extends a frequent set of size k by a larger item, and each
    level carries the baskets holding the set, so counts need no subset enumeration."""
    return f"""
with recursive
b as (select distinct order_id, unnest(items) as item from ({baskets_sql})),
n as (select count(distinct order_id) as n_baskets from b),
sets(items, last_item, order_id) as (
  select [item], item, order_id from (
    select item, order_id, count(*) over (partition by item) as f from b
  ) where f >= (select {min_support} * n_baskets from n)
  union all
  select items, last_item, order_id from (
    select list_append(s.items, b.item) as items, b.item as last_item, s.order_id,
           count(*) over (partition by list_append(s.items, b.item)) as f
    from sets s join b on b.order_id = s.order_id and b.item > s.last_item
  ) where f >= (select {min_support} * n_baskets from n)
)
select items, cast(len(items) as int) as size, count(*) as freq, any_value(n.n_baskets) as n_baskets,
       count(*) / any_value(n.n_baskets) as support
from sets, n group by items
"""


def _rules_sql(itemsets_sql: str, min_lift: float = 1.0) -> str:
    """Every rule A -> S minus A over the frequent sets, with lift at least ``min_lift``."""
    return f"""
with f as ({itemsets_sql}),
splits as (
  select items, freq, n_baskets, unnest(range(1, (1 << size) - 1)) as mask from f where size >= 2
),
r as (
  select list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) as antecedents,
         list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) as consequents,
         cast(freq as double) as n_s, cast(n_baskets as double) as n
  from splits
),
m as (
  select r.*, cast(fa.freq as double) as n_a, cast(fc.freq as double) as n_c
  from r join f fa on fa.items = r.antecedents join f fc on fc.items = r.consequents
),
x as (
  select antecedents, consequents, n_a / n as a, n_c / n as c, n_s / n as s,
         n_s / n_a as confidence, (n_s * n) / (n_a * n_c) as lift
  from m
)
select antecedents, consequents, a as antecedent_support, c as consequent_support,
       s as support, confidence, lift, s - a * c as leverage,
       case when confidence < 1 then (1 - c) / (1 - confidence) end as conviction,
       case when greatest(s * (1 - a), a * (c - s)) <> 0
            then (s - a * c) / greatest(s * (1 - a), a * (c - s)) else 0.0 end as zhang,
       s / (a + c - s) as jaccard
from x where lift >= {min_lift}
"""


def association_rules_sql(min_support: float) -> str:
    """The rules of all multi-line baskets for another support threshold."""
    return _rules_sql(_itemsets_sql(MULTI_ITEM_BASKETS_SQL, min_support))


FREQUENT_ITEMSETS_SQL = _itemsets_sql(MULTI_ITEM_BASKETS_SQL)

ASSOCIATION_RULES_SQL = _rules_sql(FREQUENT_ITEMSETS_SQL)

ITEM_POPULARITY_SQL = f"select items[1] as item, support from ({FREQUENT_ITEMSETS_SQL}) where size = 1"

TOP_ITEMSETS_SQL = f"""
select cast(rank as int) as rank, label, support_pct, freq from (
  select array_to_string(items, ' + ') as label, 100.0 * support as support_pct, freq,
         row_number() over (order by support desc, array_to_string(items, ' + ')) as rank
  from ({FREQUENT_ITEMSETS_SQL})
) where rank <= 10
"""

TOP_RULES_BY_LIFT_SQL = f"""
select cast(rank as int) as rank, antecedents, consequents, support, confidence, lift from (
  select *, row_number() over (order by lift desc, array_to_string(antecedents, ' + '),
                                        array_to_string(consequents, ' + ')) as rank
  from ({ASSOCIATION_RULES_SQL})
) where rank <= 10
"""

TOP_RULES_BY_CONFIDENCE_SQL = f"""
select cast(rank as int) as rank, antecedents, consequents, support, confidence, lift from (
  select *, row_number() over (order by confidence desc, lift desc,
                                        array_to_string(antecedents, ' + '),
                                        array_to_string(consequents, ' + ')) as rank
  from ({ASSOCIATION_RULES_SQL})
) where rank <= 10
"""

BASKET_RULES_JOB_SQL = f"""
select antecedents, consequents, antecedent_support, consequent_support, support, confidence, lift
from ({_rules_sql(_itemsets_sql(PRUNE_BASKETS_SQL))})
"""

BASKET_FUNNEL_SQL = f"""
select 1 as step_no, 'baskets' as step, (select count(*) from ({BUILD_BASKETS_SQL})) as count
union all select 2, 'multi_line_baskets', (select count(*) from ({MULTI_ITEM_BASKETS_SQL}))
union all select 3, 'top_items', (select count(*) from ({TOP_ITEMS_SQL}))
union all select 4, 'pruned_baskets', (select count(*) from ({PRUNE_BASKETS_SQL}))
union all select 5, 'itemsets', (select count(*) from ({_itemsets_sql(PRUNE_BASKETS_SQL)}))
union all select 6, 'rules', (select count(*) from ({_rules_sql(_itemsets_sql(PRUNE_BASKETS_SQL))}))
"""

RULES_BY_REGION_SQL = """
with recursive
lines as (select distinct on (line_id) * from order_lines order by line_id),
region as (
  select order_id, min({'l': line_id, 'r': branch_region}).r as g from lines group by order_id
),
entries as (select order_id, category4 as item from lines where category4 is not null),
multi as (select order_id from entries group by order_id having count(*) > 1),
b as (
  select distinct e.order_id, r.g, e.item
  from entries e join multi using (order_id) join region r using (order_id)
),
n as (select g, count(distinct order_id) as n_baskets from b group by g),
sets(g, items, last_item, order_id) as (
  select g, [item], item, order_id from (
    select b.*, count(*) over (partition by b.g, b.item) as f, n.n_baskets
    from b join n on n.g is not distinct from b.g
  ) where f >= 0.02 * n_baskets
  union all
  select g, items, last_item, order_id from (
    select s.g, list_append(s.items, b.item) as items, b.item as last_item, s.order_id,
           count(*) over (partition by s.g, list_append(s.items, b.item)) as f, n.n_baskets
    from sets s join b on b.order_id = s.order_id and b.item > s.last_item
    join n on n.g is not distinct from s.g
  ) where f >= 0.02 * n_baskets
),
f as (
  select s.g, s.items, len(s.items) as size, count(*) as freq, any_value(n.n_baskets) as n_baskets
  from sets s join n on n.g is not distinct from s.g group by s.g, s.items
),
splits as (
  select g, items, freq, n_baskets, unnest(range(1, (1 << size) - 1)) as mask
  from f where size >= 2
),
r as (
  select g, list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) as antecedents,
         list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) as consequents,
         cast(freq as double) as n_s, cast(n_baskets as double) as n, n_baskets
  from splits
),
m as (
  select r.*, cast(fa.freq as double) as n_a, cast(fc.freq as double) as n_c
  from r join f fa on fa.g is not distinct from r.g and fa.items = r.antecedents
  join f fc on fc.g is not distinct from r.g and fc.items = r.consequents
)
select g as branch_region, antecedents, consequents, n_baskets, n_s / n as support,
       n_s / n_a as confidence, (n_s * n) / (n_a * n_c) as lift
from m where (n_s * n) / (n_a * n_c) >= 1.0
"""
