"""Recommendation and similarity queries: customer-item interactions, adjusted-cosine
similarity, and cart recommendations from rules or from similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collections.abc import Sequence

from storelens.operators import backtest as bt
from storelens.operators import baskets as bk
from storelens.operators import mining as mn
from storelens.operators import recommend as rc
from storelens.operators import similarity as sm
from storelens.operators.sampling import sample_exact
from storelens.plans import baskets as bq
from storelens.runtime import cut_lineage
from storelens.sources.sinks import ResultTables
from storelens.sources.tables import read_carts, read_order_lines


def interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.user_item_interactions(read_order_lines(spark, tables_dir))


def sample_users(spark: SparkSession, tables_dir: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, customers) distinct customers, uniformly at random for the seed."""
    users = read_order_lines(spark, tables_dir).select("user_id").filter("user_id is not null").distinct()
    return sample_exact(users, "user_id", n, seed)


def user_item_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interactions(spark, tables_dir)


def user_item_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.user_item_matrix(interactions(spark, tables_dir))


def center_user_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.center_user_items(interactions(spark, tables_dir))


def item_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.item_similarity(interactions(spark, tables_dir))


def similar_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return sm.similar_items(item_similarity(spark, tables_dir), k)


def item_similarity_job(
    spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Each item's k most similar items over all customers.

    Writes ``pairs``, the similarity of all items, and ``similar_items``, which is returned.
    """
    out = ResultTables(spark, "item-similarity", out_dir)
    pairs = out.save("pairs", item_similarity(spark, tables_dir))
    return out.save("similar_items", sm.similar_items(pairs, k))


def recommend_for_carts(
    spark: SparkSession, tables_dir: str, min_support: float = 0.02, k: int = 8
) -> DataFrame:
    itemsets = bq.frequent_itemsets(spark, tables_dir, min_support)
    rules = mn.association_rules(itemsets)
    return rc.recommend_for_carts(
        read_carts(spark, tables_dir), rules, mn.item_popularity(itemsets), k
    )


def explain_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    itemsets = bq.frequent_itemsets(spark, tables_dir)
    rules = cut_lineage(mn.association_rules(itemsets))
    recs = rc.recommend_for_carts(read_carts(spark, tables_dir), rules, mn.item_popularity(itemsets))
    return rc.explain_recommendations(recs, rules)


def recommend_similar_for_carts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return rc.recommend_similar_for_carts(
        read_carts(spark, tables_dir), item_similarity(spark, tables_dir), k
    )


def cart_rule_coverage(
    spark: SparkSession, tables_dir: str, min_supports: Sequence[float] = (0.005, 0.01, 0.02, 0.05)
) -> DataFrame:
    """Share of open carts that rules offer anything, per support threshold, from one mining run."""
    itemsets = bq.frequent_itemsets(spark, tables_dir, min(min_supports))
    rules = mn.association_rules(itemsets)
    return rc.rule_coverage(read_carts(spark, tables_dir), itemsets, rules, min_supports)


def recommender_backtest_job(
    spark: SparkSession, tables_dir: str, ks: Sequence[int] = (3, 8, 10), min_support: float = 0.02,
    out_dir: str | None = None,
) -> DataFrame:
    """How often three recommenders find an item hidden from a basket of the latest month, having
    learned from earlier months only. Writes ``scores``, which is returned."""
    lines = read_order_lines(spark, tables_dir).filter("category4 is not null")
    train, test = bt.split_latest_month(lines)
    carts = cut_lineage(bt.hidden_item_carts(bk.build_baskets(test)))
    itemsets = mn.frequent_itemsets(bk.multi_item_baskets(bk.build_baskets(train)), min_support)
    popularity = mn.item_popularity(itemsets)
    similarity = cut_lineage(sm.item_similarity(sm.user_item_interactions(train)))
    recommended = {
        "rules": rc.recommend_for_carts(carts, mn.association_rules(itemsets), popularity, max(ks)),
        "similarity": rc.recommend_similar_for_carts(carts, similarity, max(ks)),
        "popularity": rc.recommend_popular_for_carts(carts, popularity, max(ks)),
    }
    return ResultTables(spark, "recommender-backtest", out_dir).save("scores", bt.hit_rates(carts, recommended, ks))


# The same results in SQL, by brute force: the dense centred matrix and its column products.
USER_ITEM_INTERACTIONS_SQL = """
select distinct user_id, category4 as item, 1 as purchased
from order_lines where user_id is not null and category4 is not null
"""

CENTER_USER_ITEMS_SQL = f"""
with x as ({USER_ITEM_INTERACTIONS_SQL}),
items as (select distinct item from x),
users as (select user_id, count(*) as k from x group by user_id),
n as (select count(*) as n_items from items)
select u.user_id, t.item,
       (case when x.user_id is null then 0 else 1 end) - u.k / n.n_items as value
from users u cross join items t cross join n
left join x on x.user_id = u.user_id and x.item = t.item
"""

ITEM_SIMILARITY_SQL = f"""
with c as ({CENTER_USER_ITEMS_SQL}),
dots as (
  select a.item, b.item as other_item, sum(a.value * b.value) as dot
  from c a join c b on a.user_id = b.user_id group by all
),
norms as (select item, sqrt(dot) as norm from dots where item = other_item)
select d.item, d.other_item,
       case when na.norm > 0 and nb.norm > 0 then d.dot / (na.norm * nb.norm) else 0.0 end
         as similarity
from dots d join norms na on na.item = d.item join norms nb on nb.item = d.other_item
"""

# Ties are taken at nine decimals, below which the two computations may round apart.
SIMILAR_ITEMS_SQL = f"""
select item, cast(rank as int) as rank, other_item, similarity from (
  select *, row_number() over (partition by item
                               order by round(similarity, 9) desc, other_item) as rank
  from ({ITEM_SIMILARITY_SQL}) where item <> other_item
) where rank <= 10
"""

_CART_ENTRIES_SQL = """
select distinct cart_id, item from (select cart_id, unnest(items) as item from carts)
where item is not null
"""

RECOMMEND_FOR_CARTS_SQL = f"""
with rules as ({bq.ASSOCIATION_RULES_SQL}),
pop as ({bq.ITEM_POPULARITY_SQL}),
entries as ({_CART_ENTRIES_SQL}),
fired as (
  select e.cart_id, unnest(r.consequents) as item,
         0.5 * r.lift + 0.4 * r.confidence + 0.1 * r.support as score
  from entries e join rules r on list_contains(r.antecedents, e.item)
),
ruled as (
  select f.cart_id, f.item, max(f.score) as score, 'rule' as source
  from fired f anti join entries e on e.cart_id = f.cart_id and e.item = f.item
  group by f.cart_id, f.item
),
fallback as (
  select c.cart_id, p.item, 0.05 * p.support as score, 'popularity' as source
  from carts c cross join pop p
  where not exists (select 1 from entries e where e.cart_id = c.cart_id and e.item = p.item)
    and not exists (select 1 from ruled r where r.cart_id = c.cart_id and r.item = p.item)
)
select cart_id, cast(rank as int) as rank, item, score, source from (
  select *, row_number() over (partition by cart_id order by score desc, item) as rank
  from (select * from ruled union all select * from fallback)
) where rank <= 8
"""

EXPLAIN_RECOMMENDATIONS_SQL = f"""
with recs as ({RECOMMEND_FOR_CARTS_SQL}),
ordered as (
  select *, row_number() over (order by confidence desc, lift desc,
                                        array_to_string(antecedents, ' + '),
                                        array_to_string(consequents, ' + ')) as o
  from ({bq.ASSOCIATION_RULES_SQL})
),
per_item as (
  select item, antecedents, lift, confidence, support from (
    select *, row_number() over (partition by item order by o) as first_rule from (
      select unnest(list_distinct(consequents)) as item, antecedents, lift, confidence, support, o
      from ordered
    )
  ) where first_rule = 1
)
select r.cart_id, r.rank, r.item, p.antecedents, p.lift, p.confidence, p.support
from recs r left join per_item p on p.item = r.item
"""

RECOMMEND_SIMILAR_FOR_CARTS_SQL = f"""
with sim as ({ITEM_SIMILARITY_SQL}),
entries as ({_CART_ENTRIES_SQL}),
cands as (
  select e.cart_id, s.other_item as item, max(s.similarity) as score
  from entries e join sim s on s.item = e.item group by all
),
outside as (
  select c.* from cands c anti join entries e on e.cart_id = c.cart_id and e.item = c.item
)
select cart_id, cast(rank as int) as rank, item, score from (
  select *, row_number() over (partition by cart_id order by round(score, 9) desc, item) as rank
  from outside
) where rank <= 10
"""

# Every threshold mines its own rules; a cart is covered if one of them offers an item.
CART_RULE_COVERAGE_SQL = " union all ".join(f"""
select cast({s} as double) as min_support, count(*) as carts, count(r.cart_id) as covered,
       case when count(*) > 0 then count(r.cart_id) / count(*) end as coverage
from carts left join (
  select distinct cart_id from carts join ({bq.association_rules_sql(s)})
  on list_has_any(items, antecedents) and not list_has_all(items, consequents)
) r using (cart_id)
""" for s in (0.005, 0.01, 0.02, 0.05))

# The recommenders' statements over the earlier months and the carts made from the latest one.
RECOMMENDER_BACKTEST_JOB_SQL = f"""
with named as (
  select *, row(order_year, order_month) = max(row(order_year, order_month)) over () as latest
  from order_lines where category4 is not null
),
cases as (
  select a.order_id || ':' || a.category4 as cart_id, a.category4 as hidden, list(b.category4) as items
  from (select distinct order_id, category4 from named where latest) a
  join (select distinct order_id, category4 from named where latest) b on a.order_id = b.order_id and a.category4 <> b.category4
  group by a.order_id, a.category4
),
found as (
  select * from (
    with order_lines as (select * from named where not latest), carts as (select cart_id, items from cases)
    select 'rules' as recommender, cart_id, rank, item from ({RECOMMEND_FOR_CARTS_SQL.replace("rank <= 8", "rank <= 10")})
    union all
    select 'similarity', cart_id, rank, item from ({RECOMMEND_SIMILAR_FOR_CARTS_SQL})
    union all
    select 'popularity', cart_id, row_number() over (partition by cart_id order by support desc, item), item
    from carts cross join ({bq.ITEM_POPULARITY_SQL}) where not list_contains(items, item)
  )
)
select r.recommender, k.k, count(*) as cases, count(f.cart_id) as hits, count(f.cart_id) / count(*) as hit_rate
from cases c cross join (values ('rules'), ('similarity'), ('popularity')) r(recommender) cross join (values (3), (8), (10)) k(k)
left join found f on f.cart_id = c.cart_id and f.item = c.hidden and f.recommender = r.recommender and f.rank <= k.k
group by all
"""
