"""Forecast queries: the monthly net revenue series, its holdout split, the linear trend,
its scores and the six-month forecast, overall and per region or category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import forecast as fc
from storelens.plans.revenue import ENRICHED_LINES_SQL, enriched_lines
from storelens.runtime import cut_lineage
from storelens.sources.sinks import ResultTables

MODEL_SCOPES = {"all": None, "region": "branch_region", "category": "category1"}


def _parts(spark: SparkSession, tables_dir: str):
    """The series (a few dozen rows, stored so that the lines are read once), its split and model."""
    series = cut_lineage(fc.monthly_series(enriched_lines(spark, tables_dir)))
    split = fc.holdout_split(series)
    model = fc.fit_trend(split)
    return series, split, model


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.monthly_series(enriched_lines(spark, tables_dir)).select("month", "net_revenue", "t")


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, split, _ = _parts(spark, tables_dir)
    return split.select("month", "t", "net_revenue", "split")


def fit_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parts(spark, tables_dir)[2]


def predict_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, split, model = _parts(spark, tables_dir)
    return fc.predict_trend(split, model)


def trend_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.trend_rmse(predict_trend(spark, tables_dir))


def trend_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.trend_r2(predict_trend(spark, tables_dir))


def forecast_revenue(spark: SparkSession, tables_dir: str, horizon: int = 6) -> DataFrame:
    series, _, model = _parts(spark, tables_dir)
    return fc.forecast_revenue(series, model, horizon)


def forecast_timeline(spark: SparkSession, tables_dir: str, horizon: int = 6) -> DataFrame:
    series, split, model = _parts(spark, tables_dir)
    return fc.forecast_timeline(
        fc.predict_trend(split, model), fc.forecast_revenue(series, model, horizon)
    )


def _scores(predictions: DataFrame, by: list[str]) -> DataFrame:
    """Train and test RMSE and test R^2 as one row per metric."""
    rmse = fc.trend_rmse(predictions, by).select(*by, F.concat("split", F.lit("_rmse")).alias("metric"), F.col("rmse").alias("value"))
    return rmse.unionByName(fc.trend_r2(predictions, by).select(*by, F.lit("test_r2").alias("metric"), F.col("r2").alias("value")))


def revenue_forecast_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, horizon: int = 6
) -> DataFrame:
    """Observed months with their fit and the forecast months, in one table.

    Writes ``series``, ``coefficients``, ``scores`` and ``forecast``, which is returned.
    """
    out = ResultTables(spark, "revenue-forecast", out_dir)
    series, split, model = _parts(spark, tables_dir)
    out.save("series", series)
    model = out.save("coefficients", model)
    fitted = fc.predict_trend(split, model)
    out.save("scores", _scores(fitted, []))
    timeline = fc.forecast_timeline(fitted, fc.forecast_revenue(series, model, horizon))
    return out.save("forecast", timeline.select("month", "t", "kind", "actual", F.col("value").alias("pred")))


def seasonal_forecast_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, horizon: int = 6
) -> DataFrame:
    """The plain trend beside one with a level per calendar month, for every observed month and
    the forecast months.

    Writes ``coefficients`` and ``scores`` of both models and ``forecast``, which is returned.
    """
    out = ResultTables(spark, "seasonal-forecast", out_dir)
    series, split, trend = _parts(spark, tables_dir)
    trend, seasonal = cut_lineage(trend), cut_lineage(fc.fit_seasonal(split))
    terms = F.explode(F.array(*(F.struct(F.lit(t).alias("term"), F.col(t).alias("value")) for t in ("intercept", "slope"))))
    levels = seasonal.select(F.concat(F.lit("month_"), F.lpad(F.col("month_no").cast("string"), 2, "0")).alias("term"), F.col("level").alias("value"))
    slope = seasonal.select(F.lit("slope").alias("term"), F.col("slope").alias("value")).limit(1)
    out.save("coefficients", trend.select(F.lit("trend").alias("model"), terms.alias("c")).select("model", "c.*").unionByName(
        levels.unionByName(slope).withColumn("model", F.lit("seasonal"))))
    timeline = fc.forecast_timeline(fc.predict_trend(split, trend), fc.forecast_revenue(series, trend, horizon))
    both = fc.add_seasonal(timeline.withColumnRenamed("value", "trend"), seasonal)
    forecast = out.save("forecast", both.select("month", "t", "kind", "actual", "trend", "seasonal"))
    errors = [
        forecast.filter(F.col("kind") != "forecast").select(
            F.lit(name).alias("model"), F.col("kind").alias("split"), "actual", F.pow(F.col("actual") - F.col(name), 2).alias("sq_error"))
        for name in ("trend", "seasonal")
    ]
    out.save("scores", _scores(errors[0].unionByName(errors[1]), ["model"]))
    return forecast


def save_trend_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trend coefficients and holdout scores of the chain, each region and each category, written
    as ``models``; :func:`storelens.operators.forecast.forecast_from_models` forecasts from them."""
    models = fc.trend_models(enriched_lines(spark, tables_dir), MODEL_SCOPES)
    return ResultTables(spark, "trend-models", out_dir).save("models", models)


def regional_trend_forecast(spark: SparkSession, tables_dir: str, horizon: int = 6) -> DataFrame:
    return fc.trend_forecast_by(enriched_lines(spark, tables_dir), ["branch_region"], horizon)


def category_trend_forecast(spark: SparkSession, tables_dir: str, horizon: int = 6) -> DataFrame:
    return fc.trend_forecast_by(enriched_lines(spark, tables_dir), ["category1"], horizon)


# The series, split and model in SQL, for the tests.
MONTHLY_SERIES_SQL = f"""
with e as ({ENRICHED_LINES_SQL}),
m as (select cast(date_trunc('month', order_date) as date) as month, sum(net_revenue) as net_revenue
      from e where order_date is not null group by 1)
select month, net_revenue, cast(row_number() over (order by month) - 1 as bigint) as t from m
"""

HOLDOUT_SPLIT_SQL = f"""
with s as ({MONTHLY_SERIES_SQL}),
n as (select count(*) as n from s)
select month, t, net_revenue,
       case when t >= n - (case when n > 12 then 6 else greatest(1, n // 5) end)
            then 'test' else 'train' end as split
from s, n
"""

FIT_TREND_SQL = f"""
with h as ({HOLDOUT_SPLIT_SQL}),
f as (select regr_slope(net_revenue, t) as slope, regr_intercept(net_revenue, t) as intercept,
             avg(net_revenue) as mean, count(*) as n from h where split = 'train')
select case when n = 1 then mean else intercept end as intercept,
       case when n = 1 then 0.0 else slope end as slope, cast(n as bigint) as n_train
from f where n > 0
"""

PREDICT_TREND_SQL = f"""
with h as ({HOLDOUT_SPLIT_SQL}), f as ({FIT_TREND_SQL})
select month, t, split, net_revenue as actual, intercept + slope * t as pred,
       pow(net_revenue - (intercept + slope * t), 2) as sq_error
from h, f
"""

TREND_RMSE_SQL = f"""
with p as ({PREDICT_TREND_SQL})
select split, sqrt(avg(sq_error)) as rmse, count(*) as n from p group by split
"""

TREND_R2_SQL = f"""
with p as ({PREDICT_TREND_SQL}),
t as (select * from p where split = 'test'),
m as (select avg(actual) as mu from t),
a as (select sum(sq_error) as ss_res, sum(pow(actual - mu, 2)) as ss_tot, count(*) as n
      from t, m)
select case when ss_tot > 0 then 1 - ss_res / ss_tot else 0.0 end as r2, n as n_test from a
"""

FORECAST_REVENUE_SQL = f"""
with s as ({MONTHLY_SERIES_SQL}), f as ({FIT_TREND_SQL}),
l as (select max(month) as last_month, max(t) as last_t from s)
select cast(last_month + to_months(h) as date) as month_future,
       cast(last_t + h as bigint) as t_future,
       intercept + slope * (last_t + h) as predicted_revenue
from l, f, range(1, 7) r(h)
"""

FORECAST_TIMELINE_SQL = f"""
select month, t, split as kind, actual, pred as value from ({PREDICT_TREND_SQL})
union all
select month_future, t_future, 'forecast', null, predicted_revenue from ({FORECAST_REVENUE_SQL})
"""

REVENUE_FORECAST_JOB_SQL = (
    f"select month, t, kind, actual, value as pred from ({FORECAST_TIMELINE_SQL})"
)


def _trend_forecast_sql(key: str) -> str:
    """Per value of ``key`` (null its own series): the six forecast months with that
    series' test RMSE and R^2."""
    return f"""
with e as ({ENRICHED_LINES_SQL}),
m as (select {key} as k, cast(date_trunc('month', order_date) as date) as month,
             sum(net_revenue) as net_revenue
      from e where order_date is not null group by all),
s as (select *, cast(row_number() over (partition by k order by month) - 1 as bigint) as t,
             count(*) over (partition by k) as n from m),
h as (select *, case when t >= n - (case when n > 12 then 6 else greatest(1, n // 5) end)
                     then 'test' else 'train' end as split from s),
f0 as (select k, regr_slope(net_revenue, t) as slope, regr_intercept(net_revenue, t) as intercept,
              avg(net_revenue) as mean, count(*) as n_train
       from h where split = 'train' group by k),
f as (select k, case when n_train = 1 then mean else intercept end as intercept,
             case when n_train = 1 then 0.0 else slope end as slope from f0),
p as (select h.k, h.split, h.net_revenue as actual,
             pow(h.net_revenue - (f.intercept + f.slope * h.t), 2) as sq
      from h join f on h.k is not distinct from f.k),
tm as (select k, sqrt(avg(sq)) as test_rmse, sum(sq) as ss_res,
              var_pop(actual) * count(*) as ss_tot
       from p where split = 'test' group by k),
l as (select k, max(month) as last_month, max(t) as last_t from s group by k)
select l.k as {key}, cast(l.last_month + to_months(r.h) as date) as month_future,
       cast(l.last_t + r.h as bigint) as t_future,
       f.intercept + f.slope * (l.last_t + r.h) as predicted_revenue,
       tm.test_rmse,
       case when tm.ss_tot > 0 then 1 - tm.ss_res / tm.ss_tot
            when tm.ss_tot is not null then 0.0 end as test_r2
from l join f on l.k is not distinct from f.k
left join tm on l.k is not distinct from tm.k
cross join range(1, 7) r(h)
"""


REGIONAL_TREND_FORECAST_SQL = _trend_forecast_sql("branch_region")

CATEGORY_TREND_FORECAST_SQL = _trend_forecast_sql("category1")

# Both fits by normal sums: the seasonal slope comes from deviations within calendar months.
SEASONAL_FORECAST_JOB_SQL = f"""
with h as (select *, month(month) as m from ({HOLDOUT_SPLIT_SQL})),
d as (select m, t, net_revenue, avg(t) over (partition by m) as mt, avg(net_revenue) over (partition by m) as my
      from h where split = 'train'),
g as (select sum((t - mt) * (net_revenue - my)) / nullif(sum((t - mt) * (t - mt)), 0) as g from d),
l as (select distinct m, my - g * mt as level, g from d, g where g is not null)
select p.month, p.t, p.kind, p.actual, p.value as trend, coalesce(l.level + l.g * p.t, p.value) as seasonal
from ({FORECAST_TIMELINE_SQL}) p left join l on l.m = month(p.month)
"""


def _trend_model_sql(scope: str, key: str) -> str:
    return f"""
select * from (
  with m as (select {key} as series, cast(date_trunc('month', order_date) as date) as month, sum(net_revenue) as y
             from e where order_date is not null group by all),
  s as (select *, row_number() over (partition by series order by month) - 1 as t, count(*) over (partition by series) as n from m),
  h as (select *, t >= n - (case when n > 12 then 6 else greatest(1, n // 5) end) as test from s),
  f as (select series, count(*) as n_train, case when count(*) = 1 then avg(y) else regr_intercept(y, t) end as intercept,
               case when count(*) = 1 then 0.0 else regr_slope(y, t) end as slope
        from h where not test group by series),
  p as (select h.*, n_train, intercept, slope, pow(y - intercept - slope * t, 2) as sq
        from h join f on f.series is not distinct from h.series)
  select '{scope}' as scope, series, intercept, slope, n_train, count(*) filter (test) as n_test, max(month) as last_month,
         max(t) as last_t, sqrt(avg(sq) filter (not test)) as train_rmse, sqrt(avg(sq) filter (test)) as test_rmse,
         case when var_pop(y) filter (test) > 0 then 1 - avg(sq) filter (test) / var_pop(y) filter (test) else 0.0 end as test_r2
  from p group by series, intercept, slope, n_train
)
"""


SAVE_TREND_MODELS_SQL = f"with e as ({ENRICHED_LINES_SQL}) " + " union all ".join(
    _trend_model_sql(scope, key or "cast(null as varchar)") for scope, key in MODEL_SCOPES.items()
)
