"""The chance that a customer stops buying, learned from how earlier customers went on.

A customer as of some moment is described by their purchases before it, and has churned if none
follows within the horizon. Four moments, a horizon apart, teach a logistic regression; with 90
days they cover a year, so that no season is taken for a trend. The fitted model is a table of
coefficients, and scoring is one expression over the described customers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import day_span
from storelens.operators.rfm import dated_customer_lines

#: Moments that teach a model.
LESSONS = 4
#: Days that count as a customer's recent purchases.
RECENT, YEAR = 90, 365

FEATURES = ["days_since_last", "days_since_first", "orders", "orders_recent", "orders_year", "gaps_since_last"]
INTERCEPT = "intercept"


def customers_at(lines: DataFrame, moments: Sequence[datetime], horizon: timedelta) -> DataFrame:
    """One row per moment and customer with a purchase before it: features from what is before the
    moment, and ``churned``, whether no line follows within the horizon. All moments are computed
    in one aggregate over the lines; copies of lines change nothing."""
    visits = dated_customer_lines(lines).select("user_id", "order_id", "order_date").distinct()
    time = F.col("order_date")

    def at(moment: datetime) -> Column:
        return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")

    aggregates = []
    for i, m in enumerate(moments):
        before = time < at(m)
        aggregates += [
            F.max(F.when(before, time)).alias(f"last{i}"),
            F.min(F.when(before, time)).alias(f"first{i}"),
            F.count_if(before).alias(f"orders{i}"),
            F.count_if(before & (time >= at(m - timedelta(days=RECENT)))).alias(f"recent{i}"),
            F.count_if(before & (time >= at(m - timedelta(days=YEAR)))).alias(f"year{i}"),
            F.count_if((time >= at(m)) & (time < at(m + horizon))).alias(f"after{i}"),
        ]
    states = F.array(*(
        F.struct(
            at(m).alias("moment"),
            day_span(F.col(f"last{i}"), at(m)).alias("last"),
            day_span(F.col(f"first{i}"), at(m)).alias("first"),
            *(F.col(f"{c}{i}").alias(c) for c in ("orders", "recent", "year", "after")),
        )
        for i, m in enumerate(moments)
    ))
    states = visits.groupBy("user_id").agg(*aggregates).select("user_id", F.explode(states).alias("s")).select("user_id", "s.*")
    # Days since the last order, in usual gaps between this customer's orders.
    gaps = F.col("last") * F.col("orders") / (F.col("first") + 1)
    values = [F.col("last"), F.col("first"), F.col("orders"), F.col("recent"), F.col("year"), gaps]
    return states.filter("orders > 0").select(
        "user_id", "moment", *(F.log1p(v).alias(f) for v, f in zip(values, FEATURES, strict=True)), (F.col("after") == 0).alias("churned")
    )


def fit_churn(customers: DataFrame) -> list[tuple[str, float]]:
    """Coefficients by feature, and the intercept. If all customers churned, or none did, or there
    are none, the model is their share alone, counted with one more of each kind."""
    n, churned = customers.agg(F.count("*"), F.count_if("churned")).first()
    if churned in (0, n):
        return [(INTERCEPT, math.log((churned + 1) / (n - churned + 1)))]
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(customers.withColumn("label", F.col("churned").cast("double")))
    model = LogisticRegression(maxIter=50, family="binomial").fit(rows)
    return [(INTERCEPT, float(model.intercept)), *zip(FEATURES, map(float, model.coefficients), strict=True)]


def churn_probability(model: Sequence[tuple[str, float]]) -> Column:
    """The probability of customers with the features of :func:`customers_at`."""
    total = sum((F.lit(w) if name == INTERCEPT else F.lit(w) * F.col(name) for name, w in model), F.lit(0.0))
    return 1 / (1 + F.exp(-total))


def churn_quality(scored: DataFrame) -> DataFrame:
    """Measures of test scores (churn_probability, churned, days_since_last): mean squared error, also
    of the churned share alone, and area under the ROC curve, also of the days since the last order."""
    label = F.col("churned").cast("double").alias("label")
    n, share, error = scored.agg(F.count("*"), F.avg(label), F.avg((F.col("churn_probability") - label) ** 2)).first()
    values = [("customers", float(n)), ("churned_share", share), ("squared_error", error)]
    if share is not None and 0 < share < 1:
        values.append(("squared_error_of_share", share * (1 - share)))
        area = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
        for name, score in (("roc_area", "churn_probability"), ("roc_area_of_recency", "days_since_last")):
            values.append((name, area.evaluate(scored.select(F.col(score).alias("score"), label))))
    return scored.sparkSession.createDataFrame(values, "metric string, value double")
