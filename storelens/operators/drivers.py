"""What drives the change of net revenue from one year to the next: quantity, price, discount, range.

Net revenue of an item is quantity x price x share paid. Changing one factor after the other, in
this order, splits an item's change without a rest. Items that only one of the two months sold, or
gave away, have no price to compare: their whole change counts as a change of the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import sum_or_zero


def revenue_change_drivers(enriched: DataFrame, item: str = "category4") -> DataFrame:
    """Per month and top-level category: net revenue a year earlier and now, and the effects that
    add up to the difference. Months without any line a year earlier are left out.

    Lines are summed once per month and item. Each sum then serves twice, as the later month of one
    comparison and the earlier one of the next, so that nothing is joined.
    """
    sums = enriched.groupBy("order_year", "order_month", "category1", F.col(item).alias("item")).agg(
        F.sum("amount").alias("q"), F.sum("gross_revenue").alias("gross"), F.sum("net_revenue").alias("net")
    )
    ages = sums.withColumn("age", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("order_year", F.col("order_year") + F.col("age"))

    def of(age: int, column: str):
        return F.sum(F.when(F.col("age") == age, F.col(column)))

    items = ages.groupBy("order_year", "order_month", "category1", "item").agg(
        *(of(age, c).alias(f"{c}{when}") for age, when in ((1, "0"), (0, "1")) for c in ("q", "gross", "net"))
    )
    q0, q1, gross0, gross1 = (F.col(c) for c in ("q0", "q1", "gross0", "gross1"))
    net0, net1 = (F.coalesce(c, F.lit(0.0)) for c in ("net0", "net1"))
    comparable = F.coalesce((q0 > 0) & (q1 > 0) & (gross0 > 0) & (gross1 > 0), F.lit(False))
    price0, price1, paid0, paid1 = gross0 / q0, gross1 / q1, net0 / gross0, net1 / gross1

    def effect(value):
        return sum_or_zero(F.when(comparable, value))

    changes = items.groupBy("order_year", "order_month", "category1").agg(
        F.sum(net0).alias("revenue_before"),
        F.sum(net1).alias("revenue_after"),
        effect((q1 - q0) * price0 * paid0).alias("quantity_effect"),
        effect(q1 * (price1 - price0) * paid0).alias("price_effect"),
        effect(q1 * price1 * (paid1 - paid0)).alias("discount_effect"),
        sum_or_zero(F.when(~comparable, net1 - net0)).alias("range_effect"),
        F.max(F.col("q0").isNotNull()).alias("has_before"),
        F.max(F.col("q1").isNotNull()).alias("has_after"),
    )
    month = Window.partitionBy("order_year", "order_month")  # one row per category
    both = F.max("has_before").over(month) & F.max("has_after").over(month)
    return changes.withColumn("both", both).filter("both").drop("both", "has_before", "has_after")
