"""Streaming upkeep of daily revenue, customer activity and export validation.

Lines arrive in ingestion order, with re-delivered copies and lines days late. A line's
net revenue depends on every line of its order, so a late line changes what its order gave
to a day or customer before. A ``foreachBatch`` sink appends each micro-batch to a log of
lines, reads the earlier lines of the batch's orders back from it, and adds the difference
that the batch makes to the totals of the days or customers it touches. Lines and totals go
to per-batch folders written once each, so a batch replayed after a restart changes nothing.
Current results are the newest row per day or customer.

The log takes the place of operator state: every step can spill to disk, so neither the
history nor the size of a batch has to fit into memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.columns import repartition_by_size, sum_or_zero
from storelens.sources import exports as ex
from storelens.sources.sinks import child_tables, save_table

_LINES = (
    "order_id bigint, line_id bigint, user_id bigint, order_date timestamp_ntz, gross double, "
    "total_basket double, batch_id bigint"
)


def changed_lines(lines: DataFrame, batch_id: int) -> DataFrame:
    """Distinct lines of the changed orders with ``net``, their net revenue exactly as in batch
    enrichment (the gross share of the paid total, 0 when the order's gross is not positive),
    and ``net_before``, what it was before this batch: null for lines that are new in it.
    """
    first = F.min(F.struct("batch_id", "user_id", "order_date", "gross", "total_basket"))
    rows = (
        repartition_by_size(lines, "order_id").groupBy("order_id", "line_id")
        .agg(first.alias("l")).select("order_id", "line_id", "l.*")
    )
    known = F.col("batch_id") < batch_id
    order = Window.partitionBy("order_id")

    def net(gross: Column) -> Column:
        return F.when(gross > 0, F.col("gross") / gross * F.col("total_basket")).otherwise(F.lit(0.0))

    sums = rows.withColumn("now", F.sum("gross").over(order)).withColumn(
        "before", F.sum(F.when(known, F.col("gross"))).over(order)
    )
    return sums.select(
        "order_id", "user_id", "order_date", known.alias("known"), net(F.col("now")).alias("net"),
        F.when(known, net(F.col("before"))).alias("net_before"),
    )


def _difference() -> Column:
    """What a batch adds to the net revenue of a group."""
    return sum_or_zero("net") - sum_or_zero("net_before")


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/b{batch_id:012d}"


def _log(spark: SparkSession, root: str, schema: str) -> DataFrame:
    folders = child_tables(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def _latest(log: DataFrame, key: str) -> DataFrame:
    """Newest version of each key in an append-only log with a ``batch_id`` column."""
    values = [c for c in log.columns if c not in (key, "batch_id")]
    best = log.groupBy(key).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
    return best.select(key, *[F.col(f"_v.{c}").alias(c) for c in values])


def _append(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Add a batch's lines to the log under ``root``; return all lines of the orders in it that
    have arrived so far."""
    rows = batch.select(
        "order_id", "line_id", "user_id", "order_date",
        (F.col("amount") * F.col("unit_price")).alias("gross"), "total_basket",
        F.lit(batch_id).cast("long").alias("batch_id"),
    )
    new, _ = save_table(rows, _batch_folder(root, batch_id), resume=True)
    earlier = _log(batch.sparkSession, root, _LINES).filter(F.col("batch_id") < batch_id)
    # Order numbers mostly rise with time: files that hold none of this range are skipped.
    low, high = new.agg(F.min("order_id"), F.max("order_id")).first()
    earlier = earlier.filter(F.col("order_id").between(low, high))
    if batch_id == 0 or earlier.isEmpty():
        return new
    return new.unionByName(earlier.join(new.select("order_id").distinct(), "order_id", "left_semi"))


def _run(stream: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str):
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


_DAYS = "order_day date, daily_revenue double, batch_id bigint"
_CUSTOMERS = (
    "user_id bigint, last_order_date timestamp_ntz, orders bigint, net_spend double, "
    "batch_id bigint"
)


def _add(changes: DataFrame, root: str, schema: str, batch_id: int, totals: dict[str, Column]) -> None:
    """Write the new totals of the keys (the first column) that a batch changes. ``totals`` says how
    the rows of one key, earlier total and change, make up the new one."""
    key = changes.columns[0]
    log = _log(changes.sparkSession, root, schema).filter(F.col("batch_id") < batch_id)
    both = changes.withColumn("changed", F.lit(True)).unionByName(
        _latest(log, key).withColumn("changed", F.lit(False))
    )
    added = both.groupBy(key).agg(
        *(total.alias(name) for name, total in totals.items()), F.max("changed").alias("changed")
    ).filter("changed").drop("changed").withColumn("batch_id", F.lit(batch_id).cast("long"))
    save_table(added, _batch_folder(root, batch_id), resume=True)


def run_daily_revenue(lines: DataFrame, out_dir: str) -> None:
    """Keep net revenue per order day current under ``out_dir`` until the input is drained."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = changed_lines(_append(batch, batch_id, f"{out_dir}/orders"), batch_id)
        days = changed.filter(F.col("order_date").isNotNull()).groupBy(
            F.to_date("order_date").alias("order_day")
        ).agg(_difference().alias("daily_revenue"))
        _add(days, f"{out_dir}/days", _DAYS, batch_id, {"daily_revenue": F.sum("daily_revenue")})

    _run(lines, "append", sink, f"{out_dir}/_checkpoint")


def daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current net revenue per order day."""
    return _latest(_log(spark, f"{out_dir}/days", _DAYS), "order_day")


def run_customer_activity(lines: DataFrame, out_dir: str) -> None:
    """Keep each customer's last order time, order count and net spend current."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Guest and undated lines stay in the log: they count in their order's gross.
        changed = changed_lines(_append(batch, batch_id, f"{out_dir}/orders"), batch_id)
        orders = changed.filter(F.col("user_id").isNotNull() & F.col("order_date").isNotNull()).groupBy(
            "order_id", "user_id"
        ).agg(F.max("order_date").alias("last"), F.max("known").alias("known"), _difference().alias("net"))
        customers = orders.groupBy("user_id").agg(
            F.max("last").alias("last_order_date"),
            F.count_if(~F.col("known")).alias("orders"),
            F.sum("net").alias("net_spend"),
        )
        _add(customers, f"{out_dir}/customers", _CUSTOMERS, batch_id, {
            "last_order_date": F.max("last_order_date"), "orders": F.sum("orders"),
            "net_spend": F.sum("net_spend"),
        })

    _run(lines, "append", sink, f"{out_dir}/_checkpoint")


def customer_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(_log(spark, f"{out_dir}/customers", _CUSTOMERS), "user_id")


def run_export_validation(exports: DataFrame, out_dir: str) -> None:
    """Validate export records as they arrive: valid ones are appended as typed lines,
    failing ones to the quarantine with their reason."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = ex.with_checks(batch).persist()
        save_table(ex.valid_lines(checked), _batch_folder(f"{out_dir}/valid", batch_id), resume=True)
        save_table(ex.quarantined(checked), _batch_folder(f"{out_dir}/quarantine", batch_id), resume=True)
        checked.unpersist()

    _run(exports, "append", sink, f"{out_dir}/_checkpoint")


def export_validation_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per export batch: records, valid, quarantined and distinct valid lines. Records are
    counted once by ``export_row`` even if a batch was read twice."""
    valid = _log(spark, f"{out_dir}/valid", "export_row bigint, batch_no int, line_id bigint")
    bad = _log(spark, f"{out_dir}/quarantine", "export_row bigint, batch_no int")
    records = valid.select("export_row", "batch_no", F.lit(True).alias("ok"), "line_id").unionByName(
        bad.select("export_row", "batch_no", F.lit(False).alias("ok"),
                   F.lit(None).cast("long").alias("line_id"))
    ).dropDuplicates(["export_row"])
    return records.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("ok").alias("valid"),
        F.count_if(~F.col("ok")).alias("quarantined"),
        F.count_distinct("line_id").alias("distinct_lines"),
    )
