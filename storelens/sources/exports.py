"""Parsing and validation of the legacy till export (all fields are text).

Every text field is trimmed first. Each record is checked against the rules below in
order; the first failure is its quarantine reason. Valid records become typed order lines.
All checks are regular expressions and built-in casts, so they run inside whole-stage
codegen; only the Unicode normalisation of store names needs a vectorised Python helper.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quarantine reasons, in the order the rules are checked.
REASONS = [
    "bad_line_ref", "bad_order_ref", "bad_customer_ref", "bad_order_date", "bad_qty",
    "bad_unit_price", "bad_basket_total", "missing_item",
]

TEXT_FIELDS = [
    "line_ref", "order_ref", "customer_ref", "Order_Date", "qty", "unit_price",
    "basket_total", "item", "category_path", "branch",
]

ID_PATTERN = r"^[0-9]{1,18}$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Accepted date forms: YYYY-MM-DD HH:MM:SS, YYYY-MM-DDTHH:MM:SS, or YYYY-MM-DD (midnight).
DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9]))?$"


def trim_text(c: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_iso_time(text: Column) -> Column:
    """The calendar time written in ``text`` (already trimmed), or null when the text is
    not one of the accepted forms or names an impossible date or time."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, DATE_PATTERN, i)

    has_time = part(4) != ""
    made = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        F.when(has_time, part(4).cast("int")).otherwise(F.lit(0)),
        F.when(has_time, part(5).cast("int")).otherwise(F.lit(0)),
        F.when(has_time, part(6).cast("decimal(8,6)")).otherwise(F.lit(0).cast("decimal(8,6)")),
    )
    return F.when(text.rlike(DATE_PATTERN), made)


def _nfc_batch(text: pd.Series) -> pd.Series:
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def nfc(text: Column) -> Column:
    """Unicode NFC form of each value, through an Arrow-batched pandas UDF (Spark SQL has
    no normalisation function). The UDF is created on use, once a session exists."""
    return F.pandas_udf(_nfc_batch, "string")(text)


def _number(field: str) -> Column:
    text = F.col(f"t_{field}")
    return F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))


def _ok_id(field: str) -> Column:
    return F.coalesce(F.col(f"t_{field}").rlike(ID_PATTERN), F.lit(False))


def with_checks(exports: DataFrame) -> DataFrame:
    """The export with trimmed fields (``t_…``), parsed values and a ``reason`` column that
    is null for valid records."""
    t = exports.select(
        "*", *[trim_text(F.col(f)).alias(f"t_{f}") for f in TEXT_FIELDS]
    )
    t = t.withColumn("_date", parse_iso_time(F.col("t_Order_Date")))
    t = t.withColumn("_qty", _number("qty"))
    t = t.withColumn("_price", _number("unit_price"))
    t = t.withColumn("_total", _number("basket_total"))
    checks = [
        _ok_id("line_ref"),
        _ok_id("order_ref"),
        F.col("t_customer_ref").isNull() | _ok_id("customer_ref"),
        F.col("_date").isNotNull(),
        F.coalesce(F.col("_qty") > 0, F.lit(False)),
        F.coalesce(F.col("_price") >= 0, F.lit(False)),
        F.coalesce(F.col("_total") >= 0, F.lit(False)),
        F.coalesce(F.length("t_item") > 0, F.lit(False)),
    ]
    reason = F.lit(None).cast("string")
    for check, name in reversed(list(zip(checks, REASONS))):
        reason = F.when(~check, F.lit(name)).otherwise(reason)
    return t.withColumn("reason", reason)


def _category_parts(path: Column) -> list[Column]:
    parts = F.transform(F.split(path, ">"), lambda p: trim_text(p))
    whole = (F.size(parts) == 3) & F.forall(parts, lambda p: F.length(p) > 0)
    return [F.when(whole, parts[i]) for i in range(3)]


def valid_lines(checked: DataFrame) -> DataFrame:
    """Typed order lines from the valid records, one row per record."""
    ok = checked.filter(F.col("reason").isNull())
    c1, c2, c3 = _category_parts(F.col("t_category_path"))
    branch = F.col("t_branch")
    return ok.select(
        "export_row", "batch_no", "exported_at",
        F.col("t_line_ref").cast("long").alias("line_id"),
        F.col("t_order_ref").cast("long").alias("order_id"),
        F.col("t_customer_ref").cast("long").alias("user_id"),
        F.col("_date").alias("order_date"),
        F.year("_date").alias("order_year"),
        F.month("_date").alias("order_month"),
        F.col("_qty").alias("amount"),
        F.col("_price").alias("unit_price"),
        F.col("_total").alias("total_basket"),
        c1.alias("category1"), c2.alias("category2"), c3.alias("category3"),
        F.lower("t_item").alias("category4"),
        F.when(F.length(branch) > 0, nfc(branch)).alias("branch_region"),
    )


def quarantined(checked: DataFrame) -> DataFrame:
    """Failing records with their first broken rule and their raw fields unchanged."""
    return checked.filter(F.col("reason").isNotNull()).select(
        "export_row", "batch_no", "reason", "line_ref", "order_ref", "customer_ref",
        "Order_Date", "qty", "unit_price", "basket_total", "item",
    )


def date_column(df: DataFrame) -> str:
    """The first column, in schema order, whose lower-cased name contains 'date'."""
    for name in df.columns:
        if "date" in name.lower():
            return name
    raise ValueError("no column name contains 'date'")
