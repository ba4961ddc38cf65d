"""Readers for the three raw retail tables, with schema checks before any data is read.

Every reader takes the folder that holds the tables (one Parquet dataset per table) and
returns a lazy DataFrame; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES = "order_lines"
LINE_EXPORTS = "line_exports"
CARTS = "carts"

# Columns of the order-line feed and their Spark SQL types, in schema order.
ORDER_LINE_COLUMNS: dict[str, str] = {
    "line_id": "bigint",
    "order_id": "bigint",
    "line_no": "int",
    "user_id": "bigint",
    "order_date": "timestamp_ntz",
    "order_year": "int",
    "order_month": "int",
    "amount": "double",
    "unit_price": "double",
    "total_basket": "double",
    "category1": "string",
    "category2": "string",
    "category3": "string",
    "category4": "string",
    "branch_region": "string",
    "ingested_at": "timestamp_ntz",
}

# The raw export is all text apart from its bookkeeping columns.
LINE_EXPORT_COLUMNS: dict[str, str] = {
    "export_row": "bigint",
    "batch_no": "int",
    "exported_at": "timestamp_ntz",
    "line_ref": "string",
    "order_ref": "string",
    "customer_ref": "string",
    "Order_Date": "string",
    "qty": "string",
    "unit_price": "string",
    "basket_total": "string",
    "item": "string",
    "category_path": "string",
    "branch": "string",
}

CART_COLUMNS: dict[str, str] = {
    "cart_id": "bigint",
    "user_id": "bigint",
    "created_at": "timestamp_ntz",
    "items": "array<string>",
}


class SchemaError(ValueError):
    """A table lacks a required column or stores it with another type."""


def schema_of(columns: dict[str, str]) -> T.StructType:
    """The StructType for a column-name-to-SQL-type mapping."""
    return T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in columns.items()))


def check_columns(df: DataFrame, required: dict[str, str]) -> DataFrame:
    """Fail unless ``df`` has every required column with its type; extra columns pass.

    Only the schema is inspected, so this costs a footer read and no data scan.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [c for c in required if c not in actual]
    if missing:
        raise SchemaError(f"missing columns: {missing}")
    wrong = {c: (actual[c], t) for c, t in required.items() if actual[c] != t}
    if wrong:
        detail = ", ".join(f"{c} is {a}, expected {e}" for c, (a, e) in wrong.items())
        raise SchemaError(f"wrong column types: {detail}")
    return df


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw order-line feed as stored, copies included, after a schema check."""
    df = spark.read.parquet(table_path(tables_dir, ORDER_LINES))
    return check_columns(df, ORDER_LINE_COLUMNS)


def read_line_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy till export, read with its declared text schema; a column that the file
    lacks is an error, not a column of nulls."""
    path = table_path(tables_dir, LINE_EXPORTS)
    stored = spark.read.parquet(path).columns
    missing = [c for c in LINE_EXPORT_COLUMNS if c not in stored]
    if missing:
        raise SchemaError(f"missing columns: {missing}")
    return spark.read.schema(schema_of(LINE_EXPORT_COLUMNS)).parquet(path)


def read_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open shopping carts awaiting recommendations."""
    df = spark.read.parquet(table_path(tables_dir, CARTS))
    return check_columns(df, CART_COLUMNS)
