"""Export ingestion, quarantine, date normalisation and the merge into the line table,
against their SQL statements on the sample tables and on tables with odd rows."""

from __future__ import annotations

import pytest

from storelens.plans import exports as q
from tests.compare import assert_same, duckdb_frame

CASES = [
    (q.ingest_line_exports, q.INGEST_LINE_EXPORTS_SQL, ["export_row"]),
    (q.quarantine_line_exports, q.QUARANTINE_LINE_EXPORTS_SQL, ["export_row"]),
    (q.normalize_export_dates, q.NORMALIZE_EXPORT_DATES_SQL, ["export_row"]),
    (q.upsert_export_lines, q.UPSERT_EXPORT_LINES_SQL, ["line_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, tables, query, sql, key):
    folder = f"{data_root}/{tables}"
    assert_same(query(spark, folder), duckdb_frame(folder, sql), key)
