"""Table profiling against its SQL statements on the sample tables and on odd rows."""

from __future__ import annotations

import pytest

from storelens.plans import profiling as q
from tests.compare import assert_same, duckdb_frame

CASES = [
    (q.profile_shape, q.PROFILE_SHAPE_SQL, None),
    (q.profile_columns, q.PROFILE_COLUMNS_SQL, ["position"]),
    (q.profile_describe, q.PROFILE_DESCRIBE_SQL, ["column_name"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, tables, query, sql, key):
    folder = f"{data_root}/{tables}"
    assert_same(query(spark, folder), duckdb_frame(folder, sql), key)
