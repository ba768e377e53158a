"""Helpers for order-insensitive table comparison and running reference SQL queries in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakelens.queries.sql import statement


def run_reference_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(statement(query)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert equality ignoring row order. Doubles use a 1e-8 relative and absolute tolerance; other types are exact."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif isinstance(expected, list):
        rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(rows, actual.schema)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    for field, left, right in zip(
        actual.schema,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        assert left.is_null().equals(right.is_null()), field.name
        if field.type == pa.float64():
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-8,
                atol=1e-8,
                err_msg=field.name,
            )
        else:
            np.testing.assert_array_equal(
                left.to_numpy(), right.to_numpy(), err_msg=field.name
            )
