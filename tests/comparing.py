"""Helpers for comparing a job's output with its DuckDB reference query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tests.building import TABLE_SCHEMAS


def run_sql(query: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the source tables present in `input_dir`."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(input_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return pa.table(connection.sql(query))


def assert_matches_sql(result: DataFrame, query: str, input_dir: str) -> None:
    """Assert that `result` has the query's columns, types and rows, ignoring row order, with a 1e-9 float tolerance."""
    actual, expected = result.toArrow(), run_sql(query, input_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"

    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        is_equal = pc.equal(left.is_null(), right.is_null()).to_numpy()
        if pa.types.is_floating(field.type):
            is_equal = is_equal & np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
            )
        else:
            is_equal = is_equal & pc.equal(left, right).fill_null(True).to_numpy()
        if not is_equal.all():
            row_idx = int(np.argmin(is_equal))
            actual_row = actual.slice(row_idx, 1).to_pylist()
            expected_row = expected.slice(row_idx, 1).to_pylist()
            raise AssertionError(
                f"{field.name} differs in {(~is_equal).sum()} rows: got {actual_row}, expected {expected_row}"
            )
