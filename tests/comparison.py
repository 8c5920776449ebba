"""Order-insensitive assertions that compare Spark results with DuckDB results or literal rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TOLERANCE = 1e-9

Rows = DataFrame | pa.Table


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: Rows, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the query output."""
    assert_same_rows(result, run_sql(sql, data_dir))


def assert_same_rows(actual: Rows, expected: Rows | Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance."""
    actual = _to_arrow(actual)
    if not isinstance(expected, Rows):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, actual.schema)
    actual, expected = _sort_table(actual), _sort_table(_to_arrow(expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_column, expected_column in zip(
        actual.columns, expected.columns, strict=True
    ):
        mismatches = np.flatnonzero(~_compare_values(actual_column, expected_column))[
            :3
        ]
        examples = [table.take(mismatches).to_pylist() for table in (actual, expected)]
        assert not len(mismatches), "{} != {}".format(*examples)


def _to_arrow(rows: Rows) -> pa.Table:
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, so that rounding error cannot reorder the rows."""
    exact = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    # An irrational offset moves simple fractions away from rounding boundaries.
    rounded = [
        pc.round(pc.add(column, math.pi), 7)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {str(index): column for index, column in enumerate(exact + rounded)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _compare_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return nulls_match & np.isclose(
            actual, expected, TOLERANCE, TOLERANCE, equal_nan=True
        )
    return nulls_match & pc.equal(actual, expected).fill_null(True).to_numpy()
