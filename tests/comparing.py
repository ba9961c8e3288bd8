"""Helpers for order-insensitive row comparison and for running reference SQL queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, root: str | Path) -> pa.Table:
    """Run a query in DuckDB, with a view for each ``<name>.parquet`` in ``root``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(root).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return conn.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    columns = [column.to_pylist() for column in _to_arrow(result).columns]
    return sorted_rows(zip(*columns, strict=True))


def sorted_rows(rows) -> list[tuple]:
    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(result: DataFrame | pa.Table, expected) -> None:
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""
    actual = collect_rows(result)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        is_equal = all(
            _values_equal(*values)
            for values in zip(actual_row, expected_row, strict=True)
        )
        assert is_equal, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, root: str | Path
) -> None:
    """Assert that the result has the same columns, types and rows as the reference query."""
    actual = _to_arrow(result)
    expected = run_sql(sql, root)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_rows_equal(actual, collect_rows(expected))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15)
    return actual == expected


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalise_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{normalise_type(data_type.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalise_type(field.type)) for field in table.schema]
