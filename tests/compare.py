"""Helpers for inspecting Spark results and comparing them with reference SQL run on DuckDB."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import spark_partition_id

from tillroll.schema import FEEDS, TABLES

# DuckDB widens numeric types when summing, so compare only the type category and decimal scale.
_TYPE_CATEGORIES = {
    r"array<.*|.*\[\]": "list",
    r"int|integer|bigint|hugeint": "whole number",
    r"decimal\(\d+,": "decimal(",
    r"varchar": "string",
    r"timestamp_ntz": "timestamp",
}


def run_sql(
    sql: str, data_dir: Path | str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` on the tables in ``data_dir`` and return its (name, type) columns and rows."""
    with duckdb.connect() as connection:
        for table in (*TABLES, *FEEDS):
            path = Path(data_dir, f"{table.file_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.file_name} AS SELECT * FROM '{files}'"
            )
        cursor = connection.execute(sql)
        return [
            (name, str(dtype)) for name, dtype, *_ in cursor.description
        ], cursor.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that schema and rows match ``sql``, ignoring row order. Only floats get a tolerance."""
    columns, expected = run_sql(sql, data_dir)
    assert list(map(_normalize_column_type, df.dtypes)) == list(
        map(_normalize_column_type, columns)
    )
    actual, expected = [_normalize_value(row) for row in df.collect()], [
        _normalize_value(row) for row in expected
    ]

    count_diff = Counter(map(_mask_floats, actual))
    count_diff.subtract(map(_mask_floats, expected))
    unexpected = list(+count_diff)
    missing = list(-count_diff)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"

    expected_floats = {_mask_floats(row): _float_values(row) for row in expected}
    for row in actual:
        if _float_values(row) != expected_floats[_mask_floats(row)]:
            assert _float_values(row) == pytest.approx(
                expected_floats[_mask_floats(row)], rel=1e-8, abs=1e-9
            ), row


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(_normalize_value, rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect one column's values in sorted order, nulls first."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted plan. Capturing ``explain`` output is unsafe with concurrent tests."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows read by file scans, before filtering. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    row_metrics = (
        scans.apply(i).metrics().apply("numOutputRows") for i in range(scans.size())
    )
    return sum(metric.value() for metric in row_metrics)


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def _normalize_column_type(column: tuple[str, str]) -> tuple[str, str]:
    name, dtype = column
    for pattern, category in _TYPE_CATEGORIES.items():
        dtype = re.sub(f"^(?:{pattern})(?![a-z])", category, dtype.lower())
    return name, dtype


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, Row | list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def _mask_floats(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _float_values(row: tuple) -> list[float]:
    return [value for value in row if isinstance(value, float)]
