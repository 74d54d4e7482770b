"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import joins, running
from tillhouse.operators.frames import literal_rows
from tillhouse.star.cleaning import RAW_LINES

VALID_LINE = {
    "invoice_no": "1001",
    "stock_code": "A1",
    "description": "red mug",
    "quantity": "2",
    "invoice_date": "2/17/2023 9:05",
    "unit_price": "2.50",
    "customer_id": "420.0",
    "country": "Tessmark",
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
}


def create_raw_lines(
    spark: SparkSession, *overrides: Mapping, first_row: int = 1
) -> DataFrame:
    """Create one raw line per mapping, overriding the given fields of `VALID_LINE`."""
    lines = (
        {"src_row": src_row} | VALID_LINE | override
        for src_row, override in enumerate(overrides, first_row)
    )
    return literal_rows(spark, RAW_LINES.ddl, lines)


@contextmanager
def override_spark_conf(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def force_large_scale_paths(spark: SparkSession):
    """Force large-scale code paths on small inputs: slicing, salting and no auto-broadcast joins."""
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with pytest.MonkeyPatch.context() as patch, override_spark_conf(
        spark, no_broadcast_conf
    ):
        patch.setattr(running, "MIN_SLICE_ROWS", 3)
        patch.setattr(joins, "SAMPLE_FRACTION", 1.0)
        patch.setattr(joins, "MIN_SAMPLED_ROWS", 2)
        yield


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as sorted tuples, comparing floats last so rounding errors cannot reorder rows."""

    def sort_key(row: tuple):
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert rows match in any order: floats to nine significant digits, other values exactly."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert `df` has the same column names, types and rows as `sql` run in DuckDB on `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(type_), str(type_).lower()) for type_ in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        rows = expected.fetchall()
        assert rows, "an empty result would prove nothing"
        assert_same_rows(df.collect(), rows)


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as printed by `explain`."""
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, mode)
