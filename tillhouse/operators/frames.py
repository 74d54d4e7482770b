"""General-purpose DataFrame helpers."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import MissingColumnsError
from tillhouse.schema import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_rows(spark: SparkSession, ddl: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a small DataFrame of report or label rows without starting a Python worker."""
    rows_json = json.dumps(list(rows), default=str)
    values = F.from_json(
        F.lit(rows_json), f"array<struct<{ddl}>>", {"mode": "FAILFAST"}
    )
    df = spark.range(1, numPartitions=1).select(F.inline(values))
    return df.limit(0) if rows_json == "[]" else df


def literal_numbers(numbers: Iterable[int]) -> Column:
    """Build a large constant integer array from a single literal rather than one per element."""
    return F.from_json(
        F.lit(json.dumps([int(number) for number in numbers])), "array<bigint>"
    )


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of `column` over all rows, or 0 if there are none."""
    return df.agg(F.sum(column)).first()[0] or 0


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select, reorder and cast columns to match the table's schema.

    A missing column gets its default, or null if it is optional; existing nulls are preserved.
    Raises `MissingColumnsError` if a required column is missing and has no default.
    """
    input_types = {field.name: field.dataType.simpleString() for field in df.schema}
    missing_fields = [field for field in table.fields if field.name not in input_types]
    missing_required = [
        field.name
        for field in missing_fields
        if field.required and field.default is None
    ]
    if missing_required:
        raise MissingColumnsError(f"{table.name} needs {', '.join(missing_required)}")
    defaults = {field.name: F.lit(field.default) for field in missing_fields}
    casts = {
        name: defaults.get(name, F.col(name)).cast(data_type)
        for name, data_type in table.types.items()
        if input_types.get(name) != data_type
    }
    return df.withColumns(casts).select(*table.columns)


def repartition_small_scan(
    scan: DataFrame, key: str, run_length: int = 128, task_rows: int | None = None
) -> DataFrame:
    """Repartition a file scan if it has fewer splits than there are cores.

    Runs of adjacent keys share a partition, which keeps partial aggregation effective. Splits are
    sized in bytes, so for expensive rows set `task_rows` to also require a task per that many rows.
    """
    num_partitions = scan.sparkSession.sparkContext.defaultParallelism
    if task_rows:
        num_partitions = max(num_partitions, math.ceil(scan.count() / task_rows))
    if scan.rdd.getNumPartitions() >= num_partitions:
        return scan
    return scan.repartition(num_partitions, F.expr(f"{key} div {run_length}"))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns for a `select` in a generator that blocks predicate pushdown.

    Catalyst inlines a projection's expressions into every filter it pushes below it, which
    repeats expensive parsing many times per row. It does not push filters below a generator, which
    also starts a new codegen method, keeping each method small enough for the JVM to compile.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
