"""Set-based checks for the constraints that a database would enforce on insert.

Each check returns a `CheckResult` whose report has one row per checked column, including columns
without violations. Values are pre-aggregated before any shuffle or join, so even a heavily skewed
key is shuffled as one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.errors import ConstraintViolationError
from tillhouse.functions.numbers import overflows, sum_units
from tillhouse.operators.frames import literal_rows, union_all
from tillhouse.schema import DIMENSIONS, Table, TableSource

_CHECK_KEY = ("table_name", "column_name")


@dataclass(frozen=True)
class CheckResult:
    """The report of a constraint check and whether it allows publishing."""

    report: DataFrame

    @cached_property
    def findings(self) -> list[dict]:
        """The report rows with violations: at most one per column of the schema."""
        return [row.asDict() for row in self.report.collect() if row["violations"]]

    @property
    def may_publish(self) -> bool:
        return not self.findings


def check_nulls(tables: Mapping[Table, DataFrame]) -> CheckResult:
    """Count the nulls in every required column."""

    def count_nulls(table: Table, df: DataFrame) -> DataFrame:
        metrics = {
            field.name: [
                F.count("*").alias("rows_checked"),
                (F.count("*") - F.count(field.name)).alias("violations"),
            ]
            for field in table.fields
            if field.required
        }
        return _aggregate_per_column(table, df, metrics)

    return CheckResult(
        union_all(count_nulls(table, df) for table, df in tables.items())
    )


def has_required_null(table: Table) -> Column:
    """Return a condition that is true when any required column is null."""
    return F.expr(
        " OR ".join(f"{field.name} IS NULL" for field in table.fields if field.required)
    )


def domain_violation_conditions(table: Table, df: DataFrame) -> dict[str, Column]:
    """Return a violation condition for each column that could exceed its length or range."""
    conditions = {}
    for field in table.fields:
        if field.max_length:
            conditions[field.name] = F.length(field.name) > field.max_length
        elif df.schema[field.name].dataType.simpleString() != field.type:
            conditions[field.name] = overflows(F.col(field.name), field.type)
    return conditions


def check_domains(tables: Mapping[Table, DataFrame]) -> CheckResult:
    """Count strings that exceed the maximum length and numbers that overflow the target type."""
    reports = []
    for table, df in tables.items():
        metrics = {
            name: [
                F.count(name).alias("values_checked"),
                F.count_if(condition).alias("violations"),
            ]
            for name, condition in domain_violation_conditions(table, df).items()
        }
        if metrics:
            reports.append(_aggregate_per_column(table, df, metrics))
    return CheckResult(union_all(reports))


def check_uniqueness(tables: Mapping[Table, DataFrame]) -> CheckResult:
    """Count duplicate primary and natural key values."""
    keys = [(table, column) for table in tables for column in table.unique_columns]

    def select_key_values(table: Table, column: str) -> DataFrame:
        value_column = "text" if table.types[column] == "string" else "number"
        non_null = tables[table].where(F.isnotnull(column))
        return non_null.select(
            *_label_columns(table, column), F.col(column).alias(value_column)
        )

    key_values = union_all(select_key_values(*key) for key in keys)
    value_counts = key_values.groupBy(*key_values.columns).agg(
        F.count("*").alias("copies")
    )
    is_duplicate = F.col("copies") > 1
    return CheckResult(
        _group_by_checked_column(value_counts, keys).agg(
            F.count_if(is_duplicate).alias("repeated_values"),
            sum_units("copies", where=is_duplicate).alias("violations"),
            F.coalesce(F.max("copies"), F.lit(0)).alias("max_copies"),
        )
    )


def key_usage(facts: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the rows (`uses`) per non-null foreign key `value` in each fact table."""

    def unpivot_foreign_keys(fact: Table, df: DataFrame) -> DataFrame:
        keys = df.select(
            *(F.col(table.key).cast("bigint") for table in fact.dimensions)
        )
        unpivoted = keys.unpivot([], None, "column_name", "value")
        return unpivoted.where(F.isnotnull("value")).withColumn(
            "table_name", F.lit(fact.name)
        )

    key_values = union_all(unpivot_foreign_keys(fact, df) for fact, df in facts.items())
    return key_values.groupBy(*_CHECK_KEY, "value").agg(F.count("*").alias("uses"))


def member_keys(dimensions: Iterable[Table], warehouse: TableSource) -> DataFrame:
    """Return each dimension key `value` with the foreign key `column_name` that references it."""
    return union_all(
        warehouse.read(table).select(
            F.lit(table.key).alias("column_name"),
            F.col(table.key).cast("bigint").alias("value"),
        )
        for table in dimensions
    )


def check_orphans(
    facts: Mapping[Table, DataFrame], warehouse: TableSource
) -> CheckResult:
    """Count the fact rows whose foreign key has no match in the warehouse's dimension."""
    keys = [(fact, dimension.key) for fact in facts for dimension in fact.dimensions]
    referenced = [
        table for table in DIMENSIONS if any(table in fact.dimensions for fact in facts)
    ]
    dimension_keys = member_keys(referenced, warehouse).distinct()
    orphans = key_usage(facts).join(dimension_keys, dimension_keys.columns, "left_anti")
    return CheckResult(
        _group_by_checked_column(orphans, keys).agg(
            sum_units("uses").alias("violations"),
            F.count("value").alias("orphan_keys"),
            F.min("value").alias("lowest_orphan"),
        )
    )


def enforce_constraints(
    warehouse: TableSource, new_facts: Mapping[Table, DataFrame]
) -> None:
    """Raise `ConstraintViolationError` unless the dimensions and new fact rows pass all checks.

    Previously loaded fact rows are not rescanned, because new keys start above the existing ones.
    The four detailed reports are computed only if a cheaper combined check fails.
    """
    tables = {table: warehouse.read(table) for table in DIMENSIONS} | dict(new_facts)
    if _passes_fast_check(tables):
        return
    results = {
        "not_null": check_nulls(tables),
        "domain": check_domains(tables),
        "unique": check_uniqueness(tables),
        "foreign_key": check_orphans(new_facts, warehouse),
    }
    findings = [
        {"rule": rule} | row
        for rule, result in results.items()
        for row in result.findings
    ]
    if findings:
        raise ConstraintViolationError(findings)


def _passes_fast_check(tables: Mapping[Table, DataFrame]) -> bool:
    """Check all constraints with one scan per table and one small shuffle; misses no violations.

    Keys are encoded as bitmaps: each row sets a `claim` bit per unique key and a `demand` bit per
    foreign key. Each word covers 64 consecutive keys, so dense keys compress 64x before the
    shuffle. A word is valid if its `claim` bits are all distinct and include every `demand` bit.
    """
    key_bitmap = F.coalesce(F.bit_or("claim"), F.lit(0))
    by_word = union_all(_key_bits(*entry) for entry in tables.items()).groupBy(
        "space", "word"
    )
    violation_flags = by_word.agg(
        (
            F.bool_or("is_unfit")
            | (F.count("claim") > F.bit_count(key_bitmap))
            | (F.bit_or("demand").bitwiseOR(key_bitmap) != key_bitmap)
        ).alias("doubt")
    )
    return violation_flags.where("doubt").count() == 0


def _key_bits(table: Table, df: DataFrame) -> DataFrame:
    def encode_key(column: str, is_unique_key: bool) -> Column:
        key = (
            f"xxhash64({column})"
            if table.types[column] == "string"
            else f"bigint({column})"
        )
        bit = f"shiftleft(1L, int({key} & 63))"
        null = "bigint(NULL)"
        unique_bit, foreign_bit = (bit, null) if is_unique_key else (null, bit)
        return F.expr(
            f"struct(xxhash64('{column}') AS space, shiftright({key}, 6) AS word,"
            f" {unique_bit} AS claim, {foreign_bit} AS demand)"
        )

    unique = [encode_key(column, True) for column in table.unique_columns]
    foreign = [encode_key(dimension.key, False) for dimension in table.dimensions]
    is_invalid = reduce(
        or_, domain_violation_conditions(table, df).values(), has_required_null(table)
    )
    return df.select(
        is_invalid.alias("is_unfit"), F.array(*unique, *foreign).alias("keys")
    ).select("is_unfit", F.inline_outer("keys"))


def _label_columns(table: Table, column: str) -> list[Column]:
    return [F.lit(table.name).alias("table_name"), F.lit(column).alias("column_name")]


def _aggregate_per_column(
    table: Table, df: DataFrame, metrics: Mapping[str, list[Column]]
) -> DataFrame:
    """Compute the metrics of all columns in one pass and return one row per column."""
    entries = [
        F.struct(*_label_columns(table, column), *aggs)
        for column, aggs in metrics.items()
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def _group_by_checked_column(
    df: DataFrame, keys: list[tuple[Table, str]]
) -> GroupedData:
    """Group by checked column, adding placeholder rows so that columns with no rows appear too."""
    labels = [dict(zip(_CHECK_KEY, (table.name, column))) for table, column in keys]
    placeholders = literal_rows(
        df.sparkSession, "table_name string, column_name string", labels
    )
    return union_all([df, placeholders]).groupBy(*_CHECK_KEY)
