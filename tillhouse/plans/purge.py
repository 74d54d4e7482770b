"""Delete dimension members that no fact row references; referenced members are never deleted."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_units
from tillhouse.quality.constraints import key_usage, member_keys
from tillhouse.schema import (
    DIM_DATE,
    FACT_ADJUSTMENTS,
    FACT_FEES,
    FACT_SALES,
    KEYED_DIMENSIONS,
    Table,
    TableSource,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Draft

PURGEABLE_DIMENSIONS = (DIM_DATE, *KEYED_DIMENSIONS)

_REF_COUNT_COLUMNS = {
    FACT_SALES: "sales_refs",
    FACT_FEES: "fee_refs",
    FACT_ADJUSTMENTS: "adjustment_refs",
}


def member_usage(warehouse: TableSource) -> DataFrame:
    """Count each member's references per fact table; `is_deleted` flags unreferenced members."""
    ref_counts = (
        key_usage({fact: warehouse.read(fact) for fact in _REF_COUNT_COLUMNS})
        .groupBy("column_name", "value")
        .agg(
            *(
                sum_units("uses", where=F.col("table_name") == fact.name).alias(column)
                for fact, column in _REF_COUNT_COLUMNS.items()
            )
        )
    )
    count_cols = list(_REF_COUNT_COLUMNS.values())
    dim_names = (
        F.when(F.col("column_name") == table.key, table.name)
        for table in PURGEABLE_DIMENSIONS
    )
    members = member_keys(PURGEABLE_DIMENSIONS, warehouse)
    return (
        members.join(ref_counts, members.columns, "left")
        .fillna(0, count_cols)
        .select(
            F.coalesce(*dim_names).alias("dimension"),
            F.col("value").alias("member_key"),
            *count_cols,
            (F.greatest(*count_cols) == 0).alias("is_deleted"),
        )
    )


def purge_members(draft: Draft, warehouse: TableSource | None = None) -> DataFrame:
    """Rewrite the dimensions without their unreferenced members, and return `member_usage`.

    Reads from `warehouse`, which defaults to the draft itself.
    """
    warehouse = warehouse or draft
    usage = materialize(member_usage(warehouse))

    def purge_dimension(dimension: Table) -> None:
        unused = usage.where(
            (F.col("dimension") == dimension.name) & F.col("is_deleted")
        )
        keys = unused.select(F.col("member_key").alias(dimension.key))
        draft.replace(
            dimension, warehouse.read(dimension).join(keys, dimension.key, "left_anti")
        )

    run_concurrently(
        draft.spark,
        {table: partial(purge_dimension, table) for table in PURGEABLE_DIMENSIONS},
    )
    return usage
