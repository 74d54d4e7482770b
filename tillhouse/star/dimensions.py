"""Assign surrogate keys to new dimension members. An initial load extends an empty dimension.

Existing members keep their keys, and gaps in the key sequence are never filled.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.functions.rules import DEFAULT_RULES, BusinessRules
from tillhouse.operators.joins import fits_broadcast, split_by_bloom_filter
from tillhouse.operators.running import Slices, number_rows
from tillhouse.schema import (
    DIM_COUNTRY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_TIME,
    Table,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialized_with_count, materialized
from tillhouse.sources.store import Draft, Release
from tillhouse.star import members

_MEMBER_BUILDERS = {
    DIM_DATE: members.days,
    DIM_TIME: lambda lines: members.hours(lines.sparkSession),
    DIM_COUNTRY: members.countries,
    DIM_CUSTOMER: members.customers,
}
# Sort column for surrogate key assignment. Date and time keys are derived from their values.
_KEY_ORDER = {
    DIM_COUNTRY: "first_row",
    DIM_CUSTOMER: "customer_id",
    DIM_PRODUCT: "stock_code",
}


def get_max_key(release: Release, table: Table) -> int:
    """Return the table's maximum primary key, or 0 if it is empty."""
    if not release.folders_of(table):
        return 0
    cached_version, cached_key = release.notes.get(
        f"highest_key_of_{table.name}", (None, None)
    )
    if cached_version == release.version_of(table):
        return cached_key
    return release.read(table).agg(F.max(table.key)).first()[0] or 0


def record_max_key(draft: Draft, table: Table, max_key: int) -> None:
    """Cache the maximum key so `get_max_key` can skip its scan until the table changes."""
    draft.notes[f"highest_key_of_{table.name}"] = [draft.version_of(table), max_key]


def extend_dimensions(
    draft: Draft,
    dimensions: Iterable[Table],
    lines: DataFrame,
    book: BusinessRules = DEFAULT_RULES,
) -> dict[Table, int]:
    """Insert missing members for the cleaned lines and return the insert count per dimension."""
    builders = _MEMBER_BUILDERS | {DIM_PRODUCT: partial(members.products, book=book)}

    def extend_dimension(dimension: Table) -> int:
        return insert_missing_members(draft, dimension, builders[dimension](lines))

    return run_concurrently(
        draft.spark, {table: partial(extend_dimension, table) for table in dimensions}
    )


def prefilter_new_product_lines(
    lines: DataFrame, stored_products: DataFrame | None
) -> DataFrame:
    """Return all lines with a new stock code, possibly with a few false positives.

    Existing products keep their descriptions, so their lines need not be shuffled to count
    description frequencies. `lines` may be scanned twice.
    """
    if stored_products is None:
        return lines
    existing_codes_df = stored_products.select("stock_code")
    if fits_broadcast(existing_codes_df):
        return lines.join(F.broadcast(existing_codes_df), "stock_code", "left_anti")
    new_codes_df = (
        lines.select("stock_code")
        .distinct()
        .join(existing_codes_df, "stock_code", "left_anti")
    )
    return split_by_bloom_filter(lines, new_codes_df, ["stock_code"])[0]


def insert_missing_members(
    draft: Draft, dimension: Table, incoming_df: DataFrame
) -> int:
    """Append members not yet in the dimension and return their count. Skip the write if none."""
    join_key = dimension.natural_key or dimension.key
    missing_df = incoming_df.join(
        draft.read(dimension).select(join_key), join_key, "left_anti"
    )
    with materialized_with_count(missing_df) as (new_df, row_count):
        if row_count:
            draft.append(
                dimension, _assign_surrogate_keys(new_df, row_count, draft, dimension)
            )
    return row_count


def _assign_surrogate_keys(
    new_df: DataFrame, row_count: int, draft: Draft, dimension: Table
) -> DataFrame:
    if dimension not in _KEY_ORDER:
        return new_df
    slices = Slices.of(new_df, [], [_KEY_ORDER[dimension]], row_count)
    return number_rows(
        new_df, dimension.key, slices, after=get_max_key(draft, dimension)
    )


def upsert_products(draft: Draft, lines: DataFrame) -> None:
    """Insert new stock codes and update existing descriptions from the lines (SCD Type 1).

    An unknown or blank description never overwrites an existing one. Keys and flags are preserved.
    """
    with materialized(members.products(lines)) as incoming_df:
        described_df = incoming_df.where(
            ~F.col("description").isin(rules.UNKNOWN_DESCRIPTION, "")
        )
        joined_df = draft.read(DIM_PRODUCT).join(
            described_df.select("stock_code", F.col("description").alias("offered")),
            "stock_code",
            "left",
        )
        if not joined_df.where(F.col("offered") != F.col("description")).isEmpty():
            updated_df = joined_df.withColumn(
                "description", F.coalesce("offered", "description")
            )
            draft.replace(DIM_PRODUCT, updated_df)
        insert_missing_members(draft, DIM_PRODUCT, incoming_df)


def classify_product_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Label each product in `after_df` as inserted, updated or unchanged relative to `before_df`."""
    old_description = F.col("old")
    is_changed = old_description != F.col("description")
    action = (
        F.when(old_description.isNull(), "inserted")
        .when(is_changed, "updated")
        .otherwise("unchanged")
    )
    previous_df = before_df.select("product_key", F.col("description").alias("old"))
    return after_df.join(previous_df, "product_key", "left").select(
        *DIM_PRODUCT.columns,
        action.alias("action"),
        F.when(is_changed, old_description).alias("previous_description"),
    )


def flag_new_members(
    before_df: DataFrame, after_df: DataFrame, dimension: Table
) -> DataFrame:
    """Return the members in `after_df`, with `is_new` marking those missing from `before_df`."""
    existing_keys_df = before_df.select(dimension.key, F.lit(True).alias("known"))
    return after_df.join(existing_keys_df, dimension.key, "left").select(
        *dimension.columns, F.isnull("known").alias("is_new")
    )
