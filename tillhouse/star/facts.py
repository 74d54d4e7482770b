"""Route cleaned lines to the sales, fee and adjustment facts and give them their keys.

Routing looks at the four-place price, and money is rounded to cents last, so a line at 0.001 is
a sale stored at 0.00.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.functions.calendar import date_key
from tillhouse.functions.rules import DEFAULT_RULES, BusinessRules
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import fits_broadcast, lookup
from tillhouse.schema import (
    AMOUNT,
    DIM_COUNTRY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_TIME,
    FACT_ADJUSTMENTS,
    FACT_FEES,
    FACT_SALES,
    FACTS,
    KEYED_DIMENSIONS,
    PRICE,
    Table,
    TableSource,
)
from tillhouse.sources.scratch import materialize

# What a reader wants to see of each dimension beside a fact row.
_DIMENSION_ATTRIBUTES = {
    DIM_DATE: ("date",),
    DIM_TIME: ("time_of_day",),
    DIM_PRODUCT: ("stock_code", "description"),
    DIM_CUSTOMER: ("customer_id",),
    DIM_COUNTRY: ("country_name",),
}


def sales_lines(
    lines: DataFrame,
    stored_products: DataFrame | None = None,
    book: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Priced lines of physical products, returns included.

    Any code but a service code is physical, unless `stored_products` flags it otherwise.
    """
    priced = lines.where(rules.is_priced())
    is_physical = ~rules.is_service(book)
    if stored_products is not None:
        by_hand = stored_products.where(F.col("is_physical") != is_physical)
        # Written out so that their small size is known, and the lines need no shuffle.
        overrides = materialize(by_hand.select("stock_code", "is_physical"))
        priced = lookup(priced, overrides, "stock_code")
        is_physical = F.coalesce("is_physical", is_physical)
    sold = priced.where(is_physical).drop("is_physical")
    return _cast_monetary_columns(sold).withColumn(
        "is_cancelled", rules.is_cancellation()
    )


def fee_lines(lines: DataFrame, book: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Lines with a service code, at any price, with discounts made negative."""
    billed = _normalize_billed_values(lines.where(rules.is_service(book)), book)
    return billed.withColumn("fee_type", rules.fee_type(book))


def billed_lines(lines: DataFrame) -> DataFrame:
    """Sales and fees in one pass, with the quantities and amounts that their facts hold."""
    return _normalize_billed_values(
        lines.where(rules.is_priced() | rules.is_service()), DEFAULT_RULES
    )


def adjustment_lines(
    lines: DataFrame, book: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Free stock movements and bad debts, classified by their notes."""
    adjusted = _cast_monetary_columns(lines.where(rules.is_adjustment()))
    return adjusted.withColumn("adjustment_type", rules.adjustment_type(book))


def route(
    lines: DataFrame,
    fact: Table,
    stored_products: DataFrame | None = None,
    book: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """The lines that one fact takes; `stored_products` is as in `sales_lines`."""
    if fact == FACT_SALES:
        return sales_lines(lines, stored_products, book)
    return {FACT_FEES: fee_lines, FACT_ADJUSTMENTS: adjustment_lines}[fact](lines, book)


def _normalize_billed_values(lines: DataFrame, book: BusinessRules) -> DataFrame:
    sign = rules.billing_sign(book)
    signed = {name: F.col(name) * sign for name in ("quantity", "total_amount")}
    return _cast_monetary_columns(lines.withColumns(signed))


def _cast_monetary_columns(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "unit_price": F.col("unit_price").cast(PRICE),
            "total_amount": F.col("total_amount").cast(AMOUNT),
        }
    )


def read_key_mapping(warehouse: TableSource, dimension: Table) -> DataFrame:
    """Each member's natural and surrogate key, and a product's `is_physical`."""
    flags = ["is_physical"] if dimension == DIM_PRODUCT else []
    return warehouse.read(dimension).select(*dimension.unique_columns, *flags)


def with_surrogate_keys(
    lines: DataFrame,
    warehouse: TableSource,
    dimensions: Iterable[Table] = KEYED_DIMENSIONS,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add the lines' dimension keys, null for unknown members, and the product's `is_physical`.

    Date and time keys are computed, not looked up. `probe` is as in `lookup`.
    """
    keyed = lines
    probe = lines if probe is None else probe
    for dimension in dimensions:
        if dimension.natural_key:
            keys = read_key_mapping(warehouse, dimension)
            keyed = lookup(keyed, keys, dimension.natural_key, probe=probe)
    moment = F.col("invoice_ts")
    return keyed.withColumns({"date_key": date_key(moment), "time_key": F.hour(moment)})


def transaction_type(fact: Table) -> Column:
    """One word for what a fact row is: its fee or adjustment type, 'Return' or 'Sale'."""
    if fact == FACT_SALES:
        return F.when(F.col("is_cancelled"), "Return").otherwise("Sale")
    return F.col({FACT_FEES: "fee_type", FACT_ADJUSTMENTS: "adjustment_type"}[fact])


def build_ledger(facts: Mapping[Table, DataFrame], *extra: str) -> DataFrame:
    """Rows of several facts in one shape; adjustments have no customer or country."""
    stacked = union_all(_add_fact_labels(rows, fact) for fact, rows in facts.items())
    return stacked.select(
        "fact_table", "fact_key", *FACT_SALES.columns[1:-1], "kind", *extra
    )


def build_denormalized_ledger(warehouse: TableSource) -> DataFrame:
    """All fact rows, with their dimension keys replaced by what those stand for."""
    rows = stored = build_ledger({fact: warehouse.read(fact) for fact in FACTS})
    labels = {
        d: warehouse.read(d).select(d.key, *columns)
        for d, columns in _DIMENSION_ATTRIBUTES.items()
    }
    # Joins that shuffle come while the rows are narrow, and the long descriptions last of those.
    for dimension in sorted(
        labels, key=lambda d: (fits_broadcast(labels[d]), d == DIM_PRODUCT)
    ):
        rows = lookup(rows, labels[dimension], dimension.key, probe=stored)
    attributes = [
        column for columns in _DIMENSION_ATTRIBUTES.values() for column in columns
    ]
    return rows.select(
        "fact_table",
        "fact_key",
        "invoice_no",
        *attributes,
        "quantity",
        "unit_price",
        "total_amount",
        "kind",
    )


def _add_fact_labels(rows: DataFrame, fact: Table) -> DataFrame:
    labels = {"fact_table": F.lit(fact.name), "kind": transaction_type(fact)}
    return rows.withColumns(labels).withColumnRenamed(fact.key, "fact_key")
