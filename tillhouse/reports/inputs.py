"""Shared warehouse inputs for reports and models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.operators.joins import lookup
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    TableSource,
)


def purchases(warehouse: TableSource) -> DataFrame:
    """Return sales rows that are not cancelled and have a positive quantity."""
    return warehouse.read(FACT_SALES).where(rules.is_purchase())


def known_customers(warehouse: TableSource) -> DataFrame:
    """Return all customers except the placeholder for anonymous buyers."""
    return warehouse.read(DIM_CUSTOMER).where(
        F.col("customer_id") != rules.ANONYMOUS_CUSTOMER
    )


def stocked_products(warehouse: TableSource) -> DataFrame:
    """Return the physical products, excluding the bad debt code."""
    return warehouse.read(DIM_PRODUCT).where(rules.is_stocked())


def with_calendar(df: DataFrame, warehouse: TableSource, *fields: str) -> DataFrame:
    """Join `fields` from the date dimension on `date_key`, dropping unmatched rows."""
    return lookup(
        df, warehouse.read(DIM_DATE).select("date_key", *fields), "date_key", "inner"
    )


def known_purchases(warehouse: TableSource, *fields: str) -> DataFrame:
    """Return known customers' purchases, inner-joined to the calendar for `date` and `fields`."""
    all_purchases = purchases(warehouse)
    dated_purchases = with_calendar(all_purchases, warehouse, "date", *fields)
    customer_keys = known_customers(warehouse).select("customer_key")
    return lookup(
        dated_purchases, customer_keys, "customer_key", "left_semi", probe=all_purchases
    )


def purchases_with_age(warehouse: TableSource) -> DataFrame:
    """Return purchases on dates in the calendar, with `age` in days (0 on its last date)."""
    _, end_date = calendar_span(warehouse)
    dated_purchases = with_calendar(purchases(warehouse), warehouse, "date")
    return dated_purchases.withColumn("age", F.date_diff(F.lit(end_date), "date"))


def filter_known_customers(df: DataFrame, warehouse: TableSource) -> DataFrame:
    """Filter to known customers. Expects input already reduced to a few rows per customer."""
    return df.join(known_customers(warehouse), "customer_key", "left_semi")


def calendar_span(warehouse: TableSource) -> tuple[date, date]:
    """Return the calendar's first and last date, or the epoch if empty (no rows join anyway)."""
    start_date, end_date = (
        warehouse.read(DIM_DATE).agg(F.min("date"), F.max("date")).first()
    )
    return (start_date, end_date) if start_date else (date(1970, 1, 1),) * 2
