"""Sales reports by time period and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.functions.calendar import time_of_day
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.reports import inputs
from tillhouse.schema import (
    DIM_COUNTRY,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ADJUSTMENTS,
    FACT_FEES,
    FACT_SALES,
    TableSource,
)
from tillhouse.star.facts import sales_lines

YEAR_AGO_OFFSET_DAYS = 364

_BRIDGE_FEES = {"Shipping": "shipping", "Discount": "discounts", "Sample": "samples"}
_BRIDGE_STEPS = (
    "gross_sales",
    "returned_sales",
    *_BRIDGE_FEES.values(),
    "financial_fees",
    "write_offs",
)


def monthly_by_country(lines: DataFrame) -> DataFrame:
    """Compute net sales per country and month from cleaned invoice lines.

    Totals reconcile with the sales fact table. Surrogate keys map one-to-one to names, so rows
    can be aggregated before keys are assigned.
    """
    invoice_ts = F.col("invoice_ts")
    return (
        sales_lines(lines)
        .groupBy(
            "country_name",
            F.year(invoice_ts).alias("year"),
            F.month(invoice_ts).alias("month"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_cancelled").alias("cancelled_lines"),
            sum_money("total_amount").alias("net_amount"),
        )
    )


def calendar_rollup(warehouse: TableSource) -> DataFrame:
    """Roll up sales by month, quarter, year and all time, per country and overall (null)."""
    is_cancelled = F.col("is_cancelled")
    sales = warehouse.read(FACT_SALES)
    # Pre-aggregate to invoice level, since the eight grouping sets expand their input eightfold.
    invoices = (
        inputs.with_calendar(sales, warehouse, "year", "quarter", "month")
        .groupBy("invoice_no", "country_key", "year", "quarter", "month")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.when(~is_cancelled, F.col("total_amount"))).alias("gross"),
            F.sum(F.when(is_cancelled, F.col("total_amount"))).alias("returned"),
        )
    )
    enriched = lookup(
        invoices, warehouse.read(DIM_COUNTRY), "country_key", "inner", probe=sales
    )
    periods = ["year", "quarter", "month"]
    groupings = [
        periods[:depth] + geo for depth in range(4) for geo in ([], ["country_name"])
    ]
    level_cases = (F.when(F.grouping(name) == 0, name) for name in reversed(periods))
    level = F.coalesce(*level_cases, F.lit("all"))
    totals = enriched.groupingSets(groupings, *periods, "country_name").agg(
        level.alias("period_level"),
        F.sum("lines").alias("line_count"),
        F.count_distinct("invoice_no").alias("invoices"),
        sum_money("gross").alias("gross_amount"),
        sum_money("returned").alias("returned_amount"),
    )
    net_amount = F.col("gross_amount") + F.col("returned_amount")
    other_cols = totals.drop("period_level").columns
    return totals.select("period_level", *other_cols, net_amount.alias("net_amount"))


def daily_trend(warehouse: TableSource) -> DataFrame:
    """Compute daily net sales per country, with 7-day, year-to-date and prior-year totals.

    Every date in the date dimension is included. The windows run over daily aggregates, so even
    the high-volume domestic market has one row per day.
    """
    start_date, end_date = inputs.calendar_span(warehouse)
    country_dates = warehouse.read(DIM_COUNTRY).withColumn(
        "date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    )
    date_spine = country_dates.join(
        warehouse.read(DIM_DATE).select("date_key", "date"), "date"
    )
    daily_sales = (
        warehouse.read(FACT_SALES)
        .groupBy("country_key", "date_key")
        .agg(F.sum("total_amount").alias("amount"))
    )
    country_window = Window.partitionBy("country_key").orderBy(F.unix_date("date"))
    ytd_window = Window.partitionBy("country_key", F.year("date")).orderBy("date")
    year_ago_window = country_window.rangeBetween(
        -YEAR_AGO_OFFSET_DAYS, -YEAR_AGO_OFFSET_DAYS
    )
    return (
        date_spine.join(daily_sales, ["country_key", "date_key"], "left")
        .withColumn("net_amount", F.coalesce("amount", F.lit(0)).cast(MONEY_TOTAL_TYPE))
        .select(
            "country_name",
            "date",
            "net_amount",
            F.sum("net_amount")
            .over(country_window.rangeBetween(-6, 0))
            .alias("week_amount"),
            F.sum("net_amount").over(ytd_window).alias("year_to_date"),
            F.sum("net_amount").over(year_ago_window).alias("last_year_amount"),
        )
    )


def by_weekday_and_day_part(warehouse: TableSource) -> DataFrame:
    """Aggregate purchases by day of week and time of day.

    The daily average covers every occurrence of the weekday, including days without sales.
    """
    day_part = time_of_day(F.col("time_key")).alias("time_of_day")
    totals = (
        inputs.with_calendar(inputs.purchases(warehouse), warehouse, "day_of_week")
        .groupBy("day_of_week", day_part)
        .agg(
            F.count_distinct("invoice_no").alias("invoices"),
            F.count("*").alias("line_count"),
            sum_money("total_amount").alias("amount"),
        )
    )
    day_counts = (
        warehouse.read(DIM_DATE).groupBy("day_of_week").agg(F.count("*").alias("days"))
    )
    daily_average = F.col("amount").cast("double") / F.col("days")
    return totals.join(day_counts, "day_of_week").select(
        *totals.columns, daily_average.alias("amount_per_day")
    )


def top_products(warehouse: TableSource, places: int = 10) -> DataFrame:
    """Return the top `places` stocked products per country and month by sales net of returns.

    Spark also applies the rank limit before the shuffle, so each task sends only its local top N.
    """
    sales = warehouse.read(FACT_SALES)
    totals = (
        inputs.with_calendar(sales, warehouse, "year", "month")
        .groupBy("country_key", "year", "month", "product_key")
        .agg(
            F.sum("quantity").alias("net_quantity"),
            sum_money("total_amount").alias("net_amount"),
        )
    )
    rank_window = Window.partitionBy("country_key", "year", "month").orderBy(
        F.desc("net_amount"), "stock_code"
    )
    return (
        totals.join(inputs.stocked_products(warehouse), "product_key")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .join(warehouse.read(DIM_COUNTRY), "country_key")
        .select(
            "country_name",
            "year",
            "month",
            "place",
            "stock_code",
            "description",
            "net_quantity",
            "net_amount",
        )
    )


def revenue_bridge(warehouse: TableSource) -> DataFrame:
    """Reconcile gross sales to net revenue per calendar month via returns, fees and write-offs.

    Bad debts appear in both the sales and adjustments facts, but are counted only as write-offs.
    """
    # Stock codes are unique, so this array contains at most one key.
    bad_debt_keys = (
        warehouse.read(DIM_PRODUCT)
        .where(rules.is_bad_debt())
        .agg(F.collect_list("product_key"))
    )
    product_sales = warehouse.read(FACT_SALES).where(
        ~F.array_contains(bad_debt_keys.scalar(), F.col("product_key"))
    )
    sales_step = F.when(F.col("is_cancelled"), "returned_sales").otherwise(
        "gross_sales"
    )
    fee_steps = (
        F.when(F.col("fee_type") == name, step) for name, step in _BRIDGE_FEES.items()
    )
    entries = union_all(
        df.select("date_key", step.alias("step"), "total_amount")
        for df, step in (
            (product_sales, sales_step),
            (
                warehouse.read(FACT_FEES),
                F.coalesce(*fee_steps, F.lit("financial_fees")),
            ),
            (warehouse.read(FACT_ADJUSTMENTS), F.lit("write_offs")),
        )
    )
    daily = entries.groupBy("date_key", "step").agg(
        F.sum("total_amount").alias("amount")
    )
    steps = (
        sum_money("amount", where=F.col("step") == step).alias(step)
        for step in _BRIDGE_STEPS
    )
    return (
        warehouse.read(DIM_DATE)
        .join(daily, "date_key", "left")
        .groupBy("year", "month")
        .agg(*steps, sum_money("amount").alias("net_revenue"))
    )


def cross_border(warehouse: TableSource) -> DataFrame:
    """Aggregate known customers' sales by home country and transaction country."""
    sales = warehouse.read(FACT_SALES)
    invoices = sales.groupBy("customer_key", "country_key", "invoice_no").agg(
        F.sum("total_amount").alias("amount")
    )
    home_countries = inputs.known_customers(warehouse).select(
        "customer_key",
        F.coalesce("country_name", F.lit(rules.MISSING_NAME)).alias("home_country"),
    )
    sale_countries = warehouse.read(DIM_COUNTRY).withColumnRenamed(
        "country_name", "sale_country"
    )
    with_home_country = lookup(
        invoices, home_countries, "customer_key", "inner", probe=sales
    )
    home_country = F.col("home_country")
    is_cross_border = F.when(
        home_country != rules.MISSING_NAME, home_country != F.col("sale_country")
    )
    return (
        lookup(with_home_country, sale_countries, "country_key", "inner", probe=sales)
        .groupBy(
            "home_country", "sale_country", is_cross_border.alias("is_cross_border")
        )
        .agg(
            F.count_distinct("customer_key").alias("customers"),
            F.count_distinct("invoice_no").alias("invoices"),
            sum_money("amount").alias("net_amount"),
        )
    )
