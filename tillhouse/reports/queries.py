"""Report entry points that read a data folder's warehouse snapshot or raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import customers, invoices, products, sales, sketches
from tillhouse.sources.data_folder import DataFolder
from tillhouse.sources.store import Store
from tillhouse.star.queries import clean_invoice_lines


def monthly_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net sales per country from the raw export."""
    return sales.monthly_by_country(clean_invoice_lines(spark, data_dir))


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by month, quarter, year and all time, per country and overall."""
    return sales.calendar_rollup(DataFolder(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily net sales per country, with trailing and prior-year totals."""
    return sales.daily_trend(DataFolder(spark, data_dir))


def sales_by_weekday_and_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by day of week and time of day."""
    return sales.by_weekday_and_day_part(DataFolder(spark, data_dir))


def top_products_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net sales for each country and month."""
    return sales.top_products(DataFolder(spark, data_dir))


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly gross sales to net revenue across all three fact tables."""
    return sales.revenue_bridge(DataFolder(spark, data_dir))


def cross_border_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer home country and transaction country."""
    return sales.cross_border(DataFolder(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each invoice's totals for goods, shipping, discounts and other fees."""
    return invoices.compute_invoice_totals(DataFolder(spark, data_dir))


def allocate_fees_to_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each invoice's fees across its sales lines."""
    return invoices.allocate_fees(DataFolder(spark, data_dir))


def match_returns_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each returned unit to an earlier purchase, if one exists."""
    return invoices.match_returns(DataFolder(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stocked products by net sales and assign ABC classes."""
    return products.abc_classes(DataFolder(spark, data_dir))


def product_return_and_loss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's returned and lost units as fractions of its units sold."""
    return products.return_and_loss_rates(DataFolder(spark, data_dir))


def value_inventory_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each zero-priced stock adjustment at the last sale price as of the adjustment."""
    return products.value_adjustments(DataFolder(spark, data_dir))


def product_stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily stock movement and its running total per product."""
    return products.stock_movements(DataFolder(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's list price history from its sales."""
    return products.price_history(DataFolder(spark, data_dir))


def sales_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced at least five times above or below the product's median."""
    return products.price_outliers(DataFolder(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each known buyer on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(DataFolder(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention for cohorts defined by month of first purchase."""
    return customers.cohort_retention(DataFolder(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers per day and over rolling 30-day and 365-day windows."""
    return customers.rolling_active(DataFolder(spark, data_dir))


def customer_running_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's invoice lines with a chronological running total billed."""
    return customers.running_statement(DataFolder(spark, data_dir))


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an effective-dated history of each customer's order country from the raw export."""
    return customers.country_history(clean_invoice_lines(spark, data_dir))


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish buyer sketches to the store at `output`, then estimate distinct buyers from them."""
    table = sketches.BUYER_SKETCHES
    monthly = sketches.buyer_sketches(DataFolder(spark, data_dir))
    return sketches.estimate_distinct_buyers(
        Store.at(spark, output).publish({table: monthly}).read(table)
    )


def approx_invoice_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order value percentiles per country."""
    return sketches.order_value_quantiles(DataFolder(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers and stock codes appear on at least 0.5% of the export's lines."""
    return sketches.find_heavy_hitters(
        clean_invoice_lines(spark, data_dir), ("customer_id", "stock_code")
    )


def sales_price_volume_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's year-over-year change into price, volume and range effects."""
    return products.price_volume_effects(DataFolder(spark, data_dir))
