"""Product, inventory and pricing reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money, sum_units
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import accumulate, running_count, running_sum
from tillhouse.operators.sequences import as_of_join
from tillhouse.reports import inputs
from tillhouse.schema import (
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ADJUSTMENTS,
    FACT_SALES,
    TableSource,
)
from tillhouse.sources.scratch import materialize

# Cumulative sales thresholds, in percent. A product gets the first class whose threshold
# exceeds the cumulative share of all higher-ranked products.
ABC_SHARES = {"A": 80, "B": 95}
LOSS_TYPES = ("Damaged", "Lost", "Destroyed")


def price_volume_effects(warehouse: TableSource) -> DataFrame:
    """Decompose each product's year-over-year change in monthly sales into three effects.

    The volume effect is the change in units at the prior-year price, and the price effect is the
    remainder. If a product sold in only one of the two months, the whole change is a range
    (assortment) effect. The effects sum exactly to the total change.
    """
    month_keys = ["year", "month"]
    group_keys = ["year", "month", "product_key"]
    monthly_sales = (
        inputs.with_calendar(inputs.purchases(warehouse), warehouse, *month_keys)
        .groupBy(*group_keys)
        .agg(F.sum("quantity").alias("bought"), F.sum("total_amount").alias("paid"))
        .join(inputs.stocked_products(warehouse), "product_key", "left_semi")
        .withColumn("years_on", F.explode(F.lit([0, 1])))
        .withColumn("year", F.col("year") + F.col("years_on"))
    )
    months = warehouse.read(DIM_DATE).select(*month_keys)
    comparable_months = months.intersect(months.withColumn("year", F.col("year") + 1))
    is_prior = F.col("years_on") == 1
    measures = {
        "units": sum_units("bought", ~is_prior),
        "prior_units": sum_units("bought", is_prior),
        "amount": sum_money("paid", ~is_prior),
        "prior_amount": sum_money("paid", is_prior),
    }
    yoy_sales = monthly_sales.join(comparable_months, month_keys, "left_semi").groupBy(
        *group_keys
    )
    yoy_sales = yoy_sales.agg(
        *(measure.alias(name) for name, measure in measures.items())
    )

    units, prior_units, amount, prior_amount = map(F.col, measures)
    in_both = (units > 0) & (prior_units > 0)
    change = amount - prior_amount
    # Decimal division rounds early, so first truncate the quotient exactly to tenths of a cent.
    numerator = ((units - prior_units) * prior_amount * 1000).cast("decimal(38,0)")
    change_at_prior_price = (numerator - numerator % prior_units) / prior_units / 1000
    volume = F.when(in_both, change_at_prior_price).otherwise(0).cast(MONEY_TOTAL_TYPE)
    return yoy_sales.withColumns(
        {
            "volume_effect": volume,
            "price_effect": F.when(in_both, change - volume)
            .otherwise(0)
            .cast(MONEY_TOTAL_TYPE),
            "range_effect": F.when(in_both, 0).otherwise(change).cast(MONEY_TOTAL_TYPE),
        }
    )


def abc_classes(warehouse: TableSource) -> DataFrame:
    """Rank all stocked products by net sales and assign ABC classes by cumulative share."""
    sales = (
        warehouse.read(FACT_SALES)
        .groupBy("product_key")
        .agg(F.sum("total_amount").alias("net"))
    )
    products = materialize(
        inputs.stocked_products(warehouse)
        .join(sales, "product_key", "left")
        .select("product_key", "stock_code", F.coalesce("net", F.lit(0)).alias("net"))
    )
    contribution = F.greatest("net", F.lit(0))
    row_count, total_sales = products.agg(F.count("*"), F.sum(contribution)).first()
    measures = {"place": running_count(), "running": running_sum(contribution)}
    ranked = accumulate(
        products, [], [-F.col("net"), "stock_code"], measures, row_count
    )
    preceding_total = F.col("running") - contribution
    cutoffs = {
        name: F.lit(total_sales) * percent for name, percent in ABC_SHARES.items()
    }
    classes = (
        F.when(preceding_total * 100 < cutoff, name) for name, cutoff in cutoffs.items()
    )
    return ranked.select(
        "product_key",
        "stock_code",
        F.col("net").cast(MONEY_TOTAL_TYPE).alias("net_amount"),
        "place",
        F.col("running").cast(MONEY_TOTAL_TYPE).alias("running_amount"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def return_and_loss_rates(warehouse: TableSource) -> DataFrame:
    """Compute each product's returned and lost units as fractions of its units sold."""
    is_loss = (F.col("quantity") < 0) & F.col("adjustment_type").isin(*LOSS_TYPES)
    unit_totals = (
        _movements(warehouse)
        .groupBy("product_key")
        .agg(
            sum_units(_absolute_quantity(), rules.is_purchase()).alias("sold_units"),
            sum_units(_absolute_quantity(), rules.is_return()).alias("returned_units"),
            sum_units(_absolute_quantity(), is_loss).alias("lost_units"),
        )
    )
    stock_codes = warehouse.read(DIM_PRODUCT).select("product_key", "stock_code")
    return stock_codes.join(unit_totals, "product_key").withColumns(
        {
            "return_rate": F.try_divide("returned_units", "sold_units"),
            "loss_rate": F.try_divide("lost_units", "sold_units"),
        }
    )


def stock_movements(warehouse: TableSource) -> DataFrame:
    """Compute each stocked product's daily stock movement and running total, starting at zero.

    The window runs over daily aggregates, so even a high-volume product has one row per day.
    """
    quantity = F.col("quantity")
    is_sale = F.isnull("adjustment_type")
    daily = (
        _movements(warehouse)
        .groupBy("product_key", "date_key")
        .agg(
            sum_units(_absolute_quantity(), is_sale & (quantity > 0)).alias(
                "units_out"
            ),
            sum_units(_absolute_quantity(), is_sale & (quantity < 0)).alias(
                "units_back"
            ),
            sum_units(quantity, ~is_sale).alias("units_adjusted"),
        )
    )
    product_window = Window.partitionBy("product_key").orderBy("date_key")
    net_movement = F.col("units_back") + F.col("units_adjusted") - F.col("units_out")
    return daily.join(
        inputs.stocked_products(warehouse), "product_key", "left_semi"
    ).withColumns(
        {
            "net_movement": net_movement,
            "running_movement": F.sum(net_movement).over(product_window),
        }
    )


def _movements(warehouse: TableSource) -> DataFrame:
    return union_all([warehouse.read(FACT_SALES), warehouse.read(FACT_ADJUSTMENTS)])


def _absolute_quantity() -> Column:
    return F.abs(F.col("quantity").cast("bigint"))


def value_adjustments(warehouse: TableSource) -> DataFrame:
    """Value each zero-priced stock adjustment at its product's last sale price as of that hour."""
    time_cols = ("date_key", "time_key")
    cols = ("adj_key", "product_key", "adjustment_type", "quantity")
    unpriced = (
        warehouse.read(FACT_ADJUSTMENTS)
        .where(F.col("unit_price") == 0)
        .select(*cols, *time_cols)
    )
    priced = inputs.purchases(warehouse).where(rules.is_priced())
    prices = lookup(
        priced, unpriced.select("product_key").distinct(), "product_key", "left_semi"
    )
    history = prices.select("product_key", *time_cols, "sales_key", "unit_price")
    return as_of_join(unpriced, history, ["product_key"], time_cols, "sale").select(
        *cols,
        F.col("sale.sales_key").alias("price_sales_key"),
        F.col("sale.unit_price").alias("last_price"),
        (F.col("quantity") * F.col("sale.unit_price"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("stock_value"),
    )


def price_history(warehouse: TableSource) -> DataFrame:
    """Return one row for each period in which a product's list price was unchanged.

    The list price on a day with sales is the most frequent price, with ties broken by the lowest.
    The windows run over daily aggregates.
    """
    price = F.col("unit_price")
    daily_prices = (
        inputs.purchases(warehouse)
        .where(rules.is_priced())
        .groupBy("product_key", "date_key", price)
        .count()
        .groupBy("product_key", "date_key")
        .agg(F.min_by(price, F.struct(-F.col("count"), price)).alias("unit_price"))
    )
    product_window = Window.partitionBy("product_key").orderBy("date_key")
    price_changed = ~price.eqNullSafe(F.col("day_before"))
    return (
        daily_prices.withColumn("day_before", F.lag(price).over(product_window))
        .withColumn("period", F.count_if(price_changed).over(product_window))
        .groupBy("product_key", "period")
        .agg(
            F.min("date_key").alias("from_date_key"),
            F.max("date_key").alias("to_date_key"),
            F.count("*").alias("selling_days"),
            F.max(price).alias("unit_price"),
            F.max(F.when(price_changed, F.col("day_before"))).alias("previous_price"),
        )
        .drop("period")
    )


def price_outliers(
    warehouse: TableSource, factor: int = 5, min_rows: int = 5
) -> DataFrame:
    """Find sales priced at least `factor` times above or below the product's exact median."""
    sales = warehouse.read(FACT_SALES)
    price = F.col("unit_price")
    median = F.col("median_price")
    # Prefilter: an outlier requires a max price of at least `factor` times the min, which is rare.
    price_stats = sales.groupBy("product_key").agg(
        F.count("*").alias("rows"),
        (F.max(price) >= F.min(price) * factor).alias("is_wide"),
    )
    candidates = materialize(
        price_stats.where(F.col("is_wide") & (F.col("rows") >= min_rows))
    )
    candidate_sales = lookup(sales, candidates, "product_key", "inner")
    medians = materialize(_median_prices(candidate_sales).where(median > 0))
    direction = F.when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    excess = (F.col("quantity") * (price - median)).cast("decimal(38,3)")
    return (
        lookup(sales, medians, "product_key", "inner")
        .where(direction.isNotNull())
        .select(
            "sales_key",
            "product_key",
            price,
            median,
            direction.alias("direction"),
            excess.alias("excess_amount"),
        )
    )


def _median_prices(sales: DataFrame) -> DataFrame:
    """Compute each product's exact median price from its cumulative price histogram.

    The `rows` column of `sales` must hold the product's total row count.
    """
    price = F.col("unit_price")
    total_rows = F.col("rows")
    cum_count = F.col("through")
    histogram = materialize(sales.groupBy("product_key", total_rows, price).count())
    return (
        accumulate(
            histogram,
            ["product_key"],
            [price],
            {"through": running_sum(F.col("count"))},
        )
        .where(
            (cum_count * 2 >= total_rows)
            & ((cum_count - F.col("count")) * 2 <= total_rows)
        )
        .groupBy("product_key")
        .agg(
            ((F.min(price) + F.max(price)) / 2)
            .cast("decimal(11,3)")
            .alias("median_price")
        )
    )
