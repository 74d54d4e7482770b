"""Invoice reports built from the fact tables: totals, fee allocation and return matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money, integer_divide
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import (
    accumulate,
    running_count,
    running_max,
    running_sum,
)
from tillhouse.operators.sequences import intersect_intervals
from tillhouse.reports import inputs
from tillhouse.schema import FACT_FEES, FACT_SALES, TableSource
from tillhouse.sources.scratch import materialize

_CUSTOMER_PRODUCT_KEY = ("customer_key", "product_key")


def compute_invoice_totals(warehouse: TableSource) -> DataFrame:
    """Compute goods and fee totals for each invoice in the sales or fee fact table."""
    sales = warehouse.read(FACT_SALES)
    fees = warehouse.read(FACT_FEES)
    # Deduplicate products separately to keep the sums out of the distinct shuffle.
    products = sales.select(
        "invoice_no", F.col("product_key").alias("product")
    ).distinct()
    combined = union_all([sales, fees, products])
    is_goods = F.isnotnull("sales_key")
    fee_type = F.col("fee_type")
    return combined.groupBy("invoice_no").agg(
        F.min("date_key").alias("date_key"),
        F.count("sales_key").alias("sales_lines"),
        F.count("fee_key").alias("fee_lines"),
        F.count("product").alias("products"),
        sum_money("total_amount", is_goods).alias("goods_amount"),
        sum_money("total_amount", fee_type == "Shipping").alias("shipping"),
        sum_money("total_amount", fee_type == "Discount").alias("discounts"),
        sum_money("total_amount", ~fee_type.isin("Shipping", "Discount")).alias(
            "other_fees"
        ),
        sum_money("total_amount").alias("invoice_amount"),
    )


def allocate_fees(warehouse: TableSource) -> DataFrame:
    """Allocate each invoice's fees to its sales lines by absolute amount, exact to the cent.

    Uses the largest remainder method: shares are truncated to cents, and leftover cents go to the
    largest remainders, with ties broken by lowest key. Invoices without fees skip the ranking.
    """
    sales = warehouse.read(FACT_SALES).select("sales_key", "invoice_no", "total_amount")
    invoice_fees = materialize(_invoices_with_fees(sales, warehouse.read(FACT_FEES)))

    # Use equal weights when every line on the invoice has a zero amount.
    is_free = F.col("weights") == 0
    weight = F.when(is_free, 1).otherwise(_to_cents(F.abs("total_amount"), digits=12))
    weighted_fee = F.abs("fee") * weight
    total_weight = F.when(is_free, F.col("lines")).otherwise(F.col("weights"))
    shares = materialize(
        lookup(sales, invoice_fees, "invoice_no", "inner").select(
            *sales.columns,
            "fee",
            integer_divide(weighted_fee, total_weight).alias("share"),
            (weighted_fee % total_weight).alias("remainder"),
        )
    )
    leftovers = shares.groupBy("invoice_no").agg(
        (F.abs(F.max("fee")) - F.sum("share")).alias("leftover")
    )
    order_by = [-F.col("remainder"), "sales_key"]
    ranked = accumulate(shares, ["invoice_no"], order_by, {"place": running_count()})
    cents = F.col("share") + (F.col("place") <= F.col("leftover")).cast("int")
    allocated = lookup(ranked, leftovers, "invoice_no", probe=shares).select(
        *sales.columns, F.when(F.col("fee") < 0, -cents).otherwise(cents).alias("cents")
    )
    uncharged = lookup(sales, invoice_fees, "invoice_no", "left_anti").withColumn(
        "cents", F.lit(0)
    )
    fee = (F.col("cents").cast("decimal(19,0)") / 100).cast(MONEY_TOTAL_TYPE)
    return allocated.unionByName(uncharged).select(
        "sales_key",
        "invoice_no",
        fee.alias("allocated_fee"),
        (F.col("total_amount") + fee).alias("net_amount"),
    )


def _invoices_with_fees(sales: DataFrame, fees: DataFrame) -> DataFrame:
    """Return the fee and total weight, in cents, of invoices with sales and a non-zero fee."""
    fee_totals = fees.groupBy("invoice_no").agg(
        _to_cents(F.sum("total_amount")).alias("fee")
    )
    weights = sales.groupBy("invoice_no").agg(
        _to_cents(F.sum(F.abs("total_amount"))).alias("weights"),
        F.count("*").alias("lines"),
    )
    return fee_totals.where(F.col("fee") != 0).join(weights, "invoice_no")


def _to_cents(amount: Column, digits: int = 22) -> Column:
    return (amount * 100).cast(f"decimal({digits},0)")


def match_returns(warehouse: TableSource) -> DataFrame:
    """Match known customers' returned units to their earlier purchases in FIFO order.

    Each purchase and return maps to an interval of the cumulative units purchased per customer
    and product, and the matches are the overlaps between those intervals.
    Units without an earlier purchase get a row with a null `purchase_key`.
    """
    movements = materialize(_movements(warehouse))
    units = F.col("units")
    purchase_intervals = movements.where(~F.col("is_cancelled")).withColumns(
        {"start": F.col("bought") - units, "end": F.col("bought")}
    )

    # Cumulative unmatched units are the running maximum of returned minus bought, floored at zero.
    excess_returns = F.col("returned") - F.col("bought")
    measures = {"record": running_max(excess_returns, includes_row=False)}
    unmatched_before = F.greatest("record", F.lit(0))
    unmatched_after = F.greatest(unmatched_before, excess_returns)
    returns = accumulate(
        movements.where("is_cancelled"), _CUSTOMER_PRODUCT_KEY, ["returned"], measures
    )
    return_intervals = returns.withColumns(
        {
            "start": F.col("returned") - units - unmatched_before,
            "end": F.col("returned") - unmatched_after,
            "uncovered": unmatched_after - unmatched_before,
        }
    )

    matches = intersect_intervals(
        return_intervals, purchase_intervals, _CUSTOMER_PRODUCT_KEY
    ).select(
        F.col("left_id").alias("return_key"),
        F.col("right_id").alias("purchase_key"),
        *_CUSTOMER_PRODUCT_KEY,
        F.col("length").alias("units"),
    )
    unmatched_returns = return_intervals.where(F.col("uncovered") > 0).select(
        F.col("id").alias("return_key"),
        *_CUSTOMER_PRODUCT_KEY,
        F.col("uncovered").alias("units"),
    )
    return union_all([matches, unmatched_returns])


def _movements(warehouse: TableSource) -> DataFrame:
    """Compute running purchase and return totals for each customer and product with a return."""
    sales = warehouse.read(FACT_SALES).where(rules.is_purchase() | rules.is_return())
    customer_keys = inputs.known_customers(warehouse).select("customer_key")
    returns = lookup(
        sales.where("is_cancelled"), customer_keys, "customer_key", "left_semi"
    )
    keys_with_returns = materialize(returns.select(*_CUSTOMER_PRODUCT_KEY).distinct())
    movements = lookup(
        sales, keys_with_returns, _CUSTOMER_PRODUCT_KEY, "left_semi"
    ).select(
        *_CUSTOMER_PRODUCT_KEY,
        "date_key",
        "time_key",
        "is_cancelled",
        F.col("sales_key").alias("id"),
        F.abs(F.col("quantity").cast("bigint")).alias("units"),
    )
    returned = F.col("units") * F.col("is_cancelled").cast("int")
    measures = {
        "bought": running_sum(F.col("units") - returned),
        "returned": running_sum(returned),
    }
    return accumulate(
        materialize(movements),
        _CUSTOMER_PRODUCT_KEY,
        ["date_key", "time_key", "id"],
        measures,
    )
