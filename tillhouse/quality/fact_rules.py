"""Validate stored facts against the business rules applied at load time.

Constraint checks don't catch rows that were keyed upstream, or products whose flag was edited
manually after they were sold. Such rows are allowed, so they are reported but do not block a load.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.functions.numbers import sum_money
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.schema import (
    DIM_PRODUCT,
    FACT_ADJUSTMENTS,
    FACT_FEES,
    FACT_SALES,
    Table,
    TableSource,
)

HALF_CENT = Decimal("0.005")


def check_rules(warehouse: TableSource) -> DataFrame:
    """Report the count, total amount and lowest key of violating rows per fact table and rule.

    Rules that depend on product attributes skip rows with no matching product.
    """
    products = warehouse.read(DIM_PRODUCT).select(
        "product_key", "stock_code", "is_physical"
    )

    def summarize_violations(fact: Table, conditions: dict[str, Column]) -> DataFrame:
        entries = (
            F.struct(
                F.lit(fact.name).alias("table_name"),
                F.lit(rule).alias("rule"),
                F.count_if(~is_valid).alias("violations"),
                sum_money("total_amount", ~is_valid).alias("amount"),
                F.min(F.when(~is_valid, F.col(fact.key))).alias("first_key"),
            )
            for rule, is_valid in conditions.items()
        )
        joined = lookup(warehouse.read(fact), products, "product_key")
        return joined.agg(F.array(*entries).alias("entries")).select(
            F.inline("entries")
        )

    return union_all(
        summarize_violations(fact, conditions)
        for fact, conditions in _rules_by_fact().items()
    )


def _rules_by_fact() -> dict[Table, dict[str, Column]]:
    quantity = F.col("quantity").cast("bigint")
    price = F.col("unit_price")
    # The amount came from the unrounded price, so each unit and the total may be half a cent off.
    amount_matches = (
        F.abs(F.col("total_amount") - quantity * price)
        <= (F.abs(quantity) + 1) * HALF_CENT
    )
    is_write_off = F.col("adjustment_type") == rules.BAD_DEBT_TYPE
    return {
        FACT_SALES: {
            "amount_fits_price": amount_matches,
            "price_not_negative": price >= 0,
            "product_is_physical": F.col("is_physical"),
            "cancelled_as_numbered": F.col("is_cancelled") == rules.is_cancellation(),
        },
        FACT_FEES: {
            "amount_fits_price": amount_matches,
            "type_fits_code": rules.is_service()
            & (F.col("fee_type") == rules.fee_type()),
            "discount_not_positive": rules.billing_sign() == 1,
        },
        FACT_ADJUSTMENTS: {
            "amount_fits_price": amount_matches,
            "type_fits_code": is_write_off == rules.is_bad_debt(),
            "free_or_bad_debt": rules.is_adjustment(),
        },
    }
