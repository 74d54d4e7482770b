"""Impact analysis of a business rule change on the lines of an export."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE
from tillhouse.functions.rules import BusinessRules
from tillhouse.schema import AMOUNT
from tillhouse.star.cleaning import clean_lines


def find_reclassified_lines(
    raw: DataFrame, old_rules: BusinessRules, new_rules: BusinessRules
) -> DataFrame:
    """Find lines whose fact tables or types change under the new codes and keywords.

    Both classifications and their booked amounts are computed in one pass, without a shuffle.
    """
    lines = clean_lines(raw, replace(new_rules, fee_codes={}))
    classified = lines.withColumns(
        {"old": _classify_line(old_rules), "new": _classify_line(new_rules)}
    )
    is_reclassified = F.col("old").dropFields("amount") != F.col("new").dropFields(
        "amount"
    )
    fields = ("fee_type", "adjustment_type", "amount")
    return classified.where(is_reclassified).select(
        "src_row",
        "stock_code",
        F.col("old.is_sale").alias("was_sale"),
        "new.is_sale",
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in fields
            for side in ("old", "new")
        ),
    )


def _classify_line(book: BusinessRules) -> Column:
    """Classify a line. Unpriced lines are not loaded: services are rejected and goods dropped."""
    is_sale = F.coalesce(rules.is_sale(book), F.lit(False))
    is_fee = rules.is_service(book) & F.isnotnull("unit_price")
    multiplier = (
        is_sale.cast("int")
        + F.when(is_fee, rules.billing_sign(book)).otherwise(0)
        + F.when(rules.is_adjustment(), 1).otherwise(0)
    )
    amount = F.coalesce(F.col("total_amount").cast(AMOUNT) * multiplier, F.lit(0))
    return F.struct(
        is_sale.alias("is_sale"),
        F.when(is_fee, rules.fee_type(book)).alias("fee_type"),
        F.when(rules.is_adjustment(), rules.adjustment_type(book)).alias(
            "adjustment_type"
        ),
        amount.cast(MONEY_TOTAL_TYPE).alias("amount"),
    )
