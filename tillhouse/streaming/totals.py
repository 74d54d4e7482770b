"""Streaming aggregations that upsert their changed groups after each micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from tillhouse.functions.timestamps import hour_start
from tillhouse.star.cleaning import RAW_LINES, clean_lines
from tillhouse.star.facts import billed_lines, sales_lines
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.upserts import UpsertTable

HOURLY_SALES_TABLE = UpsertTable.of(
    "hourly_sales",
    {"hour_start": "timestamp_ntz", "country_name": "string"},
    {
        "line_count": "bigint",
        "gross_amount": MONEY_TOTAL_TYPE,
        "returned_amount": MONEY_TOTAL_TYPE,
    },
)
INVOICE_TOTALS_TABLE = UpsertTable.of(
    "live_invoices",
    {"invoice_no": "string"},
    {
        "customer_id": "string",
        "country_name": "string",
        "last_ts": "timestamp_ntz",
        "sales_lines": "bigint",
        "fee_lines": "bigint",
        "goods_amount": MONEY_TOTAL_TYPE,
        "fee_amount": MONEY_TOTAL_TYPE,
    },
)


def hourly_sales(raw: DataFrame) -> DataFrame:
    """Aggregate sales and returns by wall-clock hour and country, for batch or streaming input."""
    is_cancelled = F.col("is_cancelled")
    return (
        sales_lines(clean_lines(raw))
        .groupBy(hour_start(F.col("invoice_ts")).alias("hour_start"), "country_name")
        .agg(
            F.count("*").alias("line_count"),
            sum_money("total_amount", ~is_cancelled).alias("gross_amount"),
            sum_money("total_amount", is_cancelled).alias("returned_amount"),
        )
    )


def invoice_totals(raw: DataFrame) -> DataFrame:
    """Sum goods and fees per invoice, taking customer and country from its first source line."""
    is_fee = rules.is_service()
    first_line = F.min(F.struct("src_row", "customer_id", "country_name"))
    return (
        billed_lines(clean_lines(raw))
        .groupBy("invoice_no")
        .agg(
            first_line["customer_id"].alias("customer_id"),
            first_line["country_name"].alias("country_name"),
            F.max("invoice_ts").alias("last_ts"),
            F.count_if(~is_fee).alias("sales_lines"),
            F.count_if(is_fee).alias("fee_lines"),
            sum_money("total_amount", ~is_fee).alias("goods_amount"),
            sum_money("total_amount", is_fee).alias("fee_amount"),
        )
    )


HOURLY_SALES = StreamJob(
    "hourly_sales", RAW_LINES, hourly_sales, HOURLY_SALES_TABLE.upsert
)
INVOICE_TOTALS = StreamJob(
    "invoice_totals", RAW_LINES, invoice_totals, INVOICE_TOTALS_TABLE.upsert
)
