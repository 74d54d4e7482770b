"""Validate each incoming return against the customer's recent purchases of the same product.

A stream-stream join would pair every return with every purchase and, without a watermark, keep
both in state indefinitely. Instead, purchases are partitioned by month. Each batch validates only
its own returns and those its purchases can affect, reading only the surrounding months.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import accumulate, running_sum
from tillhouse.schema import Layout, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialized
from tillhouse.sources.store import Draft, collect_months
from tillhouse.star.cleaning import RAW_LINES, clean_lines
from tillhouse.star.facts import sales_lines
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.upserts import UpsertTable

LOOKBACK_DAYS = 30
# The lookback can cross two month boundaries: 30 days before 1 March falls in January.
_MAX_MONTH_OFFSET = 2

_CUSTOMER_PRODUCT_KEY = {"customer_id": "string", "stock_code": "string"}
_MONTHLY_LAYOUT = Layout("invoice_ts", tuple(_CUSTOMER_PRODUCT_KEY))
_RETURN_COLUMNS = ("src_row", *_CUSTOMER_PRODUCT_KEY, "invoice_ts", "returned_units")

PURCHASES = Table.of(
    "known_purchases",
    {"src_row": "bigint"}
    | _CUSTOMER_PRODUCT_KEY
    | {"invoice_ts": "timestamp_ntz", "units": "bigint"},
    _MONTHLY_LAYOUT,
)
RETURN_VALIDATIONS = UpsertTable.of(
    "return_verdicts",
    {"src_row": "bigint"},
    _CUSTOMER_PRODUCT_KEY
    | {
        "invoice_ts": "timestamp_ntz",
        "returned_units": "bigint",
        "bought_units": "bigint",
        "is_backed": "boolean",
    },
    _MONTHLY_LAYOUT,
)


def extract_purchases_and_returns(raw: DataFrame) -> DataFrame:
    """Select purchases and returns of non-anonymous customers, with quantities as positive `units`."""
    sales_df = sales_lines(clean_lines(raw)).where(
        (F.col("customer_id") != rules.ANONYMOUS_CUSTOMER)
        & (rules.is_purchase() | rules.is_return())
    )
    units = F.abs("quantity").cast("bigint").alias("units")
    return sales_df.select(
        "src_row", *_CUSTOMER_PRODUCT_KEY, "invoice_ts", "is_cancelled", units
    )


def _update_return_validations(draft: Draft, batch: DataFrame) -> None:
    with materialized(batch) as batch_df:
        new_purchases_df = batch_df.where(~F.col("is_cancelled"))
        steps = {
            "months": partial(collect_months, batch_df, PURCHASES),
            "stored": partial(draft.append, PURCHASES, new_purchases_df),
        }
        return_months = _expand_months(
            run_concurrently(draft.spark, steps)["months"], +1
        )

        validations_df = draft.read(RETURN_VALIDATIONS.table, return_months)
        affected_df = RETURN_VALIDATIONS.latest(
            _filter_by_customer_product(validations_df, new_purchases_df),
            probe=validations_df,
        )
        new_returns_df = batch_df.where("is_cancelled").withColumnRenamed(
            "units", "returned_units"
        )
        returns_df = union_all(
            df.select(*_RETURN_COLUMNS) for df in (affected_df, new_returns_df)
        )
        purchases_df = _filter_by_customer_product(
            draft.read(PURCHASES, _expand_months(return_months, -1)), returns_df
        )
        with materialized(
            _build_event_timeline(returns_df, purchases_df)
        ) as timeline_df:
            RETURN_VALIDATIONS.upsert(draft, _validate_returns(timeline_df))


def _filter_by_customer_product(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return lookup(
        df,
        keys_df.select(*_CUSTOMER_PRODUCT_KEY).distinct(),
        tuple(_CUSTOMER_PRODUCT_KEY),
        "left_semi",
    )


def _build_event_timeline(returns_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Union purchases with each return's window start (`sign` -1) and end (`sign` +1) events."""

    def to_events(df: DataFrame, *offsets: tuple[int, int]) -> DataFrame:
        event_structs = (
            F.struct(
                (F.col("invoice_ts") - F.make_dt_interval(F.lit(days_back))).alias(
                    "at"
                ),
                F.lit(sign).alias("sign"),
            )
            for days_back, sign in offsets
        )
        return df.select("*", F.inline(F.array(*event_structs)))

    return union_all(
        [
            to_events(returns_df, (LOOKBACK_DAYS, -1), (0, +1)),
            to_events(purchases_df, (0, 0)),
        ]
    )


def _validate_returns(timeline_df: DataFrame) -> DataFrame:
    """Flag whether each return is covered by the units purchased in its lookback window.

    Units purchased are the running total at the window's end minus the total at its start.
    """
    running_totals = {"bought": running_sum(F.coalesce("units", F.lit(0)))}
    return (
        accumulate(
            timeline_df,
            tuple(_CUSTOMER_PRODUCT_KEY),
            ["at", "sign", "src_row"],
            running_totals,
        )
        .where(F.col("sign") != 0)
        .groupBy(*_RETURN_COLUMNS)
        .agg(F.sum(F.col("sign") * F.col("bought")).alias("bought_units"))
        .withColumn("is_backed", F.col("bought_units") >= F.col("returned_units"))
    )


def _expand_months(months: Iterable[int], direction: int) -> set[int]:
    """Expand `months` (yyyymm) forward (+1) or backward (-1) to cover the lookback window."""
    month_indices = (month // 100 * 12 + month % 100 - 1 for month in months)
    expanded = {
        index + direction * n
        for index in month_indices
        for n in range(_MAX_MONTH_OFFSET + 1)
    }
    return {index // 12 * 100 + index % 12 + 1 for index in expanded}


UNBACKED_RETURNS = StreamJob(
    "unbacked_returns",
    RAW_LINES,
    extract_purchases_and_returns,
    _update_return_validations,
)
