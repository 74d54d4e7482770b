"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import MONEY_TOTAL_TYPE
from tillhouse.reports import inputs
from tillhouse.schema import Table, TableSource

# 2^15 HyperLogLog registers give a standard error of 0.6% and use at most 32 KB per sketch.
SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

BUYER_SKETCHES = Table.of(
    "buyer_sketches",
    {
        "country_key": "bigint",
        "year": "int",
        "month": "int",
        "line_count": "bigint",
        "sketch": "binary",
    },
)
_ROLLUP_LEVELS = {
    "country_month": ["country_key", "year", "month"],
    "country_year": ["country_key", "year"],
    "month": ["year", "month"],
    "all": [],
}


def buyer_sketches(warehouse: TableSource) -> DataFrame:
    """Build a HyperLogLog sketch of known buyers for each country and month."""
    return (
        inputs.known_purchases(warehouse, "year", "month")
        .groupBy(*_ROLLUP_LEVELS["country_month"])
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge `buyer_sketches` into estimates by country-month, country-year, month and overall."""
    columns = _ROLLUP_LEVELS["country_month"]
    level = F.coalesce(
        *(
            F.when(F.grouping_id() == _grouping_id(columns, grouping_set), name)
            for name, grouping_set in _ROLLUP_LEVELS.items()
        )
    )
    merged = sketches.groupingSets(list(_ROLLUP_LEVELS.values()), *columns).agg(
        level.alias("group_level"),
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )
    return merged.select("group_level", *columns, "line_count", "customers")


def _grouping_id(columns: Sequence[str], grouping_set: Sequence[str]) -> int:
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(columns))
        if name not in grouping_set
    )


def order_value_quantiles(
    warehouse: TableSource, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate order value percentiles per country; each is an actual order's value."""
    orders = (
        inputs.purchases(warehouse)
        .groupBy("country_key", "invoice_no")
        .agg(F.sum("total_amount").alias("value"))
    )
    quantiles = F.percentile_approx(
        "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        orders.groupBy("country_key")
        .agg(F.count("*").alias("order_count"), quantiles.alias("values"))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent"))
        .select(
            "country_key",
            "percent",
            "order_count",
            F.get("values", "index").cast(MONEY_TOTAL_TYPE).alias("order_value"),
        )
    )


def find_heavy_hitters(
    lines: DataFrame, columns: Sequence[str], share: float = 0.005
) -> DataFrame:
    """Find values that appear on at least `share` of the lines, in one pass with bounded memory.

    A frequent-items sketch with m counters has an error below 3 / m of the line count, which here
    is under 0.1 * `share`. Filtering at 0.9 * `share` therefore gives no false negatives, and no
    false positives with a true frequency below 0.8 * `share`.
    """
    num_counters = math.ceil(40 / share)
    k = math.ceil(1 / (0.8 * share))

    def build_sketch(name: str) -> Column:
        top_k = F.call_function(
            "approx_top_k", F.col(name), F.lit(k), F.lit(num_counters)
        )
        return F.struct(F.lit(name).alias("column_name"), top_k.alias("top"))

    sketches = map(build_sketch, columns)
    return (
        lines.agg(
            F.count("*").alias("total_lines"), F.array(*sketches).alias("sketches")
        )
        .select("total_lines", F.inline("sketches"))
        .select(
            "column_name",
            F.inline("top").alias("key_value", "line_count"),
            "total_lines",
        )
        .where(F.col("line_count") >= 0.9 * share * F.col("total_lines"))
    )
