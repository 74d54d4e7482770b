"""Assign keys to routed lines in source file order and append them to their fact tables.

One aggregation counts lines per fact table, file slice and month. The counts determine each
slice's first key and the months it writes directly, so each fact table then needs a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import year_month
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import fits_broadcast
from tillhouse.operators.running import SLICE, Slices
from tillhouse.schema import AMOUNT, FACT_SALES, Table
from tillhouse.sources.store import MAIN_MONTH_SHARE, Draft, MonthSpan
from tillhouse.star.facts import read_key_mapping, with_surrogate_keys


@dataclass(frozen=True)
class FactAppend:
    """The lines routed to one fact table, with the row count and main months of each slice."""

    fact: Table
    lines: DataFrame
    slices: Slices
    sizes: list[int]
    main_months: list[MonthSpan]

    @property
    def row_count(self) -> int:
        return sum(self.sizes)

    def write(self, draft: Draft, key_offset: int = 0) -> DataFrame:
        """Add dimension keys and fact keys from `key_offset + 1`, then append and return the rows.

        Sales are written slice by slice, since exports are roughly in time order. Regardless of
        dimension size, only late-arriving and misdated sales are shuffled a second time. The other
        fact tables have too few rows per slice for that, so they are rebalanced by month.
        """
        key_mappings = {
            d: read_key_mapping(draft, d) for d in self.fact.dimensions if d.natural_key
        }
        broadcast_dims = [
            dimension
            for dimension in key_mappings
            if fits_broadcast(key_mappings[dimension])
        ]
        large_mappings = {
            d.natural_key: key_mappings[d]
            for d in key_mappings
            if d not in broadcast_dims
        }
        keyed_df = with_surrogate_keys(self.lines, draft, broadcast_dims)
        # Shuffle the amount as a delta from quantity * price: it is usually 0 and compresses well.
        amount = F.col("total_amount")
        base_amount = F.zeroifnull(F.col("quantity") * F.col("unit_price"))
        keyed_df = keyed_df.withColumn(
            "total_amount", (amount - base_amount).cast(AMOUNT)
        )
        numbered_df = self.slices.number(
            keyed_df, self.fact.key, self.sizes, key_offset, large_mappings
        )
        numbered_df = numbered_df.withColumn(
            "total_amount", (amount + base_amount).cast(AMOUNT)
        )
        main_months = self.main_months if self.fact == FACT_SALES else ()
        return draft.append(self.fact, numbered_df, main_months=main_months)


def plan_appends(
    lines: DataFrame,
    lines_by_fact: Mapping[Table, DataFrame],
    row_count: int | None = None,
) -> dict[Table, FactAppend]:
    """Split materialized lines into slices and compute per-slice statistics for each fact table.

    Collects one row per fact table and slice to the driver; the number of slices is bounded.
    """
    slices = Slices.of(lines, [], ["src_row"], row_count)
    month = year_month(F.col("invoice_ts")).alias("month")
    combined_df = union_all(
        df.select(F.lit(fact.name).alias("fact"), "src_row", month)
        for fact, df in lines_by_fact.items()
    )
    min_share = MAIN_MONTH_SHARE if len(slices) > 1 else 0
    main_months = F.filter(
        "months", lambda entry: entry["count"] >= F.col("size") * min_share
    )["month"]
    slice_stats_df = (
        slices.sliced(combined_df)
        .groupBy("fact", SLICE, "month")
        .count()
        .groupBy("fact", SLICE)
        .agg(
            F.sum("count").alias("size"),
            F.collect_list(F.struct("month", "count")).alias("months"),
        )
        .select(
            "fact", SLICE, "size", F.array_min(main_months), F.array_max(main_months)
        )
    )
    appends = {
        fact.name: FactAppend(
            fact, df, slices, [0] * len(slices), [(0, 0)] * len(slices)
        )
        for fact, df in lines_by_fact.items()
    }
    for fact_name, slice_id, size, first_month, last_month in slice_stats_df.collect():
        appends[fact_name].sizes[slice_id] = size
        appends[fact_name].main_months[slice_id] = first_month or 0, last_month or 0
    return {append.fact: append for append in appends.values()}
