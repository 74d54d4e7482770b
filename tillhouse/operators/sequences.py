"""Joins and ranks over ordered data, using sorted scans instead of pairwise comparisons.

All build on `accumulate`, so the work is linear and a large group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.running import (
    accumulate,
    running_count,
    running_max,
    running_sum,
)
from tillhouse.sources.scratch import materialize


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the latest matching history row at or before each row's time as the struct `output_col`.

    Ties on time are broken by the highest values of the remaining history columns, in column order.
    """
    value_cols = [
        column for column in history.columns if column not in (*keys, *time_cols)
    ]
    events = union_all(
        [
            history.select(*keys, *time_cols, F.struct(*value_cols).alias("entry")),
            df.select(*keys, *time_cols, F.struct(*df.columns).alias("row")),
        ]
    )
    latest = running_max(F.when(F.isnotnull("entry"), F.struct(*time_cols, "entry")))
    # History events have a null `row`, so they sort before input rows with the same time.
    filled = accumulate(
        materialize(events), keys, [*time_cols, "row", "entry"], {"latest": latest}
    )
    return filled.where(F.isnotnull("row")).select(
        "row.*", F.col("latest.entry").alias(output_col)
    )


def intersect_intervals(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Intersect two sets of half-open intervals (`id`, `start`, `end`) within each group.

    Intervals on the same side must not overlap. Returns `left_id`, `right_id` and the overlap
    `length`. Each overlap is detected at the later of the two start points.
    """
    interval = F.struct("start", "end", "id")
    starts = union_all(
        df.where(F.col("start") < F.col("end")).select(
            *keys, "start", interval.alias(side)
        )
        for side, df in {"left": left, "right": right}.items()
    )
    latest = {f"last_{side}": running_max(F.col(side)) for side in ("left", "right")}
    filled = accumulate(materialize(starts), keys, ["start", F.isnull("left")], latest)
    length = F.least("last_left.end", "last_right.end") - F.col("start")
    return filled.where(
        F.isnotnull("last_left") & F.isnotnull("last_right") & (length > 0)
    ).select(
        *keys,
        F.col("last_left.id").alias("left_id"),
        F.col("last_right.id").alias("right_id"),
        length.alias("length"),
    )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Run-length encode each group, collapsing consecutive rows with the same `value_col`.

    Returns one row per run with its `run_no`, value and `row_count`. The structs `first` and `next`
    hold the sort columns of its first row and of the next run's first row.
    """
    entry = F.struct(F.struct(*order_by).alias("at"), value_col)
    df = materialize(df.select(*keys, *order_by, value_col))
    measures = {
        "row_no": running_count(),
        "before": running_max(entry, includes_row=False),
    }
    is_same_run = F.isnotnull("before") & F.col("before")[value_col].eqNullSafe(
        F.col(value_col)
    )
    run_starts = accumulate(df, keys, order_by, measures).where(~is_same_run)
    # Each run is emitted at the following boundary, so add a sentinel after each group's last row.
    sentinels = df.groupBy(*keys).agg((F.count("*") + 1).alias("row_no"))
    start_boundaries = run_starts.select(*keys, "row_no", entry.alias("start"))
    boundaries = materialize(union_all([start_boundaries, sentinels]))
    prev_start = running_max(F.struct("row_no", "start"), includes_row=False)
    runs = accumulate(
        boundaries, keys, ["row_no"], {"turn": running_count(), "opening": prev_start}
    )
    return runs.where(F.col("turn") > 1).select(
        *keys,
        (F.col("turn") - 1).alias("run_no"),
        F.col("opening.start")[value_col].alias(value_col),
        (F.col("row_no") - F.col("opening.row_no")).alias("row_count"),
        F.col("opening.start.at").alias("first"),
        F.col("start.at").alias("next"),
    )


def order_statistics(
    df: DataFrame, measures: Mapping[str, Column], ranks: Sequence[int]
) -> dict[str, list]:
    """Return each numeric measure's exact values at the given 1-based ascending ranks."""
    values = df.select(*(measure.alias(name) for name, measure in measures.items()))
    histogram = materialize(
        values.unpivot([], None, "measure", "value").groupBy("measure", "value").count()
    )
    cumulative_count = F.col("through")
    ranked_rows = (
        accumulate(
            histogram, ["measure"], ["value"], {"through": running_sum(F.col("count"))}
        )
        .withColumn("rank", F.explode(F.lit(list(ranks))))
        .where(
            F.col("rank").between(
                cumulative_count - F.col("count") + 1, cumulative_count
            )
        )
        .collect()
    )
    return {
        name: sorted(row["value"] for row in ranked_rows if row["measure"] == name)
        for name in measures
    }
