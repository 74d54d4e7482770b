"""Row numbers and running aggregates that avoid forcing a whole group or table into one task.

A standard window sorts each group in a single task. Here rows are range-partitioned into slices of
similar size, using sampled boundaries. Each slice computes its own window, and a group that spans
slices merges in the partial aggregates from earlier ones. Sampling affects only load balance: the
boundaries are literals in the plan, so results are exact and task retries are deterministic.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillhouse.operators.frames import with_pushdown_barrier, literal_numbers

MIN_SLICE_ROWS = 25_000
# A task buffers its slice up to three times: for the sort, the window, and the sort before writing.
MAX_SLICE_ROWS = 1_000_000
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 40

SLICE = "_slice"
_GROUP = "_group"
_POSITION = "_position"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over preceding rows, with a function to merge partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    includes_row: bool = True


def running_count() -> RunningAggregate:
    """Return a running count, equivalent to the 1-based row number."""
    return running_sum(F.lit(1))


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum through the current row, ignoring nulls; null until the first value."""
    return RunningAggregate(
        value, F.sum, lambda local, prior: F.coalesce(local + prior, local, prior)
    )


def running_max(value: Column, includes_row: bool = True) -> RunningAggregate:
    """Return a running maximum; for a struct starting with the sort columns, the latest value."""
    return RunningAggregate(value, F.max, F.greatest, includes_row)


@dataclass(frozen=True)
class Slices:
    """A range partitioning: group columns, sort order and JSON-encoded slice boundaries."""

    by: tuple[str, ...]
    order: tuple[str | Column, ...]
    position_type: StructType
    cuts: tuple[str, ...]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str | Column],
        row_count: int | None = None,
    ) -> Slices:
        """Sample `rows` for balanced boundaries, counting them unless `row_count` is given."""
        row_count = rows.count() if row_count is None else row_count
        cores = rows.sparkSession.sparkContext.defaultParallelism
        rows_per_slice = min(max(row_count / cores, MIN_SLICE_ROWS), MAX_SLICE_ROWS)
        num_slices = min(math.ceil(row_count / rows_per_slice), MAX_SLICES)
        sort_keys = rows.select(_position([*group_by, *order_by]).alias(_POSITION))
        boundaries = (
            _sample_boundaries(sort_keys, row_count, num_slices)
            if num_slices > 1
            else ()
        )
        return cls(
            tuple(group_by), tuple(order_by), sort_keys.schema[0].dataType, boundaries
        )

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def number(
        self,
        rows: DataFrame,
        name: str,
        slice_sizes: Sequence[int],
        after: int = 0,
        lookups: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Number ungrouped rows like `number_rows`, but in one pass using known slice sizes.

        `lookups` maps each unique join key to a table of any size to left-join. Each slice receives
        only the lookup rows it references, so `rows` is still shuffled only once and a hot key
        costs one lookup row per slice. If the input would fit in one slice, its keys are broadcast
        so that a small load does not shuffle a large table.
        """
        offset = F.get(
            literal_numbers(itertools.accumulate(slice_sizes, initial=after)), SLICE
        )
        local_row_number = F.row_number().over(
            Window.partitionBy(SLICE).orderBy(*self.order)
        )
        sliced = self.sliced(rows)
        partitioned = self._gathered(sliced)
        for key, table in (lookups or {}).items():
            # Grouping by the key alone leaves the result already partitioned for the join.
            key_slices = sliced.groupBy(key).agg(F.collect_set(SLICE).alias(SLICE))
            if sum(slice_sizes) <= MAX_SLICE_ROWS:
                key_slices = F.broadcast(key_slices)
            matched = self._gathered(
                key_slices.join(table, key).withColumn(SLICE, F.explode(SLICE))
            )
            partitioned = partitioned.join(
                matched.hint("shuffle_hash"), [SLICE, key], "left"
            )
        return partitioned.withColumn(name, offset + local_row_number).drop(SLICE)

    def accumulate(
        self, rows: DataFrame, measures: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Add the running aggregates; the result has one partition per slice, in order."""
        window = Window.partitionBy(SLICE, *self.by).orderBy(*self.order)
        local_aggs = {
            name: measure.aggregate(measure.value).over(
                _cumulative_window(window, measure.includes_row)
            )
            for name, measure in measures.items()
        }
        partitioned = self._gathered(self.sliced(rows))
        if not self.cuts:
            return partitioned.withColumns(local_aggs).drop(SLICE)

        # At most one row per slice, so the broadcast is bounded by MAX_SLICES.
        prefix_aggs = self._carried(rows, measures)
        join_condition = (F.col(SLICE) == F.col("_into")) & self._is_in_group(
            F.col(_GROUP)
        )
        merged = {
            name: m.merge(F.col(name), F.col(f"_{name}"))
            for name, m in measures.items()
        }
        return (
            partitioned.withColumns(local_aggs)
            .join(F.broadcast(prefix_aggs), join_condition, "left")
            .withColumns(merged)
            .select(*rows.columns, *measures)
        )

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Assign each row's `SLICE` by binary search in generated code, one bit per projection."""
        df = rows.withColumns(
            {_POSITION: _position([*self.by, *self.order]), SLICE: F.lit(0)}
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = _boundaries_literal(
                self.cuts[2**bit - 1 :: 2 ** (bit + 1)], self.position_type
            )
            is_above = F.when(F.get(pivots, SLICE) < F.col(_POSITION), 1).otherwise(0)
            df = df.withColumn(SLICE, 2 * F.col(SLICE) + is_above)
        return df.select(*rows.columns, with_pushdown_barrier(**{SLICE: F.col(SLICE)}))

    def _gathered(self, sliced: DataFrame) -> DataFrame:
        return sliced.repartitionById(len(self), F.col(SLICE))

    def _carried(
        self, rows: DataFrame, measures: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each slice, aggregate the group at its lower boundary over all earlier slices."""
        boundary_group = F.get(
            _boundaries_literal(self.cuts, self.position_type[: len(self.by)]), SLICE
        )
        partial_aggs = (
            self.sliced(rows)
            .where(self._is_in_group(boundary_group))
            .groupBy(SLICE)
            .agg(*(m.aggregate(m.value).alias(name) for name, m in measures.items()))
            .withColumn(_GROUP, boundary_group)
        )
        window = _cumulative_window(
            Window.partitionBy(_GROUP).orderBy(SLICE), includes_row=True
        )
        return partial_aggs.select(
            _GROUP,
            *(
                m.aggregate(name).over(window).alias(f"_{name}")
                for name, m in measures.items()
            ),
            (F.col(SLICE) + 1).alias("_into"),
        )

    def _is_in_group(self, group: Column) -> Column:
        matches = (
            F.col(name).eqNullSafe(group[f"_{i}"]) for i, name in enumerate(self.by)
        )
        return reduce(and_, matches, F.lit(True))


def accumulate(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    measures: dict[str, RunningAggregate],
    row_count: int | None = None,
) -> DataFrame:
    """Add running aggregates within each group, or over all rows if `group_by` is empty.

    `order_by` is ascending and should be unique within a group; negate a number to sort descending.
    The rows are shuffled once, but their group, sort and measure columns are also scanned for the
    count, the sample and the per-slice aggregates, so materialize expensive input first.
    """
    return Slices.of(rows, group_by, order_by, row_count).accumulate(rows, measures)


def number_rows(
    rows: DataFrame, name: str, slices: Slices, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at `after + 1`, in the sort order of `slices`."""
    numbered = slices.accumulate(rows, {name: running_count()})
    return numbered.withColumn(name, F.col(name) + after)


def _position(columns: Sequence[str | Column]) -> Column:
    fields = (
        F.col(column) if isinstance(column, str) else column for column in columns
    )
    return F.struct(*(field.alias(f"_{index}") for index, field in enumerate(fields)))


def _sample_boundaries(
    sort_keys: DataFrame, row_count: int, num_slices: int
) -> tuple[str, ...]:
    """Return evenly spaced quantiles of a sample whose size depends only on `num_slices`."""
    # Sort the values after a JSON round trip, in case serialization loses precision.
    round_tripped = F.from_json(F.to_json(_POSITION), sort_keys.schema[0].dataType)
    sample = sort_keys.sample(
        min(num_slices * SAMPLES_PER_SLICE / row_count, 1.0), seed=0
    )
    quantiles = F.transform(
        F.sequence(F.lit(1), F.lit(num_slices - 1)),
        lambda i: F.to_json(
            F.get("sample", (i / num_slices * F.size("sample")).cast("int"))
        ),
    )
    sorted_sample = sample.agg(
        F.sort_array(F.collect_list(round_tripped)).alias("sample")
    )
    return tuple(sorted_sample.select(F.array_compact(quantiles)).first()[0])


def _boundaries_literal(boundaries: Sequence[str], sort_key_type: StructType) -> Column:
    return F.from_json(F.lit(f"[{','.join(boundaries)}]"), ArrayType(sort_key_type))


def _cumulative_window(window: WindowSpec, includes_row: bool) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if includes_row else -1)
