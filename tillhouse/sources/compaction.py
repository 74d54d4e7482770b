"""Compaction of small files left by appends. Runs within a draft, isolated from readers."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import literal_numbers
from tillhouse.schema import Table
from tillhouse.sources.store import (
    Draft,
    Release,
    parse_partition_month,
    month_partition_expr,
)

TARGET_FILE_BYTES = 128 << 20
TIER_PARTS = 8
LOWEST_TIER_BYTES = 1 << 20

# Compacted data is smaller than its input, so the first pass can overestimate the file count.
_PASSES = 3


def month_sizes(release: Release, table: Table) -> dict[int, tuple[int, int]]:
    """Return the count and total bytes of active files in each month partition of a table."""
    root = release.store.table_folder(table)
    sizes = defaultdict(list)
    for part in release.folders_of(table):
        sizes[parse_partition_month(part)].append((root / part).size())
    return {
        month: tuple(map(sum, zip(*part_sizes))) for month, part_sizes in sizes.items()
    }


def compact_months(
    draft: Draft, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite month partitions whose average file size is under half or over twice the target."""
    for _ in range(_PASSES):
        target_counts = {
            month: math.ceil(size / target_bytes)
            for month, (file_count, size) in month_sizes(draft, table).items()
            if not size / (2 * target_bytes)
            <= file_count
            <= 1 + 2 * size / target_bytes
        }
        if not target_counts:
            return
        bounds = [0, *accumulate(target_counts.values())]
        month_pos = F.array_position(
            literal_numbers(target_counts), month_partition_expr(table)
        ).cast("int")
        start, end = (
            F.get(literal_numbers(bounds), month_pos - offset) for offset in (1, 0)
        )
        partition_id = (start + F.pmod(F.xxhash64(table.key), end - start)).cast("int")
        compacted = draft.read(table, target_counts).repartitionById(
            bounds[-1], partition_id
        )
        draft.clear(table, target_counts)
        draft.append(table, compacted, rebalance=False)


def merge_tiers(
    draft: Draft,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Run size-tiered compaction, applying `transform` to the merged rows.

    Folders are merged once a month has at least `TIER_PARTS` of them in the same size tier.
    Both the folder count and write amplification grow logarithmically with table size,
    regardless of the number of appends.
    """
    root = draft.store.table_folder(table)
    parts_by_month = defaultdict(list)
    for part in draft.folders_of(table):
        parts_by_month[parse_partition_month(part)].append(part)
    tiers = defaultdict(list)
    for month, parts in parts_by_month.items():
        for part in parts if len(parts) >= TIER_PARTS else ():
            _, size = (root / part).size()
            tiers[
                month, int(math.log(max(size / LOWEST_TIER_BYTES, 1), TIER_PARTS))
            ].append(part)
    if to_merge := [
        part for parts in tiers.values() if len(parts) >= TIER_PARTS for part in parts
    ]:
        merged = transform(draft.read_parts(table, to_merge))
        draft.leave_out(table, to_merge)
        draft.append(table, merged if table.layout else merged.hint("rebalance"))
