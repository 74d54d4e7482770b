"""Shard documents using a fixed set of virtual slots.

Each record's hash permanently assigns it to one of a few thousand slots. A small, versioned map
assigns slots to shards so that shard sizes in bytes are roughly equal. When the corpus grows or the
number of shards changes, the map is rebalanced, and only records in reassigned slots move.
Records are processed with built-in Spark functions only; the map is computed from per-slot totals.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import text_bytes, unwrap_rows
from tillhouse.operators.frames import literal_numbers
from tillhouse.sources.filesystem import Location
from tillhouse.sources.scratch import materialize

VIRTUAL_SLOTS = 4096
ID_BYTES = 8
BALANCE_TOLERANCE = 0.02
TASK_BYTES = 256 << 20


@dataclass(frozen=True)
class SlotMap:
    version: int
    n_shards: int
    shard_of_slot: list[int]

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots assigned to a different shard than in `previous`."""
        pairs = zip(previous.shard_of_slot, self.shard_of_slot, strict=True)
        return [
            slot
            for slot, (old_shard, new_shard) in enumerate(pairs)
            if old_shard != new_shard
        ]


class SlotMapStore:
    """Stores each slot map version in its own file. Writing an existing version fails."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder)

    def latest(self) -> SlotMap | None:
        name = self._folder.last_name("slots-*.json")
        return self._read(self._folder / name) if name else None

    def version(self, number: int) -> SlotMap:
        return self._read(self._file(number))

    def add(self, slot_map: SlotMap) -> None:
        self._file(slot_map.version).create_text(json.dumps(asdict(slot_map)))

    def _file(self, version: int) -> Location:
        return self._folder / f"slots-{version:08d}.json"

    @staticmethod
    def _read(file: Location) -> SlotMap:
        return SlotMap(**json.loads(file.read_text()))


def balance_slots(
    slot_bytes: Sequence[int],
    n_shards: int,
    previous: SlotMap | None = None,
    tolerance: float = BALANCE_TOLERANCE,
) -> SlotMap:
    """Return a map that balances bytes across shards, or `previous` itself if nothing changes.

    Shards above the target size release slots that fit within their excess, and removed shards
    release all slots. Unassigned slots go to the least-loaded shard, largest first, with ties
    broken by the lowest index.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    assignments = previous.shard_of_slot if previous else [n_shards] * len(slot_bytes)
    assignments = [shard if shard < n_shards else None for shard in assignments]
    loads = [0] * n_shards
    target_load = sum(slot_bytes) / n_shards
    for shard, size in zip(assignments, slot_bytes, strict=True):
        if shard is not None:
            loads[shard] += size
    same_shard_count = previous is not None and previous.n_shards == n_shards
    if same_shard_count and max(loads) <= target_load * (1 + tolerance):
        return previous

    largest_first = sorted(range(len(slot_bytes)), key=lambda slot: -slot_bytes[slot])
    for slot in largest_first:
        if (
            assignments[slot] is not None
            and 0 < slot_bytes[slot] <= loads[assignments[slot]] - target_load
        ):
            loads[assignments[slot]] -= slot_bytes[slot]
            assignments[slot] = None
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in (slot for slot in largest_first if assignments[slot] is None):
        load, shard = load_heap[0]
        assignments[slot] = shard if slot_bytes[slot] else slot % n_shards
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard))
    if same_shard_count and assignments == previous.shard_of_slot:
        return previous
    return SlotMap(previous.version + 1 if previous else 1, n_shards, assignments)


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    map_store: SlotMapStore,
    n_slots: int = VIRTUAL_SLOTS,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Rebalance the stored slot map for these documents, save it if it changed, and apply it.

    Adds `size` (UTF-8 bytes of the text, 0 for null, plus 8), `virtual_slot`, `shard`, `position`
    (0-based and contiguous within the shard) and `map_version`, replacing any existing columns
    with those names. `n_slots` applies to the first version only. `task_bytes` is the approximate
    limit on how much of a slot one task sorts, and does not affect the result.

    Id and text are hashed together, including nulls, so rows with a duplicate text or id are
    spread across slots. Rows that match on both are retained and get adjacent positions. Empty
    input produces a map with slots divided evenly among shards. The documents are shuffled once
    and read twice, or three times if a slot is too large for one task.
    """
    previous = map_store.latest()
    n_slots = len(previous.shard_of_slot) if previous else n_slots
    records = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id"),
        F.xxhash64(F.col("doc_id").cast("long"), "text").alias("hash"),
        (F.length(text_bytes("text")).cast("long") + ID_BYTES).alias("size"),
    ).withColumn("virtual_slot", F.pmod("hash", F.lit(n_slots)).cast("int"))

    slot_bytes = [0] * n_slots
    slot_row_counts = [0] * n_slots
    totals = records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*"))
    for slot, size, n_rows in totals.collect():
        slot_bytes[slot], slot_row_counts[slot] = size, n_rows
    slot_map = balance_slots(slot_bytes, n_shards, previous)
    if slot_map is not previous:
        map_store.add(slot_map)

    sharded = _number_within_slots(
        records, (max(slot_bytes) // task_bytes).bit_length()
    ).withColumns(
        {
            "shard": _lookup_by_slot(slot_map.shard_of_slot).cast("int"),
            "position": _lookup_by_slot(
                _slot_start_positions(slot_map, slot_row_counts)
            )
            + F.col("in_slot"),
            "map_version": F.lit(slot_map.version),
        }
    )
    return unwrap_rows(
        sharded, F.struct("size", "virtual_slot", "shard", "position", "map_version")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet folder per shard in parallel. Each file holds consecutive positions."""
    partitioned = sharded.repartitionByRange("shard", "position")
    partitioned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _number_within_slots(records: DataFrame, range_bits: int) -> DataFrame:
    """Add `in_slot`, the 0-based row number within each slot in hash order.

    The top `range_bits` bits of the hash split a slot into ranges that are sorted independently.
    """

    def row_index(*partition_cols: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*partition_cols).orderBy("hash", "doc_id")
            )
            - 1
        )

    if not range_bits:
        return records.withColumn("in_slot", row_index("virtual_slot"))
    range_keys = ["virtual_slot", "range"]
    records = records.withColumn("range", F.shiftright("hash", 64 - range_bits))
    running_count = F.sum("count").over(
        Window.partitionBy("virtual_slot").orderBy("range")
    )
    range_offsets = (
        records.groupBy(*range_keys)
        .count()
        .withColumn("earlier", running_count - F.col("count"))
    )
    return records.join(materialize(range_offsets), range_keys).withColumn(
        "in_slot", F.col("earlier") + row_index(*range_keys)
    )


def _slot_start_positions(
    slot_map: SlotMap, slot_row_counts: Sequence[int]
) -> list[int]:
    shard_row_counts = [0] * slot_map.n_shards
    start_positions = []
    for shard, n_rows in zip(slot_map.shard_of_slot, slot_row_counts):
        start_positions.append(shard_row_counts[shard])
        shard_row_counts[shard] += n_rows
    return start_positions


def _lookup_by_slot(values: Sequence[int]) -> Column:
    return F.get(literal_numbers(values), "virtual_slot")
