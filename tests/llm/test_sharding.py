"""Tests for shard balance, contiguous positions and minimal data movement on rebalancing."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import documents, random_text, read_sample_rows
from tests.support import sort_rows, get_physical_plan, collect_sorted
from tillhouse.llm import queries
from tillhouse.llm.sharding import (
    SlotMap,
    SlotMapStore,
    balance_slots,
    shard_documents,
    write_shards,
)


def max_shard_load_ratio(slot_bytes: list[int], slot_map: SlotMap) -> float:
    loads = Counter()
    for shard, size in zip(slot_map.shard_of_slot, slot_bytes):
        loads[shard] += size
    assert set(loads) == set(range(slot_map.n_shards))
    return max(loads.values()) * slot_map.n_shards / sum(slot_bytes)


def assert_contiguous_positions(assignments) -> None:
    positions_by_shard = defaultdict(list)
    for shard, position in assignments:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize(
    "n_shards, least_to_move", [(25, 1 / 25), (20, 4 / 24), (48, 1 / 2)]
)
def test_resharding_moves_near_minimal_data(n_shards, least_to_move):
    sizes = random.Random(0).choices(range(500, 1500), k=4096)
    before = balance_slots(sizes, 24)
    after = balance_slots(sizes, n_shards, before)
    assert (
        after.version == 2
        and max_shard_load_ratio(sizes, before) < 1.01
        and max_shard_load_ratio(sizes, after) < 1.02
    )
    moved_bytes = sum(sizes[slot] for slot in after.moved_since(before))
    assert moved_bytes < 1.02 * least_to_move * sum(sizes)


def test_rebalances_only_when_skew_exceeds_tolerance():
    sizes = [1000] * 4096
    initial_map = balance_slots(sizes, 8)
    assert balance_slots([1500, *sizes[1:]], 8, initial_map) is initial_map
    skewed_sizes = [3000 if shard == 0 else 1000 for shard in initial_map.shard_of_slot]
    rebalanced_map = balance_slots(skewed_sizes, 8, initial_map)
    assert max_shard_load_ratio(skewed_sizes, rebalanced_map) < 1.01
    assert {
        initial_map.shard_of_slot[slot]
        for slot in rebalanced_map.moved_since(initial_map)
    } == {0}


def test_shards_and_writes_edge_case_rows_with_versioned_slot_maps(spark, tmp_path):
    rows = [(n, "one hot text" if n % 3 else random_text(n, 3)) for n in range(600)]
    rows += [
        (None, None),
        (None, None),
        (600, ""),
        (601, "é"),
        (601, "é"),
        (602, "x" * 2000),
    ]
    docs_df = documents(spark, rows)
    map_store = SlotMapStore(spark, str(tmp_path / "maps"))
    three_shard_df, four_shard_df = (
        shard_documents(docs_df, n_shards, map_store) for n_shards in (3, 4)
    )
    expected = [
        (doc_id, len((text or "").encode()) + 8, "extra") for doc_id, text in rows
    ]
    assert collect_sorted(three_shard_df, "doc_id", "size", "hash") == sort_rows(
        expected
    )
    assert_contiguous_positions(collect_sorted(three_shard_df, "shard", "position"))

    write_shards(four_shard_df, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    map_v2 = map_store.version(2)
    assert (
        len(written_rows) == len(rows)
        and map_store.version(1).n_shards == 3
        and map_store.latest() == map_v2
    )
    assert all(
        row.shard == map_v2.shard_of_slot[row.virtual_slot] for row in written_rows
    )
    assert_contiguous_positions((row.shard, row.position) for row in written_rows)
    with pytest.raises(FileExistsError):
        map_store.add(map_v2)


def test_splitting_oversized_slots_preserves_positions(spark, tmp_path, as_if_large):
    rows = [(n, random_text(n % 7, 3)) for n in range(400)] + [
        (None, None),
        (5, "twice"),
    ] * 2
    docs_df = documents(spark, rows)
    map_store = SlotMapStore(spark, str(tmp_path))
    unsplit_df, split_df = (
        shard_documents(docs_df, 3, map_store, 8, task_bytes)
        for task_bytes in (10**9, 200)
    )
    assert collect_sorted(split_df) == collect_sorted(unsplit_df)
    assert "shiftright" in get_physical_plan(
        split_df
    ) and "shiftright" not in get_physical_plan(unsplit_df)


def test_empty_input_produces_uniform_slot_map(spark, tmp_path):
    map_store = SlotMapStore(spark, str(tmp_path))
    assert shard_documents(documents(spark, []), 4, map_store).count() == 0
    assert set(Counter(map_store.latest().shard_of_slot).values()) == {1024}


def test_balances_sample_documents_without_python_udfs(spark, medium):
    result_df = queries.shard_assignment(spark, medium)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    rows, loads = result_df.collect(), Counter()
    for row in rows:
        loads[row.shard] += row["size"]
    assert set(loads) == set(range(24)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )
    assert_contiguous_positions((row.shard, row.slot) for row in rows)
    texts = read_sample_rows(medium, "documents", "doc_id", "text")
    expected = {doc_id: zlib.crc32(text.encode()) for doc_id, text in texts}
    assert {row.doc_id: row.text_crc32 for row in rows} == expected
