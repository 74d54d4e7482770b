"""Test that containment search returns the same pairs as a brute-force comparison."""

import re

import pytest

from tests.llm.support import documents, replace_random_words, create_df, random_text
from tests.support import (
    assert_matches_sql,
    sort_rows,
    force_large_scale_paths,
    collect_sorted,
)
from tillhouse.crosscheck import build_sql
from tillhouse.llm import queries
from tillhouse.llm.decontamination import drop_contaminated, find_contamination

# Synthetic benchmark items of varying length, and documents containing them with 0 to 3 word edits.
SIZES = [5, 6, 9, 14, 19, 29, 54, 104, 300]
ITEMS = [(n, random_text(("item", n), size)) for n, size in enumerate(SIZES)]
DOCS = [
    (
        10 * n + edits,
        f"{random_text((n, edits), 40)} {replace_random_words(text, n, edits)} {random_text((edits, n), 9)}",
    )
    for n, text in ITEMS
    for edits in range(4)
]
DOCS += [
    (100, random_text("long", 30_000) + " " + ITEMS[0][1]),
    (101, ITEMS[3][1].upper().replace(" ", ",\n")),
    (102, " ".join(ITEMS[3][1].split()[:12])),
    (103, " ".join(ITEMS[3][1].split()[:11] * 3)),
    *[(104, ITEMS[4][1]), (None, ITEMS[5][1])] * 2,
    *((n, ITEMS[2][1]) for n in range(200, 230)),
    (104, "same id but clean"),
    (105, None),
    (106, ""),
    (107, "too short"),
]
EDGE_CASE_ITEMS = [
    *ITEMS,
    ITEMS[1],
    (None, ITEMS[6][1]),
    (20, None),
    (21, ""),
    (22, "too short"),
]


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_contamination(threshold_pct: int) -> list[tuple]:
    return sort_rows(
        (doc_id, item_id, len(item), len(item & doc), len(item & doc) / len(item))
        for doc_id, doc in ((doc_id, shingles(text)) for doc_id, text in set(DOCS))
        for item_id, item in (
            (item_id, shingles(text)) for item_id, text in set(EDGE_CASE_ITEMS)
        )
        if item and 100 * len(item & doc) >= threshold_pct * len(item)
    )


@pytest.fixture
def items(spark):
    return create_df(spark, "item_id long, text string", EDGE_CASE_ITEMS)


def test_pairs_match_brute_force(spark, items):
    assert collect_sorted(
        find_contamination(documents(spark, DOCS), items)
    ) == brute_force_contamination(80)


def test_non_broadcast_path_matches_brute_force_at_lower_threshold(spark, items):
    with force_large_scale_paths(spark):
        assert collect_sorted(
            find_contamination(documents(spark, DOCS), items, 0.5)
        ) == brute_force_contamination(50)


def test_drops_only_contaminated_rows(spark, items):
    contaminated_ids = {doc_id for doc_id, *_ in brute_force_contamination(80)}
    expected = [(*row, "extra") for row in DOCS if row[0] not in contaminated_ids]
    expected.append((104, "same id but clean", "extra"))
    clean_df = drop_contaminated(documents(spark, DOCS), items)
    assert collect_sorted(clean_df, "doc_id", "text", "digest") == sort_rows(expected)


def test_handles_empty_input(spark, items):
    assert find_contamination(documents(spark, []), items).count() == 0
    assert drop_contaminated(documents(spark, DOCS), items.limit(0)).count() == len(
        DOCS
    )


def test_benchmark_leaks_match_sql_on_sample_data(spark, medium):
    assert_matches_sql(
        queries.benchmark_leaks(spark, medium), medium, build_sql("benchmark_leaks")
    )
