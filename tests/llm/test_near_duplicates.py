"""Test DartMinHash similarity estimates and compare near-duplicate clusters with brute force."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    replace_random_words,
    id_sort_key,
    random_text,
    read_sample_rows,
)
from tests.support import sort_rows, collect_sorted
from tillhouse.llm import queries
from tillhouse.llm.darts import (
    NO_DART,
    LshBanding,
    hash_shingle_occurrences,
    compute_signatures,
)
from tillhouse.llm.near_classes import ExactClusterer
from tillhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates

# Synthetic documents: variants above and below the threshold, a transitive chain and edge cases.
CHAIN_WORDS = random_text("chain", 200).split()
EDGE_CASE_DOCS = [
    *(
        (n, replace_random_words(random_text("original", 200), n, n % 8))
        for n in range(16)
    ),
    *((20 + n, " ".join(CHAIN_WORDS[8 * n : 8 * n + 100])) for n in range(10)),
    (30, random_text("exactly 0.8", 14)),
    (31, random_text("exactly 0.8", 12)),
    *[(40, random_text("twice", 30)), (41, None), (42, " \n")] * 2,
    (None, random_text("twice", 30).replace(" ", "\t ")),
    (None, random_text("alone", 30)),
    (43, "two words"),
    (44, "two  words"),
    (45, "tick " * 50),
    (46, "tick " * 100),
]


def count_shingles(text: str | None) -> Counter:
    words = (text or "").split()
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_clusters(docs: list[tuple]) -> list[tuple]:
    shingle_counts = [count_shingles(text) for _, text in docs]
    clusters = [{i} for i in range(len(docs))]
    for i, left in enumerate(shingle_counts):
        for j, right in enumerate(shingle_counts[:i]):
            overlap = sum(
                min(left[shingle], right[shingle])
                for shingle in left.keys() & right.keys()
            )
            if overlap and 9 * overlap >= 4 * (left.total() + right.total()):
                merged = clusters[i] | clusters[j]
                for member in merged:
                    clusters[member] = merged
    return sort_rows(
        (doc_id, min((docs[i][0] for i in members), key=id_sort_key), len(members))
        for (doc_id, _), members in zip(docs, clusters)
    )


@pytest.mark.parametrize(
    "first, second",
    [
        (random_text(1, 300), replace_random_words(random_text(1, 300), 0, 12)),
        ("tick " * 24, "tick " * 84),
        (random_text(2, 6), random_text(2, 7)),
        (random_text(3, 40_000), random_text(3, 30_000)),
    ],
    ids=["edits", "weights", "short", "long"],
)
def test_signatures_estimate_weighted_jaccard_similarity(first, second):
    a = count_shingles(first)
    b = count_shingles(second)
    signatures = compute_signatures(
        hash_shingle_occurrences(pa.array([first, None, second]), 5), 2000
    )
    similarity = (a & b).total() / (a | b).total()
    assert np.mean(signatures[0] == signatures[2]) == pytest.approx(
        similarity, abs=0.04
    )
    assert (signatures[1] == NO_DART).all() and (signatures[0] != NO_DART).all()
    assert (
        compute_signatures(hash_shingle_occurrences(pa.array([second]), 5), 2000)
        == signatures[2]
    ).all()


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_banding_meets_target_false_negative_rate(threshold):
    banding = LshBanding.for_threshold(threshold, 1e-6)
    assert (1 - threshold**banding.rows) ** banding.bands <= 1e-6


def test_clusters_match_brute_force_on_edge_cases(spark):
    docs = EDGE_CASE_DOCS + [
        (50, random_text("long", 30_000)),
        (51, random_text("long", 29_000)),
    ]
    assert collect_sorted(
        cluster_near_duplicates(documents(spark, docs))
    ) == brute_force_clusters(docs)


def test_clusters_match_brute_force_with_oversized_groups_and_boilerplate(spark):
    similar_docs = [
        (100 + n, replace_random_words(random_text("crowd", 100), n, n % 5))
        for n in range(80)
    ]
    similar_docs += [
        (200 + n, replace_random_words(text, -n, 1))
        for n, (_, text) in enumerate(similar_docs[::3])
    ]
    boilerplate_docs = [
        (300 + n, f"{random_text('banner', 50)} {random_text(n // 2, 25)} {n}")
        for n in range(40)
    ]
    docs = EDGE_CASE_DOCS + similar_docs + boilerplate_docs
    clusters_df = cluster_near_duplicates(documents(spark, docs), task_shingles=1200)
    assert collect_sorted(clusters_df) == brute_force_clusters(docs)


def test_prunes_dissimilar_documents_before_tiled_comparison(spark, monkeypatch):
    def make_edited_doc(doc_id: int, n_edits: int) -> tuple:
        words = random_text("form", 100).split()
        for pos in range(5 + doc_id % 25, 80, 25)[:n_edits]:
            words[pos] = f"field{doc_id}"
        return doc_id, " ".join(words)

    def tiled_spy(self, groups_df):
        tiled_row_counts.append(groups_df.count())
        return original_tiled(self, groups_df)

    original_tiled = ExactClusterer._tiled
    tiled_row_counts = []
    monkeypatch.setattr(ExactClusterer, "_tiled", tiled_spy)
    docs = [make_edited_doc(n, 1) for n in range(30)] + [
        make_edited_doc(n, 3) for n in range(30, 90)
    ]
    clusters_df = cluster_near_duplicates(documents(spark, docs), task_shingles=1200)
    assert collect_sorted(clusters_df) == brute_force_clusters(docs)
    assert tiled_row_counts == [30]


def test_keeps_one_row_per_cluster(spark):
    clusters = brute_force_clusters(EDGE_CASE_DOCS)
    singleton_ids = [doc_id for doc_id, _, size in clusters if size == 1]
    representative_ids = {cluster_id for _, cluster_id, size in clusters if size > 1}
    deduped_df = drop_near_duplicates(documents(spark, EDGE_CASE_DOCS))
    assert collect_sorted(deduped_df, "doc_id", "row") == sort_rows(
        (n, "extra") for n in [*singleton_ids, *representative_ids]
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_clusters_match_brute_force_on_sample_data(spark, small):
    expected = brute_force_clusters(
        read_sample_rows(small, "documents", "doc_id", "text")
    )
    assert collect_sorted(queries.near_duplicates(spark, small)) == expected
