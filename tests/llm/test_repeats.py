"""Test suffix trees and suffix arrays against a brute-force search over all substrings."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    replace_random_words,
    id_sort_key,
    random_text,
    read_sample_rows,
)
from tests.support import assert_matches_sql, sort_rows, collect_sorted
from tillhouse.crosscheck import build_sql
from tillhouse.llm import queries, suffix_array, suffix_tree
from tillhouse.llm.ragged import RaggedArray
from tillhouse.llm.repeats.anchors import Windows
from tillhouse.llm.repeats.search import OccurrenceStats

PASSAGE = random_text("passage", 60)
# Synthetic documents: partial copies of one passage, near duplicates, periodic text and edge cases.
DOCS = [
    *(
        (n, f"{random_text(n, 5)} {PASSAGE[: 500 - 3 * n]} {random_text(-n, 4)}")
        for n in range(10, 50)
    ),
    *(
        (n, replace_random_words(random_text("original", 150), n, n % 4))
        for n in range(50, 62)
    ),
    *[(3, random_text("twice", 30))] * 2,
    (3, random_text("other", 25) + " " + random_text("twice", 30)),
    (4, "\n".join([random_text("line", 21)] * 3)),
    (5, "tick tock " * 200),
    (6, "z" * 400 + " tock\ttick" * 15),
    (7, "z" * 49),
    (8, random_text("long", 20_000) + " " + random_text("tail", 22)),
    (-9, random_text("tail", 22)),
    (None, PASSAGE),
    (None, None),
    (70, ""),
]


def brute_force_repeats(texts: list, min_length: int) -> list:
    """Return (length, occurrences) for each repeat that cannot be extended left or right."""
    occurrences_by_substring = defaultdict(list)
    for doc, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                left = text[start - 1] if start else object()
                right = text[end] if end < len(text) else object()
                occurrences_by_substring[tuple(text[start:end])].append(
                    (doc, start, left, right)
                )
    return sorted(
        (len(substring), sorted(occ[:2] for occ in occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if len({occ[2] for occ in occurrences}) > 1
        and len({occ[3] for occ in occurrences}) > 1
    )


def brute_force_retained_spans(
    docs: list[tuple], window: int, within_documents: bool
) -> list[list]:
    def iter_ngrams(doc_id, symbols):
        for start in range(len(symbols) - window + 1):
            rank = id_sort_key(doc_id), start * within_documents
            yield start, symbols[start : start + window], rank

    min_ranks, retained = {}, []
    for _, ngram, rank in (occ for doc in docs for occ in iter_ngrams(*doc)):
        min_ranks[ngram] = min(rank, min_ranks.get(ngram, rank))
    for doc_id, symbols in docs:
        removal_mask = bytearray(len(symbols))
        for start, ngram, rank in iter_ngrams(doc_id, symbols):
            if min_ranks[ngram] < rank:
                removal_mask[start : start + window] = b"\1" * window
        retained.append(
            [
                symbol
                for symbol, is_removed in zip(symbols, removal_mask)
                if not is_removed
            ]
        )
    return retained


def random_binary_texts(seed: int, n_texts: int) -> list[str]:
    rng = random.Random(seed)
    texts = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(n_texts)]
    return texts + texts[:2]


@pytest.mark.parametrize(
    "index", [suffix_array.build_enhanced_suffix_array, suffix_tree.build_suffix_tree]
)
@pytest.mark.parametrize("seed", range(5))
def test_full_suffix_index_finds_all_maximal_repeats(index, seed):
    texts = [text.encode() for text in random_binary_texts(seed, 6)]
    positions = [
        (doc, start) for doc, text in enumerate(texts) for start in range(len(text))
    ]
    left_symbols = (
        texts[doc][start - 1] if start else None for doc, start in positions
    )
    stats = [OccurrenceStats(1, n, left) for n, left in enumerate(left_symbols)]
    order, repeats = index([texts[doc][start:] for doc, start in positions], stats, 3)
    actual = []
    for repeat in repeats:
        suffix_ids = sorted(order[repeat.start : repeat.stop])
        assert (repeat.copies, repeat.first) == (len(suffix_ids), suffix_ids[0])
        actual.append((repeat.length, [positions[n] for n in suffix_ids]))
    assert sorted(actual) == brute_force_repeats(texts, 3)


@pytest.mark.parametrize("length", [2, 7, 24, 50])
def test_segments_partition_windows_with_consistent_anchors(length):
    texts = [(text or "").encode()[:40_000] for _, text in DOCS]
    windows = Windows(RaggedArray.of_bytes(pa.array(texts)), length)
    segments = windows.segments()
    concatenated = b"".join(texts)
    anchor_offsets = {}
    assert segments.widths.sum() == sum(
        max(len(text) - length + 1, 0) for text in texts
    )
    for segment_start, width, anchor in zip(
        segments.starts, segments.widths, segments.anchors
    ):
        for start in range(segment_start, segment_start + width):
            offset = anchor - start
            assert 0 <= offset <= length - windows.anchor_length
            assert (
                anchor_offsets.setdefault(concatenated[start : start + length], offset)
                == offset
            )


@pytest.mark.parametrize("module, gap", [(suffix_array, ""), (suffix_tree, " ")])
def test_maximal_repeats_include_all_occurrences(spark, module, gap):
    texts = random_binary_texts(0, 30) + [
        "xxcdefghijkyy",
        "xxcdefghijkyy",
        "cdefghijkz",
        "c" * 12,
    ]
    docs = documents(spark, [*enumerate(map(gap.join, texts)), (99, None)])
    groups = defaultdict(list)
    for row in module.maximal_repeats(
        docs, 6, group_bytes=20_000 if gap else 1_300
    ).collect():
        groups[row.repeat_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    assert all(
        len(occurrences) == count for (_, _, count), occurrences in groups.items()
    )
    actual = sorted(
        (length, sorted(occurrences)) for (_, length, _), occurrences in groups.items()
    )
    assert actual == brute_force_repeats(texts, 6)


def test_removes_repeated_bytes_when_skewed_passage_exceeds_task_limit(spark):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in DOCS]
    expected = [
        (doc_id, len(text), len(text) - len(retained), bytes(retained), "extra")
        for (doc_id, text), retained in zip(
            texts, brute_force_retained_spans(texts, 50, False)
        )
    ]
    result_df = suffix_array.remove_repeated_bytes(
        documents(spark, DOCS), group_bytes=15_000
    )
    actual = collect_sorted(
        result_df, "doc_id", "n_symbols", "n_removed", "kept", "spans"
    )
    assert actual == sort_rows(expected)


def test_removes_repeated_words(spark):
    texts = [(doc_id, tuple((text or "").split())) for doc_id, text in DOCS]
    expected = [
        (doc_id, len(words), len(words) - len(retained), " ".join(retained), "extra")
        for (doc_id, words), retained in zip(
            texts, brute_force_retained_spans(texts, 20, True)
        )
    ]
    result_df = suffix_tree.remove_repeated_words(documents(spark, DOCS))
    actual = collect_sorted(
        result_df, "doc_id", "n_symbols", "n_removed", "kept", "spans"
    )
    assert actual == sort_rows(expected)


def test_handles_empty_input(spark):
    assert suffix_array.remove_repeated_bytes(documents(spark, [])).count() == 0
    assert suffix_tree.remove_repeated_words(documents(spark, [])).count() == 0


def test_repeated_bytes_match_brute_force_on_sample_data(spark, small):
    texts = [
        (n, text.encode())
        for n, text in read_sample_rows(small, "documents", "doc_id", "text")
    ]
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(retained),
            hashlib.sha256(bytes(retained)).hexdigest(),
        )
        for (doc_id, text), retained in zip(
            texts, brute_force_retained_spans(texts, 50, False)
        )
    ]
    actual = collect_sorted(queries.repeated_bytes(spark, small))
    assert [row[:3] + row[4:] for row in actual] == expected
    assert all(
        bool(n_removed) <= n_spans <= n_removed / 50
        for _, _, n_removed, n_spans, _ in actual
    )


def test_repeated_words_match_sql_on_sample_data(spark, small):
    assert_matches_sql(
        queries.repeated_words(spark, small), small, build_sql("repeated_words")
    )
