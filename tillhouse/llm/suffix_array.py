"""Byte-level deduplication using the LCP interval tree of an enhanced suffix array.

Suffixes with a common prefix form an interval of the suffix array, and these intervals nest to form
a tree. A single stack-based scan visits them bottom-up (Abouelhoda, Kurtz and Ohlebusch, 2004). An
interval whose suffixes are preceded by different bytes is a maximal repeat, and lists all its
occurrences.

The full array is never built. It holds only suffixes that can start a maximal repeat, and is
partitioned by prefix into groups that each fit in a task; see `tillhouse.llm.repeats`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame

from tillhouse.llm.repeats.alphabets import ByteAlphabet, common_prefix_length
from tillhouse.llm.repeats.search import (
    GROUP_BYTES,
    Repeat,
    RepeatSearch,
    Span,
    OccurrenceStats,
)

MIN_BYTES = 50


def maximal_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least `min_bytes` UTF-8 bytes.

    Output columns are `repeat_id`, `length`, `n_occurrences`, `doc_id` and `start` (0-based).
    Repeats never cross document boundaries, but may overlap or occur within a single document.
    Null texts have no repeats, null ids are reported as null, each duplicate row counts as an
    occurrence, and other columns are ignored. Periodic text produces a quadratic number of
    occurrences; `remove_repeated_bytes` avoids that cost.
    """
    return _build_search(min_bytes, group_bytes).maximal_repeats(docs)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Remove every span of `min_bytes` bytes also found in a document with a smaller `doc_id`.

    Adds `n_symbols` (bytes), `n_removed`, the `removed` spans and the `kept` bytes, replacing any
    existing columns with those names. Spans are matched against the original input. With
    `whole_characters`, spans shrink to character boundaries so the output remains valid UTF-8.

    Every input row is returned, and empty input gives empty output. Null text is treated as
    empty, and null ids sort last. Rows that share an id, including duplicate rows, are not
    deduplicated against each other. Texts are searched in full regardless of length.
    """
    search = _build_search(min_bytes, group_bytes)
    if whole_characters:
        return search.remove_repeats(
            docs, within_documents=False, adjust=_align_to_char_boundaries
        )
    return search.remove_repeats(docs, within_documents=False)


def build_enhanced_suffix_array(
    suffixes: list[bytes], tallies: list[OccurrenceStats], min_length: int
) -> tuple[list[int], Iterator[Repeat]]:
    """Return the suffix array and its left-diverse intervals with an LCP of at least `min_length`."""
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp_array = [
        common_prefix_length(suffixes[a], suffixes[b])
        for a, b in pairwise(suffix_array)
    ] + [0]

    def iter_repeats() -> Iterator[Repeat]:
        open_intervals: list[tuple[int, int, OccurrenceStats]] = []
        for rank, (suffix_index, next_lcp) in enumerate(zip(suffix_array, lcp_array)):
            length = len(suffixes[suffix_index])
            start = rank
            stats = tallies[suffix_index]
            while True:
                if open_intervals and open_intervals[-1][0] == length:
                    _, start, sibling_stats = open_intervals.pop()
                    stats = sibling_stats.plus(stats)
                if length == next_lcp:
                    break
                if length >= min_length and stats.is_left_diverse:
                    yield Repeat(start, rank + 1, length, stats.copies, stats.first)
                length = max(next_lcp, open_intervals[-1][0] if open_intervals else 0)
            open_intervals.append((length, start, stats))

    return suffix_array, iter_repeats()


def _build_search(min_bytes: int, group_bytes: int) -> RepeatSearch:
    return RepeatSearch(
        ByteAlphabet(), build_enhanced_suffix_array, min_bytes, min_bytes, group_bytes
    )


def _align_to_char_boundaries(text: bytes, span: Span) -> Span:
    def is_continuation_byte(position: int) -> bool:
        return position < len(text) and text[position] & 0xC0 == 0x80

    start, end = span
    while start < end and is_continuation_byte(start):
        start += 1
    while start < end and is_continuation_byte(end):
        end -= 1
    return start, end
