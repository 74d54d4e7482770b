"""Word-level deduplication using prefix-partitioned suffix trees.

Suffixes are partitioned by their first word, or by a longer prefix when a partition is too large
for one task. Each task builds the compressed subtrees for its prefixes. An internal node is a
maximal repeat if it meets the minimum depth and is left-diverse (its suffixes are preceded by
different words). Suffixes that cannot fall under such a node are filtered out first; see
`tillhouse.llm.repeats`.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.repeats.alphabets import WordAlphabet, common_prefix_length
from tillhouse.llm.repeats.search import (
    GROUP_BYTES,
    Repeat,
    RepeatSearch,
    OccurrenceStats,
)

MIN_WORDS = 20


def maximal_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least `min_words` words.

    Output columns are `repeat_id`, `length`, `n_occurrences`, `doc_id` and `start` (a zero-based
    word offset). Repeats never span documents, but may overlap or nest. Null texts yield no
    repeats, null ids stay null, each duplicate row counts as an occurrence, and other columns are
    ignored. Periodic text yields a quadratic number of occurrences; `remove_repeated_words` avoids
    that cost.
    """
    return _build_search(min_words, group_bytes).maximal_repeats(docs)


def remove_repeated_words(
    docs: DataFrame, min_words: int = MIN_WORDS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove each run of `min_words` words that also occurs earlier, by `doc_id` and position.

    Adds or overwrites the columns `n_symbols` (word count), `n_removed`, `removed` (spans) and
    `kept` (remaining words joined by spaces). Words are split on ASCII whitespace and compared
    without normalization. Duplicates are detected in the original input, not in the text left
    after removal.

    Returns one row per input row. A null text has no words, and null ids sort last. Rows with the
    same id are compared by position only, so duplicate rows get identical results. Texts are never
    truncated.
    """
    deduplicated = _build_search(min_words, group_bytes).remove_repeats(
        docs, within_documents=True
    )
    return deduplicated.withColumn("kept", F.col("kept").cast("string"))


@dataclass(slots=True)
class _Node:
    """Suffix tree node with path label `words[:depth]`. `ending` lists suffixes that end here."""

    depth: int
    words: list[bytes]
    children: dict[bytes, _Node] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)

    def insert(self, words: list[bytes], suffix_index: int) -> None:
        node = self
        while node.depth < len(words):
            child = node.children.get(words[node.depth])
            if child is None:
                child = _Node(len(words), words)
            else:
                edge = slice(node.depth, child.depth)
                match_depth = node.depth + common_prefix_length(
                    words[edge], child.words[edge]
                )
                if match_depth < child.depth:
                    child = _Node(match_depth, words, {child.words[match_depth]: child})
            node.children[words[node.depth]] = child
            node = child
        node.ending.append(suffix_index)


def build_suffix_tree(
    suffixes: list[list[bytes]], tallies: list[OccurrenceStats], min_length: int
) -> tuple[list[int], list[Repeat]]:
    """Return suffix indices in depth-first order and left-diverse nodes of depth >= `min_length`."""
    root = _Node(0, [])
    for suffix_index, words in enumerate(suffixes):
        root.insert(words, suffix_index)

    def enter_node(node: _Node) -> tuple:
        start = len(order)
        order.extend(node.ending)
        return (
            node.depth,
            start,
            iter(node.children.values()),
            [tallies[i] for i in node.ending],
        )

    order, repeats = [], []
    stack = [enter_node(root)]
    while stack:
        depth, start, children, subtree_stats = stack[-1]
        if child := next(children, None):
            stack.append(enter_node(child))
            continue
        stack.pop()
        if depth >= min_length:
            stats = reduce(OccurrenceStats.plus, subtree_stats)
            stack[-1][-1].append(stats)
            if stats.is_left_diverse:
                repeats.append(
                    Repeat(start, len(order), depth, stats.copies, stats.first)
                )
    return order, repeats


def _build_search(min_words: int, group_bytes: int) -> RepeatSearch:
    return RepeatSearch(WordAlphabet(), build_suffix_tree, min_words, 1, group_bytes)
