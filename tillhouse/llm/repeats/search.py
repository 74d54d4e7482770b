"""Build a suffix index for each group of suffixes and map its repeats back to the documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.documents import (
    DOC_KEY_COLUMNS,
    restore_doc_id,
    select_keyed_texts,
    text_bytes,
    unwrap_rows,
    wrap_rows,
)
from tillhouse.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from tillhouse.llm.repeats.alphabets import Alphabet
from tillhouse.llm.repeats.anchors import MAX_WINDOW
from tillhouse.llm.repeats.prefixes import partition_by_prefix
from tillhouse.llm.repeats.suffixes import (
    EXCERPT_KEY,
    find_branching_suffixes,
    find_repeated_excerpts,
)
from tillhouse.llm.shipping import ship_library
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Keep, materialize, workspace

GROUP_BYTES = 12 << 20

_OCCURRENCE_TYPE = "struct<doc: long, start: int, digest: long>"
_HIT_COLUMNS = {
    "excerpt_high": "long",
    "excerpt_low": "long",
    "offset": "int",
    "first": _OCCURRENCE_TYPE,
    "repeats": f"array<struct<length: int, n_occurrences: long, first: {_OCCURRENCE_TYPE}>>",
}
_REMOVAL_TYPE = pa.struct(
    {
        "n_symbols": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "kept": pa.binary(),
    }
)

type Span = tuple[int, int]


class OccurrenceStats(NamedTuple):
    """The count, earliest occurrence and common preceding symbol of a set of occurrences.

    `left` is None if the preceding symbols differ or any occurrence starts a document.
    """

    copies: int
    first: int
    left: bytes | None

    def plus(self, other: OccurrenceStats) -> OccurrenceStats:
        left = self.left if self.left == other.left else None
        return OccurrenceStats(
            self.copies + other.copies, min(self.first, other.first), left
        )

    @property
    def is_left_diverse(self) -> bool:
        return self.copies > 1 and self.left is None


class Repeat(NamedTuple):
    """A maximal repeat: the common prefix of the suffixes at `[start, stop)` in index order."""

    start: int
    stop: int
    length: int
    copies: int
    first: int


type Index = Callable[
    [list[Sequence], list[OccurrenceStats], int], tuple[list[int], Iterable[Repeat]]
]


@dataclass(frozen=True)
class RepeatSearch:
    """Distributed search for maximal repeats.

    `index` orders a group's suffixes and finds their repeats. `first_depth` is the initial prefix
    length, in symbols, used to partition suffixes into groups.
    """

    alphabet: Alphabet
    index: Index
    min_length: int
    first_depth: int
    group_bytes: int

    def __post_init__(self):
        if not 2 <= self.min_length <= MAX_WINDOW:
            raise ValueError(f"the minimum length must be between 2 and {MAX_WINDOW}")

    def maximal_repeats(self, docs: DataFrame) -> DataFrame:
        with workspace(docs.sparkSession) as keep:
            excerpts, hits = self._hits(docs, whole=True, keep=keep)
            repeats = keep(hits.select(*EXCERPT_KEY, "offset", F.inline("repeats")))
            occurrences = lookup(excerpts, repeats, EXCERPT_KEY, "inner")
            return materialize(
                occurrences.withColumn("start", F.explode("starts")).select(
                    F.xxhash64("first", "length").alias("repeat_id"),
                    "length",
                    "n_occurrences",
                    restore_doc_id("doc").alias("doc_id"),
                    (F.col("start") + F.col("offset")).alias("start"),
                )
            )

    def remove_repeats(
        self,
        docs: DataFrame,
        within_documents: bool,
        adjust: Callable[[Sequence, Span], Span] = lambda symbols, span: span,
    ) -> DataFrame:
        """Remove spans that also occur in an earlier document.

        With `within_documents`, also remove spans that occur earlier in the same document.
        """
        with workspace(docs.sparkSession) as keep:
            excerpts, hits = self._hits(docs, whole=False, keep=keep)
            spans = materialize(
                _find_duplicate_spans(excerpts, hits, within_documents, keep)
            )

        @F.arrow_udf(from_arrow_type(_REMOVAL_TYPE))
        def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
            rows = zip(texts, spans.to_pylist())
            return pa.array(
                [self._without(t.as_py(), s or [], adjust) for t, s in rows],
                _REMOVAL_TYPE,
            )

        docs_with_spans = wrap_rows(docs).join(spans, DOC_KEY_COLUMNS, "left")
        return unwrap_rows(
            docs_with_spans, remove_spans(text_bytes("row.text"), "spans")
        )

    def _hits(
        self, docs: DataFrame, whole: bool, keep: Keep
    ) -> tuple[DataFrame, DataFrame]:
        """Return the excerpt locations and the `repeats` that each of their suffixes starts with."""
        ship_library(docs.sparkSession)
        alphabet = self.alphabet
        min_length = self.min_length
        excerpts = find_repeated_excerpts(
            select_keyed_texts(docs), alphabet, min_length, whole, keep
        )
        suffixes = find_branching_suffixes(excerpts, alphabet, min_length, keep)
        partitions = partition_by_prefix(
            suffixes, alphabet, self.first_depth, min_length, self.group_bytes, keep
        )
        schema = ", ".join(f"{name} {type_}" for name, type_ in _HIT_COLUMNS.items())
        indexed = partitions.grouped.groupBy("group").applyInArrow(
            lambda g: self._indexed(g), schema
        )
        hits = union_all(
            df.select(*_HIT_COLUMNS) for df in (indexed, *partitions.trunk)
        )
        return excerpts.select(*DOC_KEY_COLUMNS, *EXCERPT_KEY, "starts"), hits.where(
            F.size("repeats") > 0
        )

    def _indexed(self, group: pa.Table) -> pa.Table:
        group = group.sort_by("first")
        first_occurrences = group["first"].combine_chunks()
        suffixes = [self.alphabet.split(text) for text in group["text"].to_pylist()]
        columns = (
            group["copies"].to_pylist(),
            range(len(group)),
            group["left"].to_pylist(),
        )
        order, intervals = self.index(
            suffixes, list(map(OccurrenceStats, *columns)), self.min_length
        )
        order = np.array(order)
        intervals = Repeat(*np.array(list(intervals), np.int64).reshape(-1, 5).T)

        # Repeats shorter than the partition prefix span other groups, so the trunk reports them.
        is_complete = (
            intervals.length >= group["depth"].to_numpy()[order[intervals.start]]
        )
        sizes = (intervals.stop - intervals.start) * is_complete
        suffix_indices = order[concat_ranges(intervals.start, sizes)]
        repeat_indices = np.repeat(np.arange(len(sizes)), sizes)[
            np.argsort(suffix_indices, kind="stable")
        ]
        repeats = to_struct_array(
            length=intervals.length[repeat_indices].astype(np.int32),
            n_occurrences=intervals.copies[repeat_indices],
            first=first_occurrences.take(intervals.first[repeat_indices]),
        )
        per_suffix = to_list_array(
            repeats,
            lengths_to_offsets(np.bincount(suffix_indices, minlength=len(group))),
        )
        return group.append_column("repeats", per_suffix).select(list(_HIT_COLUMNS))

    def _without(self, text: bytes, packed_spans: list[int], adjust) -> tuple:
        symbols, merged = self.alphabet.split(text), []
        for start, end in (divmod(span, 1 << 32) for span in sorted(packed_spans)):
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(merged[-1][1], end)
            else:
                merged.append((start, end))
        adjusted = (adjust(symbols, span) for span in merged)
        merged = [(start, end) for start, end in adjusted if start < end]
        bounds = [0, *(bound for span in merged for bound in span), len(symbols)]
        retained = [
            self.alphabet.join(symbols[a:b])
            for a, b in zip(bounds[::2], bounds[1::2])
            if a < b
        ]
        n_removed = sum(end - start for start, end in merged)
        return len(symbols), n_removed, merged, self.alphabet.concatenate(retained)


def _find_duplicate_spans(
    excerpts: DataFrame, hits: DataFrame, within_documents: bool, keep: Keep
) -> DataFrame:
    """Return each document's `spans` that occur earlier, packed as `start * 2^32 + end`.

    In an excerpt's earliest copy, only repeats with an even earlier occurrence are duplicates.
    In later copies, all repeats are duplicates.
    """

    def sort_key(doc: Column, start: Column) -> Column:
        return F.struct(
            doc.alias("doc"), (start if within_documents else F.lit(0)).alias("start")
        )

    def pack_span(start: Column, end: Column) -> Column:
        return F.shiftleft(start.cast("long"), 32) + end

    first = F.col("first")
    offset = F.col("offset")
    start = F.col("start")
    earlier_repeats = F.filter(
        "repeats",
        lambda r: sort_key(r.first.doc, r.first.start)
        < sort_key(first.doc, first.start),
    )
    removals = hits.groupBy(*EXCERPT_KEY).agg(
        F.min(sort_key(first.doc, first.start - offset)).alias("earliest"),
        F.collect_list(
            pack_span(offset, offset + F.array_max(earlier_repeats.length))
        ).alias("of_earliest"),
        F.max(F.when(offset == 0, F.array_max("repeats.length")))
        .cast("long")
        .alias("of_others"),
    )
    is_later_copy = F.col("earliest") < sort_key(F.col("doc"), start)
    duplicate_spans = F.when(is_later_copy, F.array("of_others")).otherwise(
        F.col("of_earliest")
    )
    return (
        lookup(excerpts, keep(removals), EXCERPT_KEY, "inner")
        .withColumn("start", F.explode("starts"))
        .select(*DOC_KEY_COLUMNS, "start", F.explode(duplicate_spans).alias("span"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set(F.col("span") + pack_span(start, start)).alias("spans"))
    )
