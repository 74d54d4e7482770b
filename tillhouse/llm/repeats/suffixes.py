"""Select the suffixes that can start a maximal repeat, using a coarse pass and a fine pass.

The coarse pass probes one anchor per segment of windows. An excerpt starts where an anchor repeats
with a different left context, and extends as long as the anchors repeat. The fine pass probes every
window in the first segment of each distinct excerpt, using the preceding symbol as context.
Hashes only select candidates: every reported repeat is verified symbol by symbol.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.documents import DOC_KEY_COLUMNS
from tillhouse.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)
from tillhouse.llm.repeats.alphabets import Alphabet
from tillhouse.llm.repeats.anchors import Windows
from tillhouse.llm.repeats.sieve import (
    CHUNK_BYTES,
    REPEATED,
    VARIED,
    Notes,
    Probes,
    resolve_probes,
)
from tillhouse.llm.words import mix64
from tillhouse.operators.frames import total
from tillhouse.sources.scratch import Keep

EXCERPT_KEY = ["excerpt_high", "excerpt_low"]

_EXCERPT_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "digest": pa.int64(),
        "text": pa.binary(),
        "left": pa.binary(),
        "length": pa.int32(),
        "width": pa.int32(),
        "starts": pa.list_(pa.int32()),
    }
)


def find_repeated_excerpts(
    texts: DataFrame, alphabet: Alphabet, window: int, whole: bool, keep: Keep
) -> DataFrame:
    """Return each document's excerpts of repeated text, with their positions in `starts`.

    With `whole`, excerpts can overlap and `left` holds the preceding symbol (null at the start of
    a document). Otherwise, an excerpt ends where the next one starts and is treated as a separate
    document. This splits long repeats into overlapping pieces, but keeps the total excerpt size
    linear in the corpus size.
    """
    bounds = resolve_probes(
        texts,
        3 * total(texts, F.length("text")) // window,
        partial(_build_anchor_probes, alphabet=alphabet, window=window),
        partial(_excerpt_bounds, window=window, whole=whole),
        "doc long, digest long, bounds array<int>",
    )
    texts_with_bounds = texts.join(
        keep(bounds.dropDuplicates(DOC_KEY_COLUMNS)), DOC_KEY_COLUMNS
    )
    excerpts = texts_with_bounds.mapInArrow(
        partial(_extract_excerpts, alphabet=alphabet, whole=whole),
        from_arrow_schema(_EXCERPT_SCHEMA),
    )
    key_columns = {
        name: F.xxhash64(F.lit(name), "text", "left") for name in EXCERPT_KEY
    }
    return keep(excerpts.withColumns(key_columns))


def find_branching_suffixes(
    excerpts: DataFrame, alphabet: Alphabet, window: int, keep: Keep
) -> DataFrame:
    """Return the suffixes of distinct excerpts whose first window is left-diverse.

    `offset` is the suffix's position in its excerpt, `copies` is the excerpt's occurrence count,
    and `first` is the suffix's location in the earliest copy.
    """
    distinct_excerpts = keep(
        excerpts.groupBy(*EXCERPT_KEY).agg(
            *(
                F.first(name).alias(name)
                for name in ("text", "left", "length", "width")
            ),
            F.sum(F.size("starts")).alias("copies"),
            F.min(
                F.struct("doc", F.array_min("starts").alias("start"), "digest")
            ).alias("first"),
        )
    )
    offsets = resolve_probes(
        distinct_excerpts.drop("first", "length"),
        total(distinct_excerpts, "width"),
        partial(_build_window_probes, alphabet=alphabet, window=window),
        _branching_offsets,
        "excerpt_high long, excerpt_low long, offsets array<int>",
    )
    text, offset = F.col("text"), F.col("offset")
    left_symbol = F.when(
        offset > 0, alphabet.slice(text, offset - 1, offset)
    ).otherwise(F.col("left"))
    return keep(
        distinct_excerpts.join(offsets, EXCERPT_KEY)
        .withColumn("offset", F.explode("offsets"))
        .select(
            *EXCERPT_KEY,
            "offset",
            alphabet.slice(text, offset, F.col("length")).alias("text"),
            left_symbol.alias("left"),
            (F.col("length") - offset).alias("length"),
            "copies",
            F.col("first")
            .withField("start", F.col("first.start") + offset)
            .alias("first"),
        )
    )


def _build_anchor_probes(
    batch: pa.RecordBatch, alphabet: Alphabet, window: int
) -> Probes:
    """Build one probe per anchor.

    The context starts one symbol before the earliest window that can select the anchor.
    """
    windows = Windows(alphabet.codes(batch["text"]), window)
    segments = windows.segments()
    context_starts = segments.anchors - windows.choices
    notes = {name: batch[name].to_numpy() for name in DOC_KEY_COLUMNS} | {
        "counts": np.bincount(segments.rows, minlength=len(batch)),
        "widths": segments.widths.astype(np.min_scalar_type(windows.choices)),
    }
    return Probes(
        windows.hashes(segments.anchors.astype(np.intp), windows.anchor_length),
        windows.hashes(np.maximum(context_starts, 0, dtype=np.intp), windows.choices),
        VARIED * (context_starts < windows.texts.starts[segments.rows]),
        notes,
    )


def _excerpt_bounds(
    notes: Notes, states: np.ndarray, window: int, whole: bool
) -> pa.Table:
    """Return each document's excerpts as flattened (start, end, first segment width) triples."""
    segments = RaggedArray.of_lengths(notes["widths"], notes["counts"])
    is_start = states == REPEATED | VARIED
    is_boundary = np.append((states & REPEATED == 0) | (is_start & (not whole)), True)
    is_boundary[segments.starts] = True
    start_segments = np.flatnonzero(is_start)
    boundaries = np.flatnonzero(is_boundary)
    end_segments = boundaries[np.searchsorted(boundaries, start_segments, side="right")]

    window_offsets = lengths_to_offsets(segments.values)
    rows = segments.row_at(start_segments)
    doc_offsets = window_offsets[segments.starts[rows]]
    starts = window_offsets[start_segments] - doc_offsets
    ends = window_offsets[end_segments] - doc_offsets + window - 1
    triples = np.column_stack([starts, ends, segments.values[start_segments]]).astype(
        np.int32
    )
    bounds = RaggedArray.of_lengths(
        triples.ravel(), 3 * np.bincount(rows, minlength=len(segments))
    )
    columns = {name: notes[name] for name in DOC_KEY_COLUMNS} | {
        "bounds": bounds.to_lists()
    }
    return pa.table(columns).filter(bounds.lengths > 0)


def _extract_excerpts(batches, alphabet: Alphabet, whole: bool):
    for batch in batches:
        for chunk in chunk_slices(batch["text"], CHUNK_BYTES):
            rows = []
            for doc in batch[chunk].to_pylist():
                symbols, bounds, starts_by_excerpt = (
                    alphabet.split(doc["text"]),
                    doc["bounds"],
                    {},
                )
                for start, end, width in zip(bounds[0::3], bounds[1::3], bounds[2::3]):
                    left = (
                        alphabet.join(symbols[start - 1 : start])
                        if whole and start
                        else None
                    )
                    excerpt = (
                        alphabet.join(symbols[start:end]),
                        left,
                        end - start,
                        width,
                    )
                    starts_by_excerpt.setdefault(excerpt, []).append(start)
                rows += (
                    (doc["doc"], doc["digest"], *e, starts)
                    for e, starts in starts_by_excerpt.items()
                )
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_EXCERPT_SCHEMA))
            )


def _build_window_probes(
    batch: pa.RecordBatch, alphabet: Alphabet, window: int
) -> Probes:
    texts = alphabet.codes(batch["text"])
    left_symbols = alphabet.codes(batch["left"])
    widths = batch["width"].to_numpy()
    starts = concat_ranges(texts.starts, widths)
    first_probes = lengths_to_offsets(widths)[:-1]
    contexts = texts.values[starts - 1].astype(np.uint64)
    contexts[first_probes[left_symbols.lengths > 0]] = left_symbols.values
    states = REPEATED * np.repeat(batch["copies"].to_numpy() > 1, widths)
    states[first_probes[left_symbols.lengths == 0]] |= VARIED
    notes = {name: batch[name].to_numpy() for name in EXCERPT_KEY} | {"widths": widths}
    return Probes(
        Windows(texts, window).hashes(starts, window), mix64(contexts), states, notes
    )


def _branching_offsets(notes: Notes, states: np.ndarray) -> pa.Table:
    offsets = RaggedArray.of_lengths(
        concat_ranges(0, notes["widths"]).astype(np.int32), notes["widths"]
    )
    offsets = offsets.where(states == REPEATED | VARIED)
    columns = {name: notes[name] for name in EXCERPT_KEY} | {
        "offsets": offsets.to_lists()
    }
    return pa.table(columns).filter(offsets.lengths > 0)
