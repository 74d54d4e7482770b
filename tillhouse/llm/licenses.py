"""Scan documents for exact matches of licence templates.

All words in a batch are hashed in one vectorized pass, and a template's automaton runs only at
positions where its prefix matches. Nearly all text is therefore skipped without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.documents import text_bytes, with_result_columns
from tillhouse.llm.license_templates import STANDARD_TEMPLATES
from tillhouse.llm.ragged import RaggedArray, chunk_slices, to_struct_array
from tillhouse.llm.shipping import ship_library
from tillhouse.llm.token_automaton import WORD_TRANSLATION_TABLE, TokenAutomaton
from tillhouse.llm.words import Words

_PREFIX_WORDS = 3
_BATCH_BYTES = 1 << 19
_MATCH_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "label": pa.string(),
        "n_words": pa.int64(),
        "n_template_words": pa.int64(),
        "start_byte": pa.int64(),
        "end_byte": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def scan_licenses(
    docs: DataFrame, templates: Iterable[tuple[str, str]] = STANDARD_TEMPLATES
) -> DataFrame:
    """Match (label, markup) templates at every word position in each `text`.

    Adds `n_words`; all `matches`, including overlapping ones, ordered by `first_word`; their
    distinct, sorted `labels`; and `score`, the highest fraction of literal (non-wildcard) words in
    any match. Same-named columns are replaced. A null or empty text has no words, no matches and
    score 0. Duplicate rows are scanned independently. There is no shuffle.
    """
    ship_library(docs.sparkSession)
    scanner = _LicenseScanner(templates)

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [scanner.scan(texts[rows]) for rows in chunk_slices(texts, _BATCH_BYTES)]
        )

    match_scores = F.transform(
        "matches", lambda match: match.n_template_words / match.n_words
    )
    return with_result_columns(docs, scan_batch(text_bytes("text"))).withColumns(
        {
            "labels": F.sort_array(F.array_distinct("matches.label")),
            "score": F.coalesce(F.array_max(match_scores), F.lit(0.0)),
        }
    )


class _LicenseScanner:
    def __init__(self, templates: Iterable[tuple[str, str]]):
        self._by_first_word: dict[np.uint64, list] = {}
        for label, markup in templates:
            automaton = TokenAutomaton.compile(markup)
            prefix = RaggedArray.of_rows(automaton.opening(_PREFIX_WORDS), np.uint8)
            first_hash, *next_hashes = Words.of(prefix).hashes().values
            self._by_first_word.setdefault(first_hash, []).append(
                (label, automaton, next_hashes)
            )

    def scan(self, column: pa.Array) -> pa.StructArray:
        texts = RaggedArray.of_bytes(column)
        normalized = np.frombuffer(
            texts.values.tobytes().translate(WORD_TRANSLATION_TABLE), np.uint8
        )
        words = Words.of(RaggedArray(normalized, texts.offsets))
        hashes = words.hashes()
        matches = [[] for _ in range(len(texts))]
        for label, automaton, starts in self._openings(hashes.values):
            for start, row in zip(starts.tolist(), hashes.row_at(starts).tolist()):
                if match := automaton.match(
                    words[n] for n in range(start, words.offsets[row + 1])
                ):
                    n_words, n_template_words = match
                    start_byte = words.starts[start] - texts.offsets[row]
                    end_byte = words.ends[start + n_words - 1] - texts.offsets[row]
                    first_word = start - words.offsets[row]
                    matches[row].append(
                        (
                            first_word,
                            label,
                            n_words,
                            n_template_words,
                            start_byte,
                            end_byte,
                        )
                    )
        sorted_matches = pa.array(map(sorted, matches), pa.list_(_MATCH_TYPE))
        return to_struct_array(n_words=hashes.lengths, matches=sorted_matches)

    def _openings(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[str, TokenAutomaton, np.ndarray]]:
        for first_hash, templates in self._by_first_word.items():
            positions = np.flatnonzero(hashes == first_hash)
            for label, automaton, next_hashes in templates:
                starts = positions
                for offset, word_hash in enumerate(next_hashes, start=1):
                    starts = starts[
                        hashes.take(starts + offset, mode="clip") == word_hash
                    ]
                yield label, automaton, starts
