"""Language identification by multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased and all other characters are treated as spaces. Training counts the n-grams
of all labelled texts, pre-aggregating within each task. The model is a broadcast matrix of
log-probabilities whose size depends only on the number of languages and hash bits. A batch of
texts is represented as a sparse n-gram matrix and scored by multiplying it with the model matrix.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import with_result_columns
from tillhouse.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    chunk_slices,
    to_struct_array,
)
from tillhouse.llm.shipping import ship_library

UNDETERMINED = "und"
MAX_LANGUAGES = 200
MIN_SCORE = 0.65

_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_BYTES = 1 << 20
_BLOCK_CHARACTERS = 1 << 15


@dataclass(frozen=True)
class _NgramBlock:
    """A sparse matrix block holding the n-grams that end at each character, grouped by length."""

    rows: slice
    row_starts: np.ndarray
    is_letter: np.ndarray
    features: list[np.ndarray]

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.row_starts, dtype=np.float64)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to `longest` characters into `2 ** bits` features."""

    longest: int = 3
    bits: int = 17

    def blocks(self, texts: pa.Array) -> Iterator[_NgramBlock]:
        """Yield the hashed n-grams of the full texts in blocks that fit the CPU cache."""
        padding = " " * self.longest
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), padding, "")
        joined = padding + RaggedArray.of_bytes(padded).values.tobytes().decode()
        code_points = _build_case_folding_table().take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        for start in range(0, offsets[-1], _BLOCK_CHARACTERS):
            size = min(_BLOCK_CHARACTERS, offsets[-1] - start)
            window = code_points[start : start + len(padding) + size]
            hashes, features = np.zeros_like(window), []
            for length in range(1, self.longest + 1):
                hashes = (
                    (hashes ^ hashes >> 15)[:-1] + window[length:]
                ) * _HASH_MULTIPLIER
                features.append((hashes[-size:] >> (32 - self.bits)).astype(np.intp))
            first_row = np.searchsorted(offsets, start, side="right") - 1
            rows = slice(first_row, np.searchsorted(offsets, start + size))
            row_starts = np.maximum(offsets[rows] - start, 0)
            yield _NgramBlock(
                rows, row_starts, window[-size:] != _SPACE_CODE_POINT, features
            )

    def blank_features(self) -> list[int]:
        return [features[0] for features in next(self.blocks(pa.array([""]))).features]


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes classifier. Features absent from training are `unseen` and have zero weight."""

    ngrams: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    unseen: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        if not self.languages:
            return to_struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        log_scores = np.tile(self.log_priors, (len(texts), 1))
        n_letters, n_unseen = np.zeros((2, len(texts)))
        for block in self.ngrams.blocks(texts):
            n_letters[block.rows] += block.row_sums(block.is_letter)
            n_unseen[block.rows] += block.row_sums(
                block.is_letter & self.unseen[block.features[0]]
            )
            for lang_index, weights in enumerate(self.log_probabilities):
                for features in block.features:
                    log_scores[block.rows, lang_index] += block.row_sums(
                        weights.take(features)
                    )

        # Each character was counted once per n-gram length, which overstates the odds.
        odds = np.exp(
            (log_scores - log_scores.max(axis=1, keepdims=True)) / self.ngrams.longest
        )
        seen_fraction = (n_letters - n_unseen) / np.maximum(n_letters, 1)
        predictions = np.where(
            n_letters > 0, log_scores.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            lang_pred=labels.take(predictions), score=seen_fraction / odds.sum(axis=1)
        )


def fit_language_model(
    labelled: DataFrame,
    ngrams: NgramHasher = NgramHasher(),
    smoothing: float = 0.5,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train on the full `text` of every row with a non-null `lang`, including duplicate rows.

    Raises `ValueError` if there are more than `max_languages` labels. This bounds the model size,
    which is 1 MiB per language by default.
    """
    ship_library(labelled.sparkSession)
    labelled = labelled.select("lang", "text").dropna()
    lang_counts = sorted(labelled.groupBy("lang").count().take(max_languages + 1))
    if len(lang_counts) > max_languages:
        raise ValueError(f"lang has more than max_languages={max_languages} values")
    languages = tuple(lang for lang, _ in lang_counts)
    n_features = 1 << ngrams.bits

    def count_ngrams(batches):
        counts = np.zeros(len(languages) * n_features, np.int64)
        for batch in batches:
            lang_indices = pc.index_in(
                batch["lang"], pa.array(languages, pa.string())
            ).to_numpy()
            for rows in chunk_slices(batch["text"], _BATCH_BYTES):
                for block in ngrams.blocks(batch["text"][rows]):
                    lengths = np.diff(block.row_starts, append=len(block.is_letter))
                    lang_offsets = np.repeat(
                        lang_indices[rows][block.rows] * np.int64(n_features), lengths
                    )
                    for features in block.features:
                        np.add.at(counts, lang_offsets + features, 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "uses": counts[cells]})

    totals = (
        labelled.withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(count_ngrams, "cell long, uses long")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros((len(languages), n_features))
    counts.reshape(-1)[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    counts[:, ngrams.blank_features()] = 0
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_probabilities = np.zeros_like(counts)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    doc_counts = np.array([count for _, count in lang_counts], float)
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(ngrams, languages, log_priors, log_probabilities, ~seen)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` computed from the full `text`, replacing same-named columns.

    The score, from 0 to 1, is the language's posterior probability times the fraction of the
    text's letters seen in training, so an unknown script scores low. Ties go to the first language
    in sort order. A text that is null or has no letters gets `und` with score 0, as does every
    text if the model is empty. Duplicate rows get identical results. There is no shuffle.
    """
    return with_result_columns(docs, _predict_language(docs, model))


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows, unchanged, predicted as one of `languages` (default: any) with score >= `min_score`."""
    allowed_languages = list(model.languages if languages is None else languages)
    scored = docs.select(
        F.struct("*").alias("row"), F.inline(F.array(_predict_language(docs, model)))
    )
    is_accepted = F.col("lang_pred").isin(allowed_languages) & (
        F.col("score") >= min_score
    )
    return scored.where(is_accepted).select("row.*")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        chunks = chunk_slices(texts, _BATCH_BYTES)
        return pa.concat_arrays(
            [broadcast_model.value.predict(texts[rows]) for rows in chunks]
        )

    return predict_batch(F.make_valid_utf8(F.coalesce("text", F.lit(""))))


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lower case and the rest to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    folded = np.where(is_letter, code_points, _SPACE_CODE_POINT)
    for code_point in np.flatnonzero(
        is_letter & np.strings.isupper(code_points.view("U1"))
    ):
        folded[code_point] = ord(chr(code_point).lower()[0])
    return folded
