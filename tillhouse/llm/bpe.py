"""Byte-pair encoding (BPE) of a corpus using a precomputed lexicon of frequent words.

A single pass counts the words in all documents. The most frequent are encoded once and compiled,
with their token ids, into a `Transducer` that the executors memory-map. Encoding looks up each word
there and runs BPE merges only on a miss. The ids match the `tokenizers` library regardless of the
lexicon's contents, so a lexicon can be reused for other corpora.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.llm.bpe_model import SHORT_WORD_BYTES, BpeModel
from tillhouse.llm.ragged import RaggedArray, chunk_slices
from tillhouse.llm.shipping import ship_file, ship_library
from tillhouse.llm.transducer import Transducer
from tillhouse.sources.scratch import workspace

LEXICON_WORDS = 65_536

_WORD_COUNT_BATCH_BYTES = 2 << 20
_CONVERT_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Lexicon:
    """The `SparkFiles` names of a tokenizer file and its compiled transducer."""

    model_file: str
    transducer_file: str


def compile_lexicon(
    docs: DataFrame, tokenizer_path: str, n_words: int = LEXICON_WORDS
) -> Lexicon:
    """Count the words in the `text` column and compile up to `n_words` of the most frequent."""
    spark = docs.sparkSession
    model_file = _distribute_model(spark, tokenizer_path)

    def count_words(batches):
        for batch in batches:
            for row_slice in chunk_slices(batch["text"], _WORD_COUNT_BATCH_BYTES):
                pre_tokenized = _load_model(model_file).cut(batch["text"][row_slice])
                yield pa.record_batch(
                    {
                        "word": pre_tokenized.words.to_binary(),
                        "uses": pre_tokenized.word_counts(),
                    }
                )

    with workspace(spark) as materialize:
        word_counts = materialize(
            docs.select(_valid_text().alias("text"))
            .mapInArrow(count_words, "word binary, uses long")
            .where(F.length("word") <= SHORT_WORD_BYTES)
            .groupBy("word")
            .agg(F.sum("uses").alias("uses"))
        )
        frequent_words = word_counts.where(
            F.col("uses") > _find_frequency_cutoff(word_counts, n_words)
        )
        words = frequent_words.toArrow()["word"].to_pylist()
    ids = _load_model(model_file).merge(RaggedArray.of_rows(words, np.uint8))
    transducer = Transducer.compile(dict(zip(words, ids.to_lists().to_pylist())))
    return Lexicon(model_file, ship_file(spark, transducer.to_bytes(), ".npy"))


def encode(
    docs: DataFrame, lexicon: Lexicon, packed: bool = False, and_decode: bool = False
) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, overwriting any columns with those names.

    The ids are an array or, if `packed`, a binary value of little-endian 32-bit integers, as used
    in training files. `and_decode` applies `decode` in the same pass. No tokens are added, and there
    is no truncation or padding; special tokens in the text get their own ids. Null or empty text has
    no tokens, invalid UTF-8 becomes U+FFFD, and duplicate rows are each encoded. There is no shuffle.
    """
    output_types = {"token_ids": BinaryType() if packed else ArrayType(IntegerType())}
    output_types |= {"n_tokens": LongType()} | (
        {"decoded": StringType()} if and_decode else {}
    )

    def encode_batch(texts: pa.Array) -> list:
        ids = _encode(texts, lexicon)
        columns = [ids.to_binary() if packed else ids.to_lists(), pa.array(ids.lengths)]
        return (
            [*columns, _load_model(lexicon.model_file).decode(ids)]
            if and_decode
            else columns
        )

    return _add_columns_in_batches(
        docs, _valid_text(), encode_batch, output_types, dropped=["text"]
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids`, as an array or packed, into `decoded`, overwriting that column if present.

    Special tokens are kept, null or unknown ids are skipped, and null decodes to an empty string.
    If the tokenizer file has no decoder, tokens are joined with spaces.
    """
    model_file = _distribute_model(df.sparkSession, tokenizer_path)

    def decode_batch(column: pa.Array) -> list:
        packed = RaggedArray.of_bytes(column)
        return [
            _load_model(model_file).decode(
                RaggedArray(packed.values.view("<i4"), packed.offsets // 4)
            )
        ]

    return _add_columns_in_batches(
        df, F.col("token_ids"), decode_batch, {"decoded": StringType()}, dropped=[]
    )


def _add_columns_in_batches(
    df: DataFrame,
    source: Column,
    convert: Callable[[pa.Array], list],
    output_types: dict[str, DataType],
    dropped: list[str],
) -> DataFrame:
    """Add columns in batches of a few megabytes, since they are several times the source's size."""
    df = df.select("*", source.alias("_source")).drop(*dropped, *output_types)
    schema = StructType(
        [*df.schema[:-1], *(StructField(*column) for column in output_types.items())]
    )

    def convert_batches(batches):
        for *passthrough, column in (batch.columns for batch in batches):
            column = (
                _pack_token_ids(column) if pa.types.is_list(column.type) else column
            )
            for row_slice in chunk_slices(column, _CONVERT_BATCH_BYTES):
                columns = [
                    *(col[row_slice] for col in passthrough),
                    *convert(column[row_slice]),
                ]
                yield pa.record_batch(columns, names=schema.names)

    return df.toDF(*map(str, range(len(df.columns)))).mapInArrow(
        convert_batches, schema
    )


def _pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    flat_ids = ids.flatten().fill_null(-1).to_numpy().astype("<i4")
    return RaggedArray.of_lengths(
        flat_ids, ids.value_lengths().fill_null(0).to_numpy()
    ).to_binary()


def _find_frequency_cutoff(word_counts: DataFrame, n_words: int) -> int:
    """Find the cutoff from a frequency histogram, to avoid collecting every task's top words."""
    remaining = n_words
    for frequency, bin_size in (
        word_counts.groupBy("uses").count().orderBy(F.desc("uses")).take(n_words + 1)
    ):
        remaining -= bin_size
        if remaining < 0:
            return frequency
    return 0


def _encode(texts: pa.Array, lexicon: Lexicon) -> RaggedArray:
    model = _load_model(lexicon.model_file)
    pre_tokenized = model.cut(texts)
    in_lexicon, lexicon_ids = _load_transducer(lexicon.transducer_file).translate(
        pre_tokenized.words
    )
    misses = np.flatnonzero(~in_lexicon)
    merged_ids = model.merge(pre_tokenized.words.take(misses))
    ids_per_word = RaggedArray.gathered(
        [(np.flatnonzero(in_lexicon), lexicon_ids), (misses, merged_ids)]
    )
    return pre_tokenized.texts.expand(pre_tokenized.chunks.expand(ids_per_word))


def _valid_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def _distribute_model(spark: SparkSession, tokenizer_path: str) -> str:
    ship_library(spark)
    return ship_file(spark, Path(tokenizer_path).read_bytes(), ".json")


@lru_cache(maxsize=2)
def _load_model(name: str) -> BpeModel:
    return BpeModel(Path(SparkFiles.get(name)).read_text(encoding="utf-8"))


@lru_cache(maxsize=2)
def _load_transducer(name: str) -> Transducer:
    return Transducer.mapped(SparkFiles.get(name))
