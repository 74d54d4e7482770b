"""Byte-level and word-level text operations for Python, NumPy and Spark expressions."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.ragged import RaggedArray
from tillhouse.llm.words import Words


class ByteAlphabet:
    def split(self, text: bytes) -> bytes:
        return text

    def join(self, symbols: Sequence[int]) -> bytes:
        return bytes(symbols)

    def concatenate(self, texts: Sequence[bytes]) -> bytes:
        return b"".join(texts)

    def codes(self, texts: pa.Array) -> RaggedArray:
        return RaggedArray.of_bytes(texts)

    def slice(self, text: Column, start: Column, stop: Column) -> Column:
        return F.substring(text, start + 1, stop - start)


class WordAlphabet:
    """Splits words on ASCII whitespace and joins them with a single space."""

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def join(self, symbols: Sequence[bytes]) -> bytes:
        return b" ".join(symbols)

    concatenate = join

    def codes(self, texts: pa.Array) -> RaggedArray:
        return Words.of(RaggedArray.of_bytes(texts)).hashes()

    def slice(self, text: Column, start: Column, stop: Column) -> Column:
        prefix = F.call_function(
            "substring_index", text.cast("string"), F.lit(" "), stop
        )
        return F.call_function(
            "substring_index", prefix, F.lit(" "), start - stop
        ).cast("binary")


type Alphabet = ByteAlphabet | WordAlphabet


def common_prefix_length(a: Sequence, b: Sequence) -> int:
    """Return the length of the longest common prefix of two sequences."""
    min_length = min(len(a), len(b))
    if a[:min_length] == b[:min_length]:
        return min_length
    return bisect_left(
        range(1, min_length), True, key=lambda length: a[:length] != b[:length]
    )
