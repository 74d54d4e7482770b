"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def derive_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Derive an independent hash from each pair of a hash and a small integer salt."""
    return mix64(hashes + salts.astype(np.uint64) * GOLDEN_RATIO_64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each offset as a uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """Word boundaries in `data`. Text `i` contains words `offsets[i]` up to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> Words:
        """Split texts on ASCII whitespace (space, and tab through carriage return)."""
        data = texts.values
        is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, texts.offsets))

    def __getitem__(self, number: int) -> bytes:
        return self.data[self.starts[number] : self.ends[number]].tobytes()

    def hashes(self) -> RaggedArray:
        """Return each text's 64-bit word hashes, computed over all bytes of each word."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        unused_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
        hashes = derive_hashes(chunks[self.starts] << unused_bits, lengths)

        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        chunk_idx = concat_ranges(1, n_tail_chunks)
        word_idx = np.repeat(long_words, n_tail_chunks)
        tails = chunks[
            np.minimum(self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx] - 8)
        ]
        hashes[long_words] += np.add.reduceat(
            derive_hashes(mix64(tails), chunk_idx),
            lengths_to_offsets(n_tail_chunks)[:-1],
        )
        return RaggedArray(hashes, self.offsets)
