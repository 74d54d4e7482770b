"""Pre-tokenization, merging and decoding as defined by a byte-level BPE `tokenizer.json`."""

from __future__ import annotations

import heapq
import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.ragged import RaggedArray, to_list_array, run_start_mask

SHORT_WORD_BYTES = 64

# Prefix that distinguishes special tokens from words; this byte never occurs in valid UTF-8.
_SPECIAL_TOKEN_MARKER = b"\xff"
_NO_MERGE = np.iinfo(np.int32).max

# Vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(
        (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=0x100
    )
)

# Configuration of tokenizers that lowercase, drop whitespace and use an end-of-word suffix.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Visible ASCII except the apostrophe, plus precomposed Latin, Greek and Cyrillic letters that
# lowercase to a single letter. For these, the rules above only split on three character classes.
_PLAIN_TEXT_PATTERN = "^[!-&(-~À-ÖØ-öø-įı-ſΑ-ΡΣ-ώЀ-џ]*$"
_LETTER, _DIGIT = 1, 2
_BYTE_TO_CHAR_CLASS = np.array(
    [
        _LETTER * (c.isalpha() or c > "\x7f") or _DIGIT * c.isdigit()
        for c in map(chr, range(256))
    ],
    np.uint8,
)


@dataclass(frozen=True)
class PreTokenizedTexts:
    """Dictionary-encoded texts: texts hold chunk indices, chunks word indices, and words bytes."""

    texts: RaggedArray
    chunks: RaggedArray
    words: RaggedArray

    def word_counts(self) -> np.ndarray:
        chunk_counts = np.bincount(self.texts.values, minlength=len(self.chunks))
        weights = np.repeat(chunk_counts, self.chunks.lengths)
        return np.bincount(self.chunks.values, weights, len(self.words)).astype(
            np.int64
        )


class BpeModel:
    """Byte-level BPE model. Raises `ValueError` for unsupported options that would change the ids."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        added_tokens = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""

        alphabet = [
            chr(code_point)
            for code_point in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ]
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_ids = np.array(
            [vocab[char + word_suffix] for char in alphabet], np.int32
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._rank_of = {
            vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(merges)
        }
        rank_table = [
            *sorted(self._rank_of.items()),
            (np.iinfo(np.int64).max, _NO_MERGE),
        ]
        self._pairs, self._pair_ranks = map(np.array, zip(*rank_table))

        self._special_ids = {
            _SPECIAL_TOKEN_MARKER + token.encode(): id_
            for token, id_ in added_tokens.items()
        }
        self._specials = sorted(added_tokens, key=len, reverse=True)
        special_regex = "|".join(map(re.escape, self._specials)) or "(?!)"
        self._special_pattern = re.compile(f"({special_regex})")
        empty_model = model | {"vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(json.dumps(spec | {"model": empty_model}))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._has_word_rules = (
            (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and spec["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and not re.search(r"\s", "".join(added_tokens))
        )

        id_to_token = {id_: token for token, id_ in (vocab | added_tokens).items()}
        tokens = [id_to_token.get(id_, "") for id_ in range(max(id_to_token) + 1)]
        self._decodes_bytes = spec["decoder"] is not None
        self._tokens = pa.array(
            map(_token_to_bytes if self._decodes_bytes else str.encode, tokens)
        )

    def cut(self, texts: pa.Array) -> PreTokenizedTexts:
        """Pre-tokenize texts into words, which are merged independently of each other.

        If the tokenizer drops whitespace, each distinct whitespace-delimited chunk is split only once.
        """
        if self._has_word_rules:
            split = pc.ascii_split_whitespace(texts)
            chunks, chunks_per_text = (
                split.flatten().dictionary_encode(),
                split.value_lengths().to_numpy(),
            )
            is_plain = np.array(
                pc.match_substring_regex(chunks.dictionary, _PLAIN_TEXT_PATTERN)
            )
            for token in self._specials:
                is_plain &= ~np.array(pc.match_substring(chunks.dictionary, token))
        else:
            chunks, chunks_per_text = texts.dictionary_encode(), np.ones(
                len(texts), np.int64
            )
            is_plain = np.zeros(len(chunks.dictionary), bool)

        plain_words, plain_counts = _pre_tokenize_plain(
            chunks.dictionary.filter(is_plain)
        )
        fallback_splits = [
            self._cut_by_rules(c)
            for c in chunks.dictionary.filter(~is_plain).to_pylist()
        ]
        fallback_words = pa.array(
            [word for words in fallback_splits for word in words], pa.binary()
        )
        words = pa.concat_arrays([plain_words, fallback_words]).dictionary_encode()
        plain_indices, fallback_indices = np.split(
            words.indices.to_numpy(), [len(plain_words)]
        )
        parts = [
            (
                np.flatnonzero(is_plain),
                RaggedArray.of_lengths(plain_indices, plain_counts),
            ),
            (
                np.flatnonzero(~is_plain),
                RaggedArray.of_lengths(
                    fallback_indices, list(map(len, fallback_splits))
                ),
            ),
        ]
        return PreTokenizedTexts(
            RaggedArray.of_lengths(chunks.indices.to_numpy(), chunks_per_text),
            RaggedArray.gathered(parts),
            RaggedArray.of_bytes(words.dictionary),
        )

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Return each word's ids by repeatedly merging its lowest-rank pair, leftmost first."""
        is_unbatched = (words.lengths > SHORT_WORD_BYTES) | (
            words.values[words.starts] == _SPECIAL_TOKEN_MARKER[0]
        )
        rows = np.flatnonzero(is_unbatched)
        unbatched_ids = RaggedArray.of_rows(
            [self._merge_one(words[row].tobytes()) for row in rows], np.int32
        )
        batched_parts = self._merge_together(
            words, np.where(is_unbatched, 0, words.lengths)
        )
        return RaggedArray.gathered([(rows, unbatched_ids), *batched_parts])

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode token ids to text, keeping special tokens and skipping unknown ids."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self._tokens)))
        tokens = to_list_array(self._tokens.take(ids.values), ids.offsets)
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _cut_by_rules(self, text: str) -> list[bytes]:
        words = []
        for index, part in enumerate(self._special_pattern.split(text)):
            if index % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            elif part:
                if self._normalizer is not None:
                    part = self._normalizer.normalize_str(part)
                words += (
                    _token_to_bytes(word)
                    for word, _ in self._splitter.pre_tokenize_str(part)
                )
        return words

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], _NO_MERGE
        )

    def _merge_together(self, words: RaggedArray, lengths: np.ndarray):
        """Merge words with the same symbol count as one matrix that shrinks by a column per step."""
        max_length = lengths.max(initial=0)
        rows = np.empty(0, np.int64)
        symbols = ranks = np.empty((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            word_bytes = words.values[words.starts[new_rows, None] + np.arange(width)]
            new_symbols = np.column_stack(
                [self._inner_ids[word_bytes[:, :-1]], self._last_ids[word_bytes[:, -1]]]
            )
            new_ranks = np.full_like(new_symbols, _NO_MERGE)
            new_ranks[:, :-1] = self._ranks(new_symbols[:, :-1], new_symbols[:, 1:])
            rows = np.concatenate([rows, new_rows])
            symbols, ranks = np.vstack([symbols, new_symbols]), np.vstack(
                [ranks, new_ranks]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), merge_pos]
            done = min_ranks == _NO_MERGE
            yield rows[done], RaggedArray(
                symbols[done].ravel(), width * np.arange(done.sum() + 1)
            )

            keep_mask = ~done[:, None] & (np.arange(width) != merge_pos[:, None])
            rows, merge_pos = rows[~done], merge_pos[~done]
            symbols, ranks = (
                m[keep_mask].reshape(len(rows), width - 1) for m in (symbols, ranks)
            )
            symbols[np.arange(len(rows)), merge_pos] = self._merged[min_ranks[~done]]
            for pair_pos in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                left = pair_pos[row]
                ranks[row, left] = self._ranks(
                    symbols[row, left], symbols[row, left + 1]
                )

    def _merge_one(self, word: bytes) -> list[int]:
        """Merge one word using a heap over a linked list of symbols, which scales to long words."""
        if word in self._special_ids:
            return [self._special_ids[word]]
        symbols = [
            *self._inner_ids[list(word[:-1])].tolist(),
            int(self._last_ids[word[-1]]),
        ]
        end = len(symbols)
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))

        def get_rank(left: int) -> int:
            if left < 0 or symbols[left] is None or next_pos[left] == end:
                return _NO_MERGE
            return self._rank_of.get(
                symbols[left] << 32 | symbols[next_pos[left]], _NO_MERGE
            )

        heap = sorted((get_rank(left), left) for left in range(end))
        while heap[0][0] != _NO_MERGE:
            min_rank, left = heapq.heappop(heap)
            if min_rank == get_rank(left):
                right = next_pos[left]
                symbols[left], symbols[right] = int(self._merged[min_rank]), None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for pair_pos in (prev_pos[left], left):
                    heapq.heappush(heap, (get_rank(pair_pos), pair_pos))
        return [symbol for symbol in symbols if symbol is not None]


def _pre_tokenize_plain(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split into letter runs, single digits and other runs; return words and counts per chunk."""
    lowered = RaggedArray.of_bytes(pc.utf8_lower(chunks))
    char_classes = _BYTE_TO_CHAR_CLASS[lowered.values]
    is_boundary = np.append(
        run_start_mask(char_classes) | (char_classes == _DIGIT), True
    )
    is_boundary[lowered.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(lowered.values, boundaries).to_binary(), np.diff(
        np.searchsorted(boundaries, lowered.offsets)
    )


def _token_to_bytes(token: str) -> bytes:
    is_byte_level = all(ord(char) in _CODE_POINT_TO_BYTE for char in token)
    return (
        token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
        if is_byte_level
        else token.encode()
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("the tokenizer is not a byte-level BPE")
    unsupported = [
        o
        for o in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(o)
    ]
    for token in spec["added_tokens"]:
        unsupported += (o for o in ("single_word", "lstrip", "rstrip") if token[o])
        unsupported += (
            ["normalized"] if token["normalized"] and spec["normalizer"] else []
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append("decoder")
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )
