"""A word-to-token-id lexicon stored as a minimal acyclic subsequential transducer.

Each arc consumes one byte and emits token ids. Ids are emitted on the earliest arc that determines
them, so words with common suffixes reach equivalent states, which are deduplicated (Mihov and
Maurel, "Direct construction of minimal acyclic subsequential transducers", 2001). The automaton
is serialized as one flat array, so processes on the same machine can share it via a memory map.
"""

from __future__ import annotations

import io
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np

from tillhouse.llm.ragged import RaggedArray

_END_LABEL = 256
_N_LABELS = 257
_NO_STATE = -1

type _Entry = tuple[tuple[int, ...], tuple[int, ...]]


@dataclass(frozen=True)
class Transducer:
    """Transducer with arcs sorted by state and label. An end-of-word arc accepts a word."""

    root: int
    arcs: np.ndarray
    targets: np.ndarray
    outputs: RaggedArray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> Transducer:
        state_ids: dict[tuple, int] = {}

        def build_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
            arcs = []
            for label, group in groupby(entries, lambda entry: entry[0][depth]):
                group = list(group)
                output_prefix = (
                    group[0][1]
                    if len(group) == 1
                    else commonprefix([e[1] for e in group])
                )
                target = (
                    _NO_STATE
                    if label == _END_LABEL
                    else build_state(group, depth + 1, len(output_prefix))
                )
                arcs.append((label, target, output_prefix[n_emitted:]))
            return state_ids.setdefault(tuple(arcs), len(state_ids))

        root = build_state(
            sorted(((*word, _END_LABEL), tuple(ids)) for word, ids in lexicon.items()),
            0,
            0,
        )
        arcs = [
            (state_id * _N_LABELS + label, target, ids)
            for outgoing_arcs, state_id in state_ids.items()
            for label, target, ids in outgoing_arcs
        ]
        sentinel = (len(state_ids) * _N_LABELS, _NO_STATE, ())
        keys, targets, outputs = zip(*arcs, sentinel)
        return cls(
            root,
            np.array(keys),
            np.array(targets),
            RaggedArray.of_rows(outputs, np.int64),
        )

    @classmethod
    def mapped(cls, path: str) -> Transducer:
        """Memory-map a file containing the output of `to_bytes`."""
        flat = np.asarray(np.load(path, mmap_mode="r"))
        root, n_arcs = flat[:2]
        arcs, targets, offsets, ids = np.split(
            flat[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )
        return cls(int(root), arcs, targets, RaggedArray(ids, offsets))

    def to_bytes(self) -> bytes:
        header = [self.root, len(self.arcs)]
        buffer = io.BytesIO()
        parts = [
            header,
            self.arcs,
            self.targets,
            self.outputs.offsets,
            self.outputs.values,
        ]
        np.save(buffer, np.concatenate(parts))
        return buffer.getvalue()

    @property
    def n_states(self) -> int:
        return self.root + 1

    def translate(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return a mask of the words in the lexicon and their token ids, vectorized over words."""
        data = np.append(words.values, np.int16(_END_LABEL))
        in_lexicon = np.zeros(len(words), bool)
        word_idx = np.arange(len(words))
        position = words.starts
        state = np.full(len(words), self.root)
        steps = []
        while len(word_idx):
            at_end = position == words.offsets[word_idx + 1]
            key = state * _N_LABELS + np.where(at_end, _END_LABEL, data[position])
            arc_idx = np.searchsorted(self.arcs, key)
            has_arc = self.arcs[arc_idx] == key
            in_lexicon[word_idx[has_arc & at_end]] = True
            steps.append((word_idx[has_arc], arc_idx[has_arc]))
            active = has_arc & ~at_end
            word_idx = word_idx[active]
            position = position[active] + 1
            state = self.targets[arc_idx[active]]

        path_lengths = np.where(in_lexicon, words.lengths + 1, 0)
        paths = RaggedArray.of_lengths(
            np.empty(path_lengths.sum(), np.int64), path_lengths
        )
        for depth, (word_idx, arc_idx) in enumerate(steps):
            accepted = in_lexicon[word_idx]
            paths.values[paths.starts[word_idx[accepted]] + depth] = arc_idx[accepted]
        ids = RaggedArray.of_lengths(paths.values, path_lengths[in_lexicon]).expand(
            self.outputs
        )
        return in_lexicon, RaggedArray(ids.values.astype(np.int32), ids.offsets)
