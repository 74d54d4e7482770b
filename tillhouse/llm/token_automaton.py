"""Compile templates with optional and replaceable regions into word-level automata.

Templates use SPDX licence template markup:

    <<beginOptional>> text that may be absent <<endOptional>>
    <<var;name="holder";words="1,20">>     any 1 to 20 words; without `words`, any 0 to 30

Optional regions can nest, and other `var` attributes are ignored. All remaining text is required.
Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased, so
punctuation, comment markers and line breaks do not affect matching.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

REPLACEABLE_WORDS = (0, 30)

# Table for `bytes.translate` that lowercases A-Z and maps word separators to spaces.
WORD_TRANSLATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

_TAG = re.compile(r'<<((?:"[^"]*"|[^">])*)>>')
_WORD_RANGE = re.compile(r';\s*words="(\d+),(\d+)"')
_WILDCARD = None


@dataclass(frozen=True)
class TokenAutomaton:
    """NFA in which state `i` consumes `words[i]` and moves to `i + 1`; the last state accepts.

    `reach[i]` is the epsilon closure of `i`: the states reachable by skipping regions. Regions
    before the first required word cannot affect whether a template matches, so matching begins at
    that word's state, `start`.
    """

    words: tuple[bytes | None, ...]
    reach: tuple[frozenset[int], ...]
    start: int

    @classmethod
    def compile(cls, markup: str) -> TokenAutomaton:
        """Compile template markup into an automaton.

        Raises `ValueError` for unknown or unbalanced tags, or if there are no required words.
        """
        words, epsilon_edges, optional_stack, required_starts = [], [], [], []
        for index, part in enumerate(_TAG.split(markup)):
            tag = part.split(";")[0].strip()
            if index % 2 == 0:
                literals = part.encode().translate(WORD_TRANSLATION_TABLE).split()
                required_starts += (
                    [len(words)] if literals and not optional_stack else []
                )
                words += literals
            elif tag == "beginOptional":
                optional_stack.append(len(words))
            elif tag == "endOptional" and optional_stack:
                epsilon_edges.append((optional_stack.pop(), len(words)))
            elif tag == "var":
                bounds = _WORD_RANGE.search(part)
                min_words, max_words = (
                    map(int, bounds.groups()) if bounds else REPLACEABLE_WORDS
                )
                epsilon_edges += (
                    (len(words) + n, len(words) + max_words)
                    for n in range(min_words, max_words)
                )
                words += [_WILDCARD] * max_words
            else:
                raise ValueError(f"unexpected <<{part}>>")
        if optional_stack or not required_starts:
            raise ValueError(
                "an optional region is not closed"
                if optional_stack
                else "no mandatory word"
            )

        closures = [frozenset([state]) for state in range(len(words) + 1)]
        for source, target in sorted(epsilon_edges, reverse=True):
            closures[source] |= closures[target]
        return cls(tuple(words), tuple(closures), required_starts[0])

    def opening(self, max_words: int) -> list[bytes]:
        """Return up to `max_words` words of the literal prefix shared by every match."""
        prefix = []
        for state in range(self.start, min(self.start + max_words, len(self.words))):
            if self.words[state] is _WILDCARD or len(self.reach[state]) > 1:
                break
            prefix.append(self.words[state])
        return prefix

    def match(self, words: Iterable[bytes]) -> tuple[int, int] | None:
        """Match at the start of `words` and return (length, literal word count), or None.

        Prefers the match with the most literal template words, breaking ties by shortest length.
        """
        accept_state, best = len(self.words), None
        active_states = {self.start: 0}
        for length, word in enumerate(words, start=1):
            next_states: dict[int, int] = {}
            for state, literal_count in active_states.items():
                if self.words[state] in (word, _WILDCARD):
                    literal_count += self.words[state] is not _WILDCARD
                    for target in self.reach[state + 1]:
                        next_states[target] = max(
                            literal_count, next_states.get(target, 0)
                        )
            literal_count = next_states.pop(accept_state, 0)
            if literal_count > (best[1] if best else 0):
                best = (length, literal_count)
            if not next_states:
                break
            active_states = next_states
        return best
