"""Test template automata against regular expressions, and license scanning on synthetic notices."""

import itertools
import re

import pytest

from tests.llm.support import documents, random_text, read_sample_rows
from tests.support import collect_sorted
from tillhouse.llm import queries
from tillhouse.llm.license_templates import NAME_TEMPLATES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.token_automaton import TokenAutomaton

# A source file header with a fictional copyright holder.
BSD_HEADER = """
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of
 *    conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials
 *    provided with the distribution.
 * THIS SOFTWARE IS PROVIDED BY THE TESSMARK TEAPOT GUILD ``AS IS'' AND ANY EXPRESS OR IMPLIED
 * WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
 * FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
"""


@pytest.mark.parametrize(
    "markup, pattern",
    [
        (
            "a <<beginOptional>> b <<beginOptional>> c <<endOptional>><<endOptional>> a",
            "a(bc?)?a",
        ),
        (
            'a <<var;words="1,3">> b <<beginOptional>> b c <<endOptional>> c',
            "a.{1,3}b(bc)?c",
        ),
        (
            '<<beginOptional>> c <<endOptional>> A, <<var;name="x";match=">">> c!',
            "a.*c",
        ),
    ],
)
def test_automaton_matches_equivalent_regex(markup, pattern):
    automaton = TokenAutomaton.compile(markup)
    for letters in itertools.product("abc", repeat=7):
        accepted = automaton.match(letter.encode() for letter in letters) is not None
        assert accepted == bool(re.match(pattern, "".join(letters))), letters


@pytest.mark.parametrize(
    "markup", ["a <<endOptional>>", "a <<beginOptional>>", "<<var>>", "<<x>>"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton.compile(markup)


def test_scan_detects_notices_and_handles_edge_cases(spark):
    cases = [
        (BSD_HEADER, ["bsd-2-clause"]),
        (BSD_HEADER.replace("are permitted", "are not permitted"), []),
        (BSD_HEADER.replace("TEAPOT", "TEAPOT " * 30), []),
        ("the APACHE\nlicense, v 9; Apache License 2.0", ["apache", "apache-2.0"]),
        ("CC-BY-NC-SA", ["cc-by", "cc-by-nc", "cc-by-nc-sa"]),
        ("submit license, mit licenses, émit license, mit\u00a0license and cc", []),
        ("by", []),
        (random_text("long", 100_000) + " mit_license", ["mit"]),
        ("", []),
        (None, []),
    ]
    rows = [
        *enumerate(text for text, _ in cases),
        (None, "é (cc by)"),
        (None, "é (cc by)"),
    ]
    actual = collect_sorted(
        scan_licenses(documents(spark, rows)), "doc_id", "labels", "score", "matches"
    )
    assert actual[0] == actual[1] == (None, ["cc-by"], 1.0, [(1, "cc-by", 2, 2, 4, 9)])
    assert [labels for _, labels, *_ in actual[2:]] == [labels for _, labels in cases]
    assert 0.9 < actual[2][2] < 1 and actual[-1][2] == 0
    assert scan_licenses(documents(spark, [])).count() == 0


def test_detects_license_names_in_sample_data(spark, medium):
    expected = []
    for doc_id, text in read_sample_rows(medium, "documents", "doc_id", "text"):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        matches = [
            (pos, label)
            for label, phrase in (
                (label, name.lower().encode().split()) for label, name in NAME_TEMPLATES
            )
            for pos, word in enumerate(words)
            if word == phrase[0] and words[pos : pos + len(phrase)] == phrase
        ]
        first_pos, last_pos = (
            agg((pos for pos, _ in matches), default=None) for agg in (min, max)
        )
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append((doc_id, len(words), len(matches), first_pos, last_pos, labels))
    actual = collect_sorted(queries.license_mentions(spark, medium))
    assert [row[:6] for row in actual] == expected
    assert {"gpl,gpl-3.0", "all-rights-reserved"} <= {row[6] for row in actual}
