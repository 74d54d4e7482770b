"""Test that BPE encoding and decoding match the `tokenizers` library for any lexicon."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import documents, create_df, random_text, read_sample_rows
from tests.support import sort_rows, collect_sorted
from tillhouse.llm import bpe, queries
from tillhouse.llm.bpe_model import BpeModel
from tillhouse.llm.corpus_folder import tokenizer_path
from tillhouse.llm.ragged import RaggedArray
from tillhouse.llm.transducer import Transducer

# Synthetic texts for special tokens, contractions, casing, Unicode composition and rare whitespace.
EDGE_CASE_TEXTS = [
    "",
    " \t\r\n",
    "It's WE'LL they'Re ''s 'x don't!'t",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul ẞ Straße e\u0301 \u0301x Å Ǆ ПРИВЕТ",
    "a\u00a0b\u2003c\x85d\x1ce\x00f\u200bg\x0bh",
    "12345 ½ ٣٤ 3.14 $$$%%% 日本語のテキスト 🙂👍🏽",
    "a" * 5000 + " " + "ab" * 40 + " " + "!?" * 300,
]


def get_tokenizer_file(name: str) -> str:
    return str(Path(tokenizer_path()).with_name(name))


def encode_with_model(model: BpeModel, texts: list[str]) -> RaggedArray:
    pretokenized = model.cut(pa.array(texts))
    return pretokenized.texts.expand(
        pretokenized.chunks.expand(model.merge(pretokenized.words))
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_model_matches_reference_on_edge_case_and_random_text(name):
    rng = random.Random(1)
    characters = [chr(code_point) for code_point in range(0x500)]
    texts = EDGE_CASE_TEXTS + [f"A{c}b {c}{c} 1{c}." for c in characters]
    texts += [
        "".join(rng.choices(characters[:400] + [" "] * 40, k=60)) for _ in range(300)
    ]
    texts += ["".join(rng.choices("abe 's", k=150)) for _ in range(200)]
    model = BpeModel(Path(get_tokenizer_file(name)).read_text())
    reference = Tokenizer.from_file(get_tokenizer_file(name))
    expected = [e.ids for e in reference.encode_batch(texts, add_special_tokens=False)]
    ids = encode_with_model(model, texts)
    assert ids.to_lists().to_pylist() == expected
    assert model.decode(ids).to_pylist() == reference.decode_batch(expected, False)
    assert encode_with_model(model, [""]).to_lists().to_pylist() == [[]]


def test_rejects_unsupported_options_that_affect_token_ids():
    spec = json.loads(Path(tokenizer_path()).read_text())
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BpeModel(json.dumps(spec))


def test_transducer_shares_suffixes_and_rejects_unknown_words(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"": [], b"ing": [7], b"ed": [8, 9]}
    lexicon = {
        stem + suffix: [id_, *ids]
        for stem, id_ in stems.items()
        for suffix, ids in suffixes.items()
    }
    compiled = Transducer.compile(lexicon)
    # One start state, four shared by the stems, three for "ing" and one more for "ed".
    assert compiled.n_states == 9

    (tmp_path / "words.npy").write_bytes(compiled.to_bytes())
    unknown_words = [b"wal", b"walki", b"walkings", b"x"]
    mapped = Transducer.mapped(str(tmp_path / "words.npy"))
    is_known, ids = mapped.translate(
        RaggedArray.of_rows([*unknown_words, *lexicon], np.uint8)
    )
    assert is_known.tolist() == [False] * 4 + [True] * 9
    assert ids.to_lists().to_pylist() == list(lexicon.values())


def test_encodes_and_decodes_edge_cases_with_small_lexicon(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, None),
        (21, "twice"),
        (21, "twice"),
    ]
    rows.append((22, random_text("long", 50_000)))
    docs = documents(spark, rows)
    reference = Tokenizer.from_file(tokenizer_path())
    lexicon = bpe.compile_lexicon(docs, tokenizer_path(), n_words=10)
    result_df = bpe.decode(bpe.encode(docs, lexicon), tokenizer_path())
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, len(ids), reference.decode(ids, False), "extra"))
    actual = collect_sorted(
        result_df, "doc_id", "token_ids", "n_tokens", "decoded", "row"
    )
    assert actual == sort_rows(expected)


def test_decode_skips_null_and_unknown_ids(spark):
    tokens_df = create_df(
        spark, "token_ids array<int>", [(None,), ([],), ([0, None, 10**6, -1, 1],)]
    )
    assert collect_sorted(bpe.decode(tokens_df, tokenizer_path()), "decoded") == [
        ("",),
        ("",),
        ('! "',),
    ]


def test_encodes_with_lexicon_compiled_from_empty_input(spark):
    lexicon = bpe.compile_lexicon(documents(spark, []), tokenizer_path())
    assert bpe.encode(documents(spark, []), lexicon).count() == 0
    assert collect_sorted(
        bpe.encode(documents(spark, [(1, "the")]), lexicon), "n_tokens"
    ) == [(1,)]


def test_token_digests_match_reference_on_sample_data(spark, small):
    reference = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in read_sample_rows(small, "documents", "doc_id", "text"):
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), reference.decode(ids, False).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert collect_sorted(queries.token_digests(spark, small)) == expected
