"""Test that each pipeline stage removes only the synthetic cases that target it."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    create_df,
    random_text,
)
from tests.support import sort_rows, collect_sorted
from tillhouse.llm.corpus_folder import tokenizer_path
from tillhouse.sources.scratch import materialize

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = random_text("item", 20)
PASSAGE = random_text("passage", 60)
CLEAN_DOCS = [
    (1, random_text(1, 200)),
    (2, f"{random_text(2, 80)} é{PASSAGE}é"),
    (3, random_text("long", 20_000)),
    (None, random_text("no id", 30)),
]
UNKNOWN_LANGUAGE_DOCS = [(10, None), (11, ""), (12, "123 456 !!!"), (13, "日本語")]
DUPLICATE_DOCS = [
    (1, random_text(1, 200)),
    (20, random_text(1, 200)),
    (21, replace_random_words(random_text(1, 200), 0, 2)),
]
# The characters on either side of the passage share one of their two UTF-8 bytes with "é".
QUOTING = (30, f"{random_text(30, 80)} ©{PASSAGE}è")
QUOTED = (30, f"{random_text(30, 80)} ©è")
PASSAGE_ONLY_DOC = (31, PASSAGE)
CONTAMINATED_DOC = (40, f"{random_text(40, 50)} {ITEM}")


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = create_df(
        spark, "item_id long, text string", [(0, ITEM), (None, None)]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_produces_expected_rows(spark, folder):
    deduped_docs = [*CLEAN_DOCS, QUOTING, PASSAGE_ONLY_DOC, CONTAMINATED_DOC]
    expected_by_stage = [
        deduped_docs + DUPLICATE_DOCS,
        deduped_docs,
        [*CLEAN_DOCS, QUOTED, CONTAMINATED_DOC],
        [*CLEAN_DOCS, QUOTED],
    ]
    rows = [
        (
            doc_id,
            text,
            "xx" if doc_id in (1, 2, 3) else None,
            None,
            text and len(text) or None,
        )
        for doc_id, text in UNKNOWN_LANGUAGE_DOCS + expected_by_stage[0]
    ]
    docs = create_df(spark, DOCS_SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )
    input_dtypes = docs.dtypes
    for (name, stage), expected_docs in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, folder))
        expected = sort_rows(
            (doc_id, text, len(text), "extra") for doc_id, text in expected_docs
        )
        assert docs.dtypes == input_dtypes, name
        assert (
            collect_sorted(docs, "doc_id", "text", "n_chars", "kept") == expected
        ), name

    reference = Tokenizer.from_file(tokenizer_path())
    token_counts = [
        (n, len(reference.encode(text, add_special_tokens=False)))
        for n, text in expected_by_stage[-1]
    ]
    tokens_df = corpus_pipeline.encode_tokens(spark, docs, folder)
    assert collect_sorted(tokens_df, "doc_id", "n_tokens") == sort_rows(token_counts)


def test_handles_empty_input(spark, folder):
    create_df(spark, DOCS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, folder)
    assert (
        tokens_df.columns[:3] == ["doc_id", "n_tokens", "token_ids"]
        and tokens_df.count() == 0
    )
