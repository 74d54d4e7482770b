"""Helpers for the corpus operators' input schema: an integer `doc_id` and a string `text`.

Ids may be null or duplicated. Internally, documents are keyed by `doc` (the id, with null mapped
to the maximum long) and `digest` (a hash of the text). Any other columns are carried in one
struct, so their names cannot collide with intermediate columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import split_by_bloom_filter

DOC_KEY_COLUMNS = ["doc", "digest"]
NULL_ID_SENTINEL = 2**63 - 1


def text_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def restore_doc_id(doc: Column | str) -> Column:
    return F.nullif(doc, F.lit(NULL_ID_SENTINEL))


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and the full input row as a `row` struct."""
    return docs.select(*_build_doc_key(), F.struct("*").alias("row"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and `text` as bytes."""
    return docs.select(*_build_doc_key(), text_bytes("text").alias("text"))


def join_texts(doc_keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Join texts to a small subset of document keys, pre-filtering to minimize the shuffle.

    The key set grows with the corpus, so only a bounded Bloom filter is broadcast, never the keys.
    """
    possible_matches, _ = split_by_bloom_filter(texts, doc_keys, DOC_KEY_COLUMNS)
    return possible_matches.join(doc_keys.hint("merge"), DOC_KEY_COLUMNS)


def exclude_by_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `wrap_rows(docs)` against a small subset of document keys.

    As in `join_texts`, a Bloom filter lets most rows bypass the join.
    """
    possible_matches, unmatched = split_by_bloom_filter(
        wrap_rows(docs), excluded_keys, DOC_KEY_COLUMNS
    )
    return unmatched.unionByName(
        possible_matches.join(excluded_keys.hint("merge"), DOC_KEY_COLUMNS, "left_anti")
    )


def unwrap_rows(df: DataFrame, results: Column | None = None) -> DataFrame:
    """Restore the input columns and append the fields of `results`, replacing same-named columns.

    The `results` struct is evaluated once per row, regardless of later projections or filters.
    """
    if results is None:
        return df.select("row.*")
    df = df.select("row", F.inline(F.array(results)))
    result_columns = df.columns[1:]
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *result_columns
    )


def with_result_columns(df: DataFrame, results: Column) -> DataFrame:
    """Append the fields of a struct computed from the columns of `df`, as in `unwrap_rows`."""
    wrapped = df.select(F.struct("*").alias("row"), results.alias("results"))
    return unwrap_rows(wrapped, F.col("results"))


def _build_doc_key() -> list[Column]:
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return [doc.alias("doc"), F.xxhash64(text_bytes("text")).alias("digest")]
