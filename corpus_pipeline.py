"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema, including any extra columns, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe
from tillhouse.llm.corpus_folder import read_table, tokenizer_path
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.language import fit_language_model, filter_languages
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.suffix_array import remove_repeated_bytes
from tillhouse.sources.scratch import materialize, workspace


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts in no known language.

    Texts that are null, empty or contain no letters are dropped. A null label is not itself a
    reason to drop a document. If no document is labelled, the input is returned unchanged.
    """
    model = fit_language_model(docs)
    return filter_languages(docs, model) if model.languages else docs


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of exact or near duplicates.

    Identical rows count as duplicates. Null and blank texts never match and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and update `n_chars`.

    Passages are removed at character boundaries, and documents reduced to whitespace are dropped.
    Rows with nothing removed, including null and empty texts, are unchanged. Null ids sort last,
    and documents with the same id are not deduplicated against each other.
    """
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduped_df = remove_repeated_bytes(packed_df, whole_characters=True)
    text = F.col("kept").cast("string")
    is_unchanged = F.col("n_removed") == 0
    updated_row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(is_unchanged, F.col("row")).otherwise(updated_row)
    return deduped_df.where(is_unchanged | text.rlike(r"\S")).select(
        F.inline(F.array(row))
    )


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the `benchmark` table, regardless of their id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens`, packed `token_ids` and `decoded_sha256`.

    `decoded_sha256` is the hash of the decoded text. Null and empty texts produce no tokens.
    """
    lexicon = bpe.compile_lexicon(docs, tokenizer_path())
    return bpe.encode(
        docs.select("doc_id", "text"), lexicon, packed=True, and_decode=True
    ).select(
        "doc_id",
        "n_tokens",
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", filter_by_language),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", decontaminate_documents),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as checkpoint:
        for stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
