"""Queries that run each corpus operator on a data folder's full tables, hashing output texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe
from tillhouse.llm.chat import format_conversations
from tillhouse.llm.corpus_folder import read_table, tokenizer_path
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.documents import text_bytes
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.license_templates import NAME_TEMPLATES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.near_duplicates import cluster_near_duplicates
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.llm.sharding import SlotMapStore, shard_documents
from tillhouse.llm.suffix_array import remove_repeated_bytes
from tillhouse.llm.suffix_tree import remove_repeated_words
from tillhouse.sources.scratch import create_temp_folder

QUERY_ID_MODULUS = 20
NUM_SHARDS = 24
NUM_FOLDS = 5


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = bpe.compile_lexicon(docs, tokenizer_path(tokenizer_dir))
    return bpe.encode(
        docs.select("doc_id", "text"), lexicon, packed=True, and_decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, returning one row per item found."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word spans that occur earlier."""
    return remove_repeated_words(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_symbols").alias("n_words"),
        "n_removed",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte spans that occur in an earlier document."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_symbols").alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of bare licence family names."""
    families = [label for label, _ in NAME_TEMPLATES]
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda m: m.label.isin(families))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, slot_map_dir: str | None = None
) -> DataFrame:
    """Assign each document a position in one of 24 shards of roughly equal byte size.

    The slot map is stored in `slot_map_dir`. If omitted, an initial version is created in a new
    temporary folder.
    """
    store = SlotMapStore(
        spark, slot_map_dir or create_temp_folder(spark, "slot-maps").path
    )
    docs = read_table(spark, data_dir, "documents")
    checksummed = docs.withColumn("text_crc32", F.crc32(text_bytes("text")))
    return shard_documents(checksummed, NUM_SHARDS, store).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML and report the edits that made its roles valid."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of five folds `held_out` from training.

    A document with a null id belongs to no fold, so it is neither trained on nor held out.
    """
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    return identify_languages(docs, fit_language_model(docs.where(fold != 0))).select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )
