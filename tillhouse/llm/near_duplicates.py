"""Near-duplicate document clustering using DartMinHash LSH and exact verification.

Identical texts are deduplicated first. Texts whose signatures match in any band are grouped into
candidate components, which `near_classes` splits into clusters by exact similarity.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.darts import LshBanding, hash_shingle_occurrences
from tillhouse.llm.documents import (
    DOC_KEY_COLUMNS,
    restore_doc_id,
    select_keyed_texts,
    unwrap_rows,
    join_texts,
    exclude_by_key,
    wrap_rows,
)
from tillhouse.llm.near_classes import ExactClusterer, find_candidate_components
from tillhouse.llm.ragged import chunk_slices, to_struct_array
from tillhouse.llm.shipping import ship_library
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize, workspace

THRESHOLD = 0.8
SHINGLE_WORDS = 5
FALSE_NEGATIVE_RATE = 1e-6
SHINGLES_PER_TASK = 2_000_000

_TEXT_KEY_COLUMNS = ["digest", "second_digest"]
_BATCH_BYTES = 1 << 18
# Per-row overhead: even the shortest text generates as many DartMinHash darts as one of this size.
_ROW_BYTES = 1 << 11


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    task_shingles: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (its cluster's smallest id) and `class_size` in rows.

    Two texts are linked if the count-weighted Jaccard similarity of their word shingles is at least
    `threshold`, and clusters are the connected components. Every link is verified exactly, and a
    true link is missed with probability below `FALSE_NEGATIVE_RATE`. Words are split on ASCII
    whitespace and are not normalized. `task_shingles` limits memory use per task and does not
    affect the result.

    A text shorter than one shingle matches only texts with the same words. Null and blank texts
    match nothing. Null ids sort last. Duplicate rows are treated like any other copies, other
    columns are ignored, and empty input returns no rows.
    """
    clusters = _assign_clusters(docs, threshold, shingle_words, task_shingles)
    cluster_id = restore_doc_id("first.doc").alias("class_id")
    return clusters.select(
        restore_doc_id("doc").alias("doc_id"), cluster_id, "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    task_shingles: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Return exactly one unchanged row for each cluster found by `cluster_near_duplicates`.

    The row with the smallest id is kept. Ties are broken by text hash, then by the other columns.
    """
    clusters = _assign_clusters(docs, threshold, shingle_words, task_shingles).where(
        F.col("class_size") > 1
    )
    is_canonical = F.struct(*DOC_KEY_COLUMNS) == F.col("first")
    tied_keys = materialize(
        clusters.where(is_canonical)
        .groupBy(*DOC_KEY_COLUMNS)
        .count()
        .where(F.col("count") > 1)
        .select(*DOC_KEY_COLUMNS)
    )
    keys_to_drop = (
        clusters.where(~is_canonical).select(*DOC_KEY_COLUMNS).union(tied_keys)
    )
    retained = exclude_by_key(docs, keys_to_drop)
    if tied_keys.count():
        tied_rows = lookup(wrap_rows(docs), tied_keys, DOC_KEY_COLUMNS, "left_semi")
        deduplicated = tied_rows.groupBy(*DOC_KEY_COLUMNS).agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
        retained = retained.unionByName(deduplicated)
    return unwrap_rows(retained)


def _assign_clusters(
    docs: DataFrame, threshold: float, shingle_words: int, task_shingles: int
) -> DataFrame:
    """Return each row's key with its cluster's smallest key (`first`) and size (`class_size`)."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ship_library(docs.sparkSession)
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as keep:
        sketches = keep(
            _compute_sketches(
                texts,
                LshBanding.for_threshold(threshold, FALSE_NEGATIVE_RATE),
                shingle_words,
            )
        )
        distinct = keep(
            sketches.where(F.col("size") > 0)
            .groupBy(*_TEXT_KEY_COLUMNS, "size")
            .agg(
                F.min("doc").alias("doc"),
                F.count("*").alias("rows"),
                F.first("keys").alias("keys"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        components = find_candidate_components(
            distinct.select("node", F.explode("keys").alias("key")), keep
        )
        candidates = distinct.join(components, "node").select(
            *DOC_KEY_COLUMNS, "node", "family", "size"
        )
        members = keep(
            join_texts(keep(candidates), texts)
            .drop(*DOC_KEY_COLUMNS)
            .dropDuplicates(["node"])
        )
        labels = ExactClusterer(threshold, shingle_words, task_shingles, keep).labels(
            members
        )

        labelled = keep(
            distinct.join(labels, "node", "left")
            .where(F.col("label").isNotNull() | (F.col("rows") > 1))
            .select(
                "doc",
                *_TEXT_KEY_COLUMNS,
                "rows",
                F.coalesce("label", "node").alias("label"),
            )
        )
        canonical_key = F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first")
        cluster_size = F.sum("rows").alias("class_size")
        cluster_stats = keep(labelled.groupBy("label").agg(canonical_key, cluster_size))
        text_clusters = keep(
            lookup(labelled, cluster_stats, "label").drop("doc", "rows", "label")
        )
        return materialize(
            lookup(sketches, text_clusters, _TEXT_KEY_COLUMNS).select(
                *DOC_KEY_COLUMNS,
                F.coalesce("first", F.struct(*DOC_KEY_COLUMNS)).alias("first"),
                F.coalesce("class_size", F.lit(1)).alias("class_size"),
            )
        )


def _compute_sketches(
    texts: DataFrame, banding: LshBanding, shingle_words: int
) -> DataFrame:
    @F.arrow_udf("size long, keys array<long>")
    def compute_sketch(column: pa.Array) -> pa.Array:
        chunks = []
        for rows in chunk_slices(column, _BATCH_BYTES, _ROW_BYTES):
            shingles = hash_shingle_occurrences(column[rows], shingle_words)
            chunks.append(
                to_struct_array(
                    size=shingles.lengths, keys=banding.keys(shingles).to_lists()
                )
            )
        return pa.concat_arrays(chunks)

    second_digest = F.xxhash64(F.lit(1), "text").alias("second_digest")
    return texts.select(
        *DOC_KEY_COLUMNS, second_digest, F.inline(F.array(compute_sketch("text")))
    )
