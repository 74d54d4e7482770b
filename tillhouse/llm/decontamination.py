"""Finding benchmark items inside documents by size-partitioned MinHash containment search.

An item's containment in a document is the share of its distinct word shingles that the document
has too. Jaccard similarity cannot show this: it is tiny for a short item in a long document.

As in LSH Ensemble (Zhu et al., VLDB 2016), the indexed sets, here the items, are partitioned by
size, and each partition's MinHash is tuned from its upper size bound. An item's signature is its
`k` smallest shingle hashes, with `k` one more than the largest item of the partition may lack.
A document's signature is scaled instead of fixed in length: all its hashes up to the largest that
any partition keeps. So a contained item must share signature values with the document, however
long that is, and none is missed. Candidates are then verified on the shingles' own text.

Everything is built-in functions, and the scan of the documents stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    DOC_KEY_COLUMNS,
    restore_doc_id,
    select_keyed_texts,
    unwrap_rows,
    join_texts,
    exclude_by_key,
)
from tillhouse.operators.frames import with_pushdown_barrier
from tillhouse.operators.joins import fits_broadcast, lookup, split_by_bloom_filter
from tillhouse.sources.scratch import materialize, workspace

THRESHOLD = 0.8
SHINGLE_WORDS = 5
PARTITION_GROWTH = 1.5


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Each pair of a document and an item (`item_id`, `text`) contained to `threshold` or more.

    Returns `doc_id`, `item_id`, `n_shingles` (of the item), `n_shared` and `containment`. Words
    are runs of letters and digits, lower-cased. Null or empty texts and those of fewer than
    `shingle_words` words have no shingles and match nothing. Null ids are reported as null,
    repeated rows count once, other columns are ignored, and an empty table gives no pairs.
    """
    pairs = _find_contained_items(docs, items, threshold, shingle_words)
    return pairs.select(
        restore_doc_id("doc").alias("doc_id"),
        "item_id",
        F.col("n_shingles").cast("long"),
        F.col("n_shared").cast("long"),
        (F.col("n_shared") / F.col("n_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """The rows, unchanged, in whose text `find_contamination` finds no item."""
    contaminated = _find_contained_items(docs, items, threshold, shingle_words).select(
        *DOC_KEY_COLUMNS
    )
    return unwrap_rows(exclude_by_key(docs, contaminated))


def _find_contained_items(
    docs: DataFrame, items: DataFrame, threshold: float, width: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as keep:
        items = keep(_build_item_signatures(items, threshold, width))
        index = keep(
            items.select("item", "hits_needed", F.explode("signature").alias("hash"))
        )
        candidates = keep(_find_candidate_pairs(texts, index, width))
        shared = F.size(F.array_intersect(_shingles(width), "shingles"))
        verified = (
            lookup(
                join_texts(candidates, texts), items, "item", "inner", probe=candidates
            )
            .select("*", with_pushdown_barrier(words=_split_words()))
            .select("*", with_pushdown_barrier(n_shared=shared))
            .where(F.col("n_shared") >= _min_overlap(F.col("n_shingles"), threshold))
        )
        return materialize(
            verified.select(
                *DOC_KEY_COLUMNS, "item", "item_id", "n_shingles", "n_shared"
            ).distinct()
        )


def _build_item_signatures(items: DataFrame, threshold: float, width: int) -> DataFrame:
    """Each item's shingles and signature, and how much of that a containing document must hit."""
    size = F.col("n_shingles")
    partition = F.ceil(F.log(PARTITION_GROWTH, size))
    upper_bound = F.ceil(F.pow(F.lit(PARTITION_GROWTH), partition))
    length = upper_bound - _min_overlap(upper_bound, threshold) + 1
    hashes = F.transform(
        "shingles",
        lambda shingle: _hash_shingle(F.split(shingle, " "), F.lit(0), width),
    )
    return (
        items.select("item_id", _split_words().alias("words"))
        .distinct()
        .select("item_id", F.array_distinct(_shingles(width)).alias("shingles"))
        .where(F.col("shingles").isNotNull())
        .withColumns(
            {"item": F.monotonically_increasing_id(), "n_shingles": F.size("shingles")}
        )
        .withColumn("signature", F.slice(F.sort_array(hashes), 1, length.cast("int")))
        .withColumn(
            "hits_needed", F.size("signature") - (size - _min_overlap(size, threshold))
        )
    )


def _find_candidate_pairs(texts: DataFrame, index: DataFrame, width: int) -> DataFrame:
    ceiling = index.agg(F.max("hash")).first()[0]
    signatures = (
        texts.select(*DOC_KEY_COLUMNS, _split_words().alias("words"))
        .select(
            *DOC_KEY_COLUMNS, "words", F.explode(_shingle_starts(width)).alias("start")
        )
        .select(
            *DOC_KEY_COLUMNS,
            with_pushdown_barrier(
                hash=_hash_shingle(F.col("words"), F.col("start"), width)
            ),
        )
        .where(F.col("hash") <= F.lit(ceiling))
    )
    if fits_broadcast(index):
        hits = signatures.join(F.broadcast(index), "hash")
    else:
        possible, _ = split_by_bloom_filter(signatures, index, ["hash"])
        hits = possible.join(index, "hash")
    return (
        hits.groupBy(*DOC_KEY_COLUMNS, "item", "hits_needed")
        .agg(F.size(F.collect_set("hash")).alias("hits"))
        .where(F.col("hits") >= F.col("hits_needed"))
        .select(*DOC_KEY_COLUMNS, "item")
    )


def _min_overlap(size: Column, threshold: float) -> Column:
    return F.ceil(size * F.lit(threshold).cast("decimal(10,9)")).cast("long")


def _split_words() -> Column:
    lowered = F.lower(F.col("text").cast("string"))
    return F.array_remove(F.split(lowered, r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingle_starts(width: int) -> Column:
    last = F.size("words") - width
    return F.when(last >= 0, F.sequence(F.lit(0), last))


def _shingles(width: int) -> Column:
    return F.transform(
        _shingle_starts(width),
        lambda at: F.concat_ws(" ", F.slice("words", at + 1, width)),
    )


def _hash_shingle(words: Column, start: Column, width: int) -> Column:
    return F.xxhash64(*(F.get(words, start + step) for step in range(width)))
