"""Approximate maximum inner product search (MIPS) using a k-means tree, with calibrated recall.

The tree is fitted on a bounded sample and broadcast, then every row is assigned to a leaf. Leaves
are concatenated and split into equal-sized shards, so a large leaf spans many shards. Each query
traverses the tree and is routed to the shards of the leaves it visits, where blocks of queries are
scored against those leaves by matrix multiplication. The number of leaves to visit is calibrated
on a sample of the queries, whose exact neighbours are computed against all rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.kmeans_tree import KMeansTree
from tillhouse.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from tillhouse.llm.shipping import ship_library
from tillhouse.operators.frames import literal_numbers
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize, workspace

DEFAULT_K = 20
TARGET_RECALL = 0.95
SAMPLE_ROWS = 32_768
BRANCHING_FACTOR = 16
LEAF_ROWS = 32
CALIBRATION_QUERIES = 256
SHARD_ROWS = 16_384
QUERY_BLOCK_SIZE = 2048

_QUERY_BATCH_SIZE = 128
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double, leaf int"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_K,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Build, calibrate and search a vector index. Both inputs need `vec_id` and `embedding`.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the inner product in double
    precision: `k` rows per query, or all candidates if fewer. Ties are broken by the smaller id.
    Rows with the query's own id are excluded.

    Rows are skipped if their id is null, or their vector is null, zero, has a null or non-finite
    component, or does not have the most common dimension. Duplicate rows are separate candidates.
    Queries are deduplicated by id, keeping the lexicographically smallest vector. Other columns are
    ignored, and empty input returns no rows.
    """
    index = VectorIndex.build(vectors)
    return index.search(queries, k, index.calibrate(queries, k, recall).leaf_visits)


@dataclass(frozen=True)
class Calibration:
    leaf_visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """An index of `rows` by `leaf`. Leaf `n` covers the position range `leaf_offsets[n:n + 2]`."""

    tree: Broadcast[KMeansTree]
    rows: DataFrame
    leaf_offsets: np.ndarray
    shard_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        branching_factor: int = BRANCHING_FACTOR,
        leaf_rows: int = LEAF_ROWS,
        shard_rows: int = SHARD_ROWS,
    ) -> VectorIndex:
        """Fit the tree and assign every row to a leaf.

        Fitting uses at most `sample_rows` rows, which bounds the size of the tree.
        """
        spark = vectors.sparkSession
        ship_library(spark)
        dim_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        dim, n_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
        valid_vectors = _filter_valid_vectors(vectors).where(F.size("embedding") == dim)
        sample = _sample(valid_vectors, n_rows, sample_rows).toArrow()["embedding"]
        points = _to_matrix(sample) if n_rows else np.zeros((1, dim))
        tree = spark.sparkContext.broadcast(
            KMeansTree.fit(points, branching_factor, leaf_rows)
        )

        @F.arrow_udf("int")
        def assign_leaf(embeddings: pa.Array) -> pa.Array:
            return pa.array(tree.value.leaves_of(_to_matrix(embeddings)))

        salt = F.xxhash64(F.monotonically_increasing_id())
        rows = materialize(
            valid_vectors.withColumns({"leaf": assign_leaf("embedding"), "salt": salt})
        )
        leaf_sizes = np.zeros(len(tree.value.children), np.int64)
        for leaf, size in rows.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = size
        return cls(tree, rows, lengths_to_offsets(leaf_sizes), shard_rows)

    @property
    def n_leaves(self) -> int:
        return sum(not children for children in self.tree.value.children)

    def calibrate(
        self,
        queries: DataFrame,
        k: int = DEFAULT_K,
        recall: float = TARGET_RECALL,
        sample_queries: int = CALIBRATION_QUERIES,
    ) -> Calibration:
        """Increase leaf visits until sample recall minus two standard errors reaches `recall`."""
        queries = self._searchable(queries)
        with workspace(queries.sparkSession) as keep:
            sample = keep(
                _deduplicate_by_id(_sample(queries, queries.count(), sample_queries))
            )
            ground_truth = (
                self._best(sample, k, self.n_leaves, keep)
                .select("query_id", "leaf")
                .collect()
            )
            leaf_ranks = {
                query_id: {
                    leaf: n
                    for n, leaf in enumerate(self.tree.value.best_bins(np.array(v)))
                }
                for query_id, v in sample.collect()
            }
        if not ground_truth:
            return Calibration(self.n_leaves, 1.0)
        _, query_idx = np.unique(
            [query_id for query_id, _ in ground_truth], return_inverse=True
        )
        true_leaf_ranks = np.array(
            [leaf_ranks[query_id][leaf] for query_id, leaf in ground_truth]
        )
        leaf_visits = 1
        while True:
            recalls = np.bincount(
                query_idx, true_leaf_ranks < leaf_visits
            ) / np.bincount(query_idx)
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
                recall, 1
            ):
                return Calibration(
                    min(leaf_visits, self.n_leaves), float(recalls.mean())
                )
            leaf_visits = math.ceil(leaf_visits * 1.05)

    def search(self, queries: DataFrame, k: int, leaf_visits: int) -> DataFrame:
        """Search as in `find_nearest_neighbours`. Visiting all `n_leaves` gives exact results."""
        with workspace(queries.sparkSession) as keep:
            top_k = self._best(
                _deduplicate_by_id(self._searchable(queries)), k, leaf_visits, keep
            )
            return materialize(top_k.select("query_id", "rank", "vec_id", "score"))

    def _searchable(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).where(
            F.size("embedding") == self.tree.value.centres.shape[1]
        )

    def _best(self, queries: DataFrame, k: int, leaf_visits: int, keep) -> DataFrame:
        router = _QueryRouter(
            self.tree, self.leaf_offsets, self.shard_rows, leaf_visits
        )
        duplicate_counts = self.rows.groupBy("vec_id").count().where(F.col("count") > 1)
        requests = queries.join(duplicate_counts, "vec_id", "left").select(
            "vec_id", "embedding", (k + F.coalesce("count", F.lit(1))).alias("min_rows")
        )
        embedding_type = queries.schema["embedding"].dataType.simpleString()
        schema = (
            f"vec_id long, embedding {embedding_type}, shard long, leaves array<int>"
        )
        routed = keep(requests.mapInArrow(router.route, schema))

        # Replicate hot shards once per block of queries.
        n_blocks = F.ceil(F.count("*") / QUERY_BLOCK_SIZE).alias("blocks")
        block_counts = keep(routed.groupBy("shard").agg(n_blocks))
        query_blocks = lookup(routed, block_counts, "shard").withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), "blocks")
        )
        indexed = lookup(
            self.rows.withColumn("shard", self._shard()), block_counts, "shard", "inner"
        )
        indexed = indexed.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        scored = (
            indexed.select("shard", "block", "leaf", "vec_id", "embedding")
            .groupBy("shard", "block")
            .cogroup(query_blocks.drop("blocks").groupBy("shard", "block"))
            .applyInArrow(
                lambda rows, query_block: _scan(rows, query_block, k),
                _SEARCH_RESULT_SCHEMA,
            )
        )
        by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return scored.withColumn("rank", F.row_number().over(by_score)).where(
            F.col("rank") <= k
        )

    def _shard(self) -> Column:
        start, stop = (
            F.get(literal_numbers(self.leaf_offsets), F.col("leaf") + n) for n in (0, 1)
        )
        return F.floor((start + F.pmod("salt", stop - start)) / self.shard_rows)


@dataclass(frozen=True)
class _QueryRouter:
    tree: Broadcast[KMeansTree]
    leaf_offsets: np.ndarray
    shard_rows: int
    leaf_visits: int

    def route(self, batches):
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                yield from self._visits(
                    pa.table(batch.slice(start, _QUERY_BATCH_SIZE))
                ).to_batches()

    def _visits(self, queries: pa.Table) -> pa.Table:
        """Return one row per query and shard, with the leaves to scan in that shard."""
        vectors = _to_matrix(queries["embedding"])
        min_rows = queries["min_rows"].to_numpy()
        visited = RaggedArray.of_rows(
            list(map(self._walk, vectors, min_rows)), np.int32
        )
        query_idx = np.repeat(np.arange(len(queries)), visited.lengths)
        leaves = visited.values
        starts = self.leaf_offsets[leaves]
        stops = self.leaf_offsets[leaves + 1]
        first_shard = starts // self.shard_rows
        last_shard = (stops - 1) // self.shard_rows
        n_shards = np.where(stops > starts, last_shard - first_shard + 1, 0)
        pairs = {
            "query": query_idx.repeat(n_shards),
            "shard": concat_ranges(first_shard, n_shards),
        }
        visits = pa.table(pairs | {"leaf": leaves.repeat(n_shards)})
        visits = visits.group_by(list(pairs), use_threads=False).aggregate(
            [("leaf", "list")]
        )
        routed = queries.select(["vec_id", "embedding"]).take(visits["query"])
        routed = routed.append_column("shard", visits["shard"])
        return routed.append_column("leaves", visits["leaf_list"])

    def _walk(self, query: np.ndarray, min_rows: int) -> list[int]:
        """Return the top `leaf_visits` leaves, adding more until they hold `min_rows` rows."""
        leaf_sizes = np.diff(self.leaf_offsets)
        bins = self.tree.value.best_bins(query)
        leaves = list(islice(bins, self.leaf_visits))
        while (
            leaf_sizes[leaves].sum() < min_rows
            and (next_leaf := next(bins, None)) is not None
        ):
            leaves.append(next_leaf)
        return leaves


def _scan(rows: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    """Return the top `k` rows of one shard for each query, scanning only the leaves it visits."""
    rows = rows.sort_by("leaf")
    ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    results = [(ids[:0], ids[:0], np.empty(0), leaves[:0])]
    vectors = _to_matrix(rows["embedding"])
    for batch in query_block.to_batches(_QUERY_BATCH_SIZE) if len(rows) else ():
        query_ids = batch["vec_id"].to_numpy()
        queries = _to_matrix(batch["embedding"])
        visit_leaves = batch["leaves"].flatten().to_numpy()
        visit_queries = np.repeat(
            np.arange(len(batch)), batch["leaves"].value_lengths().to_numpy()
        )
        scores = np.full((len(batch), len(rows)), -np.inf)
        order = np.argsort(visit_leaves, kind="stable")
        for visits in np.split(
            order, np.flatnonzero(run_start_mask(visit_leaves[order]))[1:]
        ):
            span = slice(
                *np.searchsorted(leaves, visit_leaves[visits[0]] + np.arange(2))
            )
            scores[visit_queries[visits], span] = (
                queries[visit_queries[visits]] @ vectors[span].T
            )
        scores[query_ids[:, None] == ids] = -np.inf
        query_idx, row_idx, exact_scores = _rescore_top_k(
            scores, queries, vectors, ids, k
        )
        results.append(
            (query_ids[query_idx], ids[row_idx], exact_scores, leaves[row_idx])
        )
    columns = list(map(np.concatenate, zip(*results)))
    return pa.table(columns, names=["query_id", "vec_id", "score", "leaf"])


def _rescore_top_k(
    scores: np.ndarray, queries: np.ndarray, vectors: np.ndarray, ids, k: int
):
    """Rescore the top candidates in a fixed summation order and return the top `k` per query.

    Matrix multiplication sums in varying order, so its scores cannot identify exact ties.
    """
    effective_k = min(k, len(ids))
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * max(vectors.max(), -vectors.min())
    cutoff = np.partition(scores, -effective_k, axis=1)[:, -effective_k] - tolerance
    query_idx, row_idx = np.nonzero((scores >= cutoff[:, None]) & (scores > -np.inf))
    exact_scores = np.zeros(len(query_idx))
    for dimension in range(queries.shape[1]):
        exact_scores += queries[query_idx, dimension] * vectors[row_idx, dimension]
    order = np.lexsort((ids[row_idx], -exact_scores, query_idx))
    top_k = order[concat_ranges(0, np.bincount(query_idx)) < k]
    return query_idx[top_k], row_idx[top_k], exact_scores[top_k]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return rows.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _deduplicate_by_id(queries: DataFrame) -> DataFrame:
    return queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample(df: DataFrame, n_rows: int, size: int) -> DataFrame:
    """Sample at most `size` rows. Downsampling first avoids each task emitting that many."""
    if n_rows > 2 * size:
        df = df.sample(2 * size / n_rows, seed=0)
    return df.orderBy(F.xxhash64("vec_id", "embedding")).limit(size)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    values = embeddings.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(embeddings), len(values) // max(len(embeddings), 1))
