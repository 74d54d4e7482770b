"""Exact verification for near-duplicate detection: splits candidate components into clusters.

Each component (`family`) is processed by one task, using a breadth-first search that never
materializes its pairs. Two kinds of component are too large for a task. Those connected only by
boilerplate are split by linking texts on their rarest shingles alone, which loses no similar pair
(the prefix filter of Chaudhuri, Ganti and Kaushik, ICDE 2006). Dense components of true
near-duplicates are partitioned into tiles, and the most representative text (the hub) is replicated
to every tile. Only texts that are not connected to the hub are compared across tiles. Texts with
too many unique shingles to match any text in their component are filtered out beforehand.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.darts import hash_shingle_occurrences
from tillhouse.llm.ragged import RaggedArray, chunk_slices
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Keep

_BATCH_BYTES = 1 << 20
_ROUNDING_TOLERANCE = 1e-9


def find_candidate_components(keys: DataFrame, keep: Keep) -> DataFrame:
    """Assign a component (`family`) to each `node` that shares a `key` with another node.

    Nodes are linked only to the smallest node of each key, so edges are linear in bucket size.
    """
    shared_keys = keep(
        keys.groupBy("key")
        .agg(F.min("node").alias("a"), F.count("*").alias("nodes"))
        .where(F.col("nodes") > 1)
    )
    edges = lookup(keys, shared_keys, "key", "inner").select(
        "a", F.col("node").alias("b")
    )
    return connected_components(edges).withColumnRenamed("component", "family")


def cluster_similar_sets(sets: RaggedArray, threshold: float) -> np.ndarray:
    """Label each set with the first index in its cluster, linking pairs at Jaccard >= threshold."""
    sizes, roots = sets.lengths, np.arange(len(sets))
    _, elements, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    common = RaggedArray(elements, sets.offsets).where(counts[elements] > 1)
    n_common = common.lengths
    in_current = np.zeros(len(counts), bool)
    unvisited = np.flatnonzero(n_common >= threshold * sizes - _ROUNDING_TOLERANCE)
    frontier = []
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        current = frontier.pop()
        min_overlap = (
            threshold / (1 + threshold) * (sizes[current] + sizes[unvisited])
            - _ROUNDING_TOLERANCE
        )
        candidates = np.flatnonzero(
            np.minimum(n_common[current], n_common[unvisited]) >= min_overlap
        )
        if len(candidates):
            candidate_sets = common.take(unvisited[candidates])
            in_current[common[current]] = True
            overlaps = RaggedArray(
                in_current[candidate_sets.values], candidate_sets.offsets
            ).sums()
            in_current[common[current]] = False
            similar = candidates[overlaps >= min_overlap[candidates]]
            roots[unvisited[similar]] = roots[current]
            frontier += unvisited[similar].tolist()
            unvisited = np.delete(unvisited, similar)
    return roots


@dataclass(frozen=True)
class ExactClusterer:
    """Clusters distinct texts, given as `node`, `family`, `text` and `size` (shingle count)."""

    threshold: float
    shingle_words: int
    task_shingles: int
    keep: Keep

    def labels(self, members: DataFrame) -> DataFrame:
        """Return each `node` with a node of its cluster as `label`. Singletons may be omitted."""
        small, oversized = self._by_size(members)
        if oversized is None:
            return self._searched(small, "family")
        small_after_split, dense = self._by_size(
            self.keep(self._by_rare_shingles(oversized))
        )
        labels = self._searched(union_all([small, small_after_split]), "family")
        return (
            labels
            if dense is None
            else labels.union(self._tiled(self._linkable(dense)))
        )

    def _by_size(self, members: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        oversized_stats = self.keep(
            members.groupBy("family")
            .agg(
                F.sum("size").alias("family_size"),
                F.count("*").alias("family_texts"),
                F.min("size").alias("smallest"),
            )
            .where(F.col("family_size") > self.task_shingles)
        )
        if not oversized_stats.count():
            return members, None
        flagged = lookup(members, oversized_stats, "family")
        return flagged.where(F.isnull("family_size")), flagged.where(
            F.isnotnull("family_size")
        )

    def _searched(self, members: DataFrame, *group_cols: str) -> DataFrame:
        """Compute cluster labels within each group. Every group must fit in one task."""
        threshold = self.threshold
        shingle_words = self.shingle_words

        def cluster_groups(batches):
            for batch in batches:
                nodes, labels = [], []
                for texts in batch["texts"]:
                    shingles = hash_shingle_occurrences(
                        texts.values.field("text"), shingle_words
                    )
                    nodes.append(texts.values.field("node").to_numpy())
                    labels.append(nodes[-1][cluster_similar_sets(shingles, threshold)])
                yield pa.record_batch(
                    {"node": np.hstack(nodes), "label": np.hstack(labels)}
                )

        texts_agg = F.collect_list(F.struct("node", "text")).alias("texts")
        groups = members.groupBy(*group_cols).agg(texts_agg).select("texts")
        return groups.mapInArrow(cluster_groups, "node long, label long")

    def _by_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Recompute the components using the prefix filter.

        Adds each text's number of shared shingles (`n_common`) and their total count (`support`).
        """
        shingle_words = self.shingle_words

        def extract_shingles(batches):
            for batch in batches:
                for rows in chunk_slices(batch["text"], _BATCH_BYTES):
                    hashes = hash_shingle_occurrences(
                        batch["text"][rows], shingle_words
                    )
                    signed = RaggedArray(
                        hashes.values.view(np.int64), hashes.offsets
                    ).to_lists()
                    yield batch[rows].select(["node", "family"]).append_column(
                        "units", signed
                    )

        shingle_arrays = members.select("node", "family", "text").mapInArrow(
            extract_shingles, "node long, family long, units array<long>"
        )
        shingles = (
            self.keep(shingle_arrays)
            .select("node", "family", F.size("units").alias("size"), F.explode("units"))
            .select("node", "size", F.xxhash64("family", "col").alias("key"))
        )
        counts = self.keep(shingles.groupBy("key").count().where(F.col("count") > 1))
        # Shingles unique to a text are its rarest, so they count towards the prefix length.
        prefix_length = (
            F.size("common")
            - F.ceil(self.threshold * F.col("size") - _ROUNDING_TOLERANCE)
            + 1
        )
        prefix = F.slice("common.key", 1, prefix_length.cast("int"))
        prefixes = self.keep(
            lookup(shingles, counts, "key", "inner")
            .groupBy("node", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "key"))).alias("common"),
                F.sum("count").alias("support"),
            )
            .where(prefix_length > 0)
            .select(
                "node",
                "support",
                F.size("common").alias("n_common"),
                prefix.alias("keys"),
            )
        )
        components = find_candidate_components(
            prefixes.select("node", F.explode("keys").alias("key")), self.keep
        )
        texts = members.select("node", "size", "text")
        return texts.join(components, "node").join(prefixes.drop("keys"), "node")

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Drop texts with too few shared shingles to match even their component's smallest text."""
        min_overlap = (
            self.threshold / (1 + self.threshold) * (F.col("size") + F.col("smallest"))
        )
        return members.where(F.col("n_common") >= min_overlap - _ROUNDING_TOLERANCE)

    def _tiled(self, members: DataFrame) -> DataFrame:
        def count_tiles(size: Column) -> Column:
            return F.ceil(2 * size / self.task_shingles)

        def assign_tile(n_tiles: Column) -> Column:
            return F.pmod(F.xxhash64("node"), n_tiles)

        # Highest for the medoid: the text with the smallest total difference from all the others.
        centrality = 2 * F.col("support") - F.col("family_texts") * F.col("size")
        members = self.keep(
            members.withColumn("tiles", count_tiles(F.col("family_size")))
        )
        hub = F.max_by(F.struct("node", "text"), F.struct(centrality, "node")).alias(
            "hub"
        )
        hubs = self.keep(
            members.groupBy("family", "tiles")
            .agg(hub)
            .select("family", "tiles", "hub.*")
        )
        tiled = members.withColumn("tile", assign_tile(F.col("tiles")))
        hub_replicas = hubs.withColumn(
            "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        )
        tile_labels = self._searched(union_all([tiled, hub_replicas]), "family", "tile")
        clusters = connected_components(tile_labels.toDF("a", "b"))

        hub_clusters = self.keep(
            clusters.join(hubs, "node", "left_semi").select("component")
        )
        matched_nodes = lookup(clusters, hub_clusters, "component", "left_semi")
        flagged = self.keep(members.drop("tiles").join(matched_nodes, "node", "left"))
        is_unmatched = F.isnull("component")
        unmatched_size = F.sum(F.when(is_unmatched, F.col("size")))
        matched_size = F.sum("size") - unmatched_size
        tile_counts = self.keep(
            flagged.groupBy("family")
            .agg(
                count_tiles(unmatched_size).alias("loose"),
                count_tiles(matched_size).alias("firm"),
            )
            .dropna()
        )
        # Tiles of texts outside the hub's cluster (`loose`) are numbered first and paired with all
        # tiles. Tiles of the hub's cluster (`firm`) are never paired with each other.
        n_unmatched_tiles = F.col("loose")
        n_matched_tiles = F.col("firm")
        own_tile = F.when(is_unmatched, assign_tile(n_unmatched_tiles)).otherwise(
            n_unmatched_tiles + assign_tile(n_matched_tiles)
        )
        partner_tiles = F.sequence(
            F.lit(0),
            F.when(is_unmatched, n_unmatched_tiles + n_matched_tiles).otherwise(
                n_unmatched_tiles
            )
            - 1,
        )
        paired = (
            lookup(flagged, tile_counts, "family", "inner")
            .withColumn("partner", F.explode(partner_tiles))
            .withColumn("tiles", F.sort_array(F.array(own_tile, "partner")))
        )
        cross_tile_labels = self._searched(paired, "family", "tiles")
        return connected_components(clusters.union(cross_tile_labels).toDF("a", "b"))
