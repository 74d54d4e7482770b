"""Partition suffixes by variable-length prefix into subtrees that each fit in a task.

This follows ERa's vertical partitioning (Mansour et al., VLDB 2011), which extends any prefix that
has too many suffixes. Extending one symbol at a time would take hundreds of passes to get past a
passage shared by a third of all documents. Instead, an oversized subtree is split along the full
path of a random pivot suffix, which at least halves it on average. The nodes on these paths (the
trunk) belong to no subtree, so their repeats are computed by aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.repeats.alphabets import Alphabet, common_prefix_length
from tillhouse.llm.repeats.suffixes import EXCERPT_KEY
from tillhouse.operators.frames import total, union_all
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Keep

_SUFFIX_OVERHEAD_BYTES = 100
_GROUPS_PER_BUDGET = 4


@dataclass(frozen=True)
class PrefixPartitioning:
    """The result of partitioning suffixes by prefix.

    `grouped` holds suffixes with their `group` and prefix length (`depth`). Each DataFrame in
    `trunk` holds suffixes with the `repeats` that are shorter than their prefix.
    """

    grouped: DataFrame
    trunk: list[DataFrame]


def partition_by_prefix(
    suffixes: DataFrame,
    alphabet: Alphabet,
    first_depth: int,
    min_length: int,
    group_bytes: int,
    keep: Keep,
) -> PrefixPartitioning:
    """Partition suffixes by prefix, starting at `first_depth` symbols.

    Small subtrees share a group.
    """
    cores = suffixes.sparkSession.sparkContext.defaultParallelism
    n_groups = max(
        _GROUPS_PER_BUDGET * total(suffixes, _estimated_suffix_bytes()) // group_bytes,
        2 * cores,
    )
    prefix_hash = F.xxhash64(alphabet.slice(F.col("text"), F.lit(0), F.col("depth")))
    pending = suffixes.withColumn("depth", F.lit(first_depth))
    assigned = []
    trunk = []
    while True:
        sample_key = F.xxhash64(*EXCERPT_KEY, "offset", "depth")
        pending = pending.withColumns({"prefix": prefix_hash, "lot": sample_key})
        oversized = keep(
            pending.groupBy("prefix")
            .agg(
                F.sum(_estimated_suffix_bytes()).alias("weight"),
                F.min("lot").alias("lot"),
            )
            .where(F.col("weight") > group_bytes)
        )
        if not oversized.count():
            assigned.append(pending)
            group = F.pmod("prefix", F.lit(n_groups))
            return PrefixPartitioning(
                union_all(assigned).withColumn("group", group), trunk
            )
        assigned.append(
            lookup(pending, oversized.select("prefix"), "prefix", "left_anti")
        )
        sampled = pending.join(oversized, ["prefix", "lot"], "left_semi")
        pivots = keep(sampled.select("prefix", F.col("text").alias("pivot")))
        compared = keep(
            _compare_to_pivot(lookup(pending, pivots, "prefix", "inner"), alphabet)
        )
        trunk.append(
            _find_path_repeats(compared.where(F.col("shared") >= min_length), keep)
        )
        diverging = compared.where(F.col("shared") < F.col("length"))
        pending = diverging.withColumn("depth", F.col("shared") + 1).drop("shared")


def _estimated_suffix_bytes() -> Column:
    return F.length("text") + _SUFFIX_OVERHEAD_BYTES


def _compare_to_pivot(suffixes: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Replace `pivot` with `shared`, the suffix's longest common prefix (LCP) length with it."""

    @F.arrow_udf("int")
    def lcp_length(texts: pa.Array, pivots: pa.Array) -> pa.Array:
        pairs = zip(
            map(alphabet.split, texts.to_pylist()),
            map(alphabet.split, pivots.to_pylist()),
        )
        return pa.array([common_prefix_length(*pair) for pair in pairs], pa.int32())

    pivot = F.substring("pivot", F.lit(1), F.length("text") + 1)
    return suffixes.withColumn("shared", lcp_length("text", pivot)).drop("pivot")


def _find_path_repeats(compared: DataFrame, keep: Keep) -> DataFrame:
    """Add the `repeats` on the pivot's path that each suffix starts with.

    The path has a node at every depth where suffixes diverge from it. A node's subtree contains
    all suffixes that share at least that many symbols with the pivot.
    """
    subtree = Window.partitionBy("prefix").orderBy(F.desc("shared"))
    branch_stats = compared.groupBy("prefix", "shared").agg(
        F.sum("copies").alias("copies"),
        F.min("first").alias("first"),
        F.min("left").alias("lowest"),
        F.max("left").alias("highest"),
        F.bool_or(F.isnull("left")).alias("at_start"),
    )
    left_differs = F.min("lowest").over(subtree) != F.max("highest").over(subtree)
    node = F.struct(
        F.col("shared").alias("length"),
        F.sum("copies").over(subtree).alias("n_occurrences"),
        F.min("first").over(subtree).alias("first"),
    )
    paths = (
        branch_stats.withColumns(
            {
                "node": node,
                "diverse": F.bool_or("at_start").over(subtree) | left_differs,
            }
        )
        .where(F.col("diverse") & (F.col("node.n_occurrences") > 1))
        .groupBy("prefix")
        .agg(F.collect_list("node").alias("path"))
    )
    ancestors = F.filter("path", lambda node: node.length <= F.col("shared"))
    return lookup(compared, keep(paths), "prefix", "inner").withColumn(
        "repeats", ancestors
    )
