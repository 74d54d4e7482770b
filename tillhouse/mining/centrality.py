"""Weighted PageRank over the product co-purchase graph, with shared basket counts as edge weights.

Edges are never materialized. Scores propagate through baskets instead: each product contributes to
the basket total and receives that total minus its own contribution. This takes one pass over the
basket items per iteration, whereas explicit edges would be quadratic in basket size.

Each basket's items are co-located in one of a few large partitions and aggregated locally. An
iteration shuffles one value per product to each partition that contains it, and one value back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.mining.baskets import Baskets, neighbour_counts
from tillhouse.operators.frames import total
from tillhouse.operators.joins import lookup
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import cached, materialize

ITERATIONS_PER_CHECKPOINT = 5
ITEMS_PER_PARTITION = 3_000_000
# Baskets with more products than this are distributed across all tasks.
GIANT_SIZE = 100_000


def copurchase_rank(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each product's `neighbours` count and PageRank `score`. Scores sum to 1."""
    results = run_concurrently(
        baskets.items.sparkSession,
        {
            "neighbours": lambda: materialize(neighbour_counts(baskets)),
            "scores": lambda: _compute_scores(baskets, iterations, damping),
        },
    )
    return results["neighbours"].join(results["scores"], "product_key")


def _compute_scores(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    cores = baskets.items.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        cores, math.ceil(total(baskets.sizes, "size") / ITEMS_PER_PARTITION)
    )
    is_giant = F.col("size") > GIANT_SIZE
    has_giant_baskets = not baskets.sizes.where(is_giant).isEmpty()
    partition_id = F.when(~is_giant, F.pmod(F.hash("id"), F.lit(n_partitions))).alias(
        "part"
    )
    copurchases = lookup(
        baskets.items, baskets.sizes.where(F.col("size") > 1), "invoice_no", "inner"
    )
    items = materialize(copurchases.select(partition_id, "id", "size", "product_key"))
    regular_items = (
        items.where(~is_giant).drop("size").repartitionById(n_partitions, F.col("part"))
    )
    giant_items = items.where(is_giant).select("id", "product_key")
    link_weights = materialize(_product_link_weights(items))
    n_products = max(baskets.products.count(), 1)
    n_dangling = n_products - link_weights.count()

    # Dangling nodes (products without neighbours) distribute their score uniformly and receive
    # only the base score, so a single value tracks all of them.
    base_score = 1 / n_products
    scores = link_weights.select("product_key", F.lit(base_score).alias("score"))
    with (
        cached(link_weights.repartition(n_partitions, "product_key")) as products,
        cached(
            regular_items.sortWithinPartitions("part", "id")
        ) as cached_regular_items,
        cached(
            giant_items.repartition(n_partitions, "product_key")
        ) as cached_giant_items,
    ):
        for iteration in range(1, iterations + 1):
            base_score = (1 - damping + damping * n_dangling * base_score) / n_products
            partitioned_scores = scores.repartition(n_partitions, "product_key").hint(
                "shuffle_hash"
            )
            score_shares = products.join(partitioned_scores, "product_key").select(
                "product_key",
                "parts",
                (F.col("score") / F.col("link_weight")).alias("share"),
            )
            contributions = _partition_contributions(
                cached_regular_items, score_shares, n_partitions
            )
            if has_giant_baskets:
                contributions = contributions.unionByName(
                    _giant_basket_contributions(cached_giant_items, score_shares)
                )
            score = (base_score + damping * F.sum("drawn")).alias("score")
            scores = contributions.groupBy("product_key").agg(score)
            # With giant baskets the scores are read three times, so the query plan would triple in
            # size each iteration without a checkpoint.
            if (
                has_giant_baskets
                or iteration % ITERATIONS_PER_CHECKPOINT == 0
                or iteration == iterations
            ):
                scores = materialize(scores)
    all_products = baskets.products.select("product_key")
    return all_products.join(scores, "product_key", "left").fillna(
        base_score, ["score"]
    )


def _product_link_weights(items: DataFrame) -> DataFrame:
    """Return each product's total `link_weight` and the partitions (`parts`) that contain it."""
    return (
        items.groupBy("product_key", "part")
        .agg(F.sum(F.col("size") - 1).alias("weight"))
        .groupBy("product_key")
        .agg(
            F.sum("weight").alias("link_weight"), F.collect_list("part").alias("parts")
        )
    )


def _partition_contributions(
    items: DataFrame, score_shares: DataFrame, width: int
) -> DataFrame:
    """Sum the contributions to each item from the rest of its basket, without shuffling `items`."""
    replicated_shares = score_shares.select(
        F.explode("parts").alias("part"), "product_key", "share"
    )
    partitioned_shares = replicated_shares.repartitionById(width, F.col("part")).hint(
        "shuffle_hash"
    )
    basket_total = F.sum("share").over(Window.partitionBy("part", "id"))
    return items.join(partitioned_shares, ["part", "product_key"]).select(
        "product_key", (basket_total - F.col("share")).alias("drawn")
    )


def _giant_basket_contributions(items: DataFrame, score_shares: DataFrame) -> DataFrame:
    """Sum the contributions to each giant-basket item, with `items` partitioned by product.

    The broadcast stays small: there is at most one basket total per `GIANT_SIZE` items.
    """
    item_shares = items.join(score_shares.hint("shuffle_hash"), "product_key")
    basket_totals = item_shares.groupBy("id").agg(F.sum("share").alias("paid"))
    return item_shares.join(F.broadcast(basket_totals), "id").select(
        "product_key", (F.col("paid") - F.col("share")).alias("drawn")
    )
