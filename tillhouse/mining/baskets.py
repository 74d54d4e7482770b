"""Baskets and exact co-occurrence counts that avoid quadratic cost on very large baskets.

A basket is the set of products bought on one invoice. All baskets are counted, regardless of size.
Large baskets, however numerous, are first reduced by pruning products that cannot form a frequent
pair there, or by collapsing equivalent products. The remaining products are paired in tiles of
bounded size, so no single task processes an entire large basket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import total, union_all
from tillhouse.operators.joins import lookup
from tillhouse.session import shuffle_parallelism
from tillhouse.sources.scratch import materialize

BLOCK_SIZE = 256
# Deferring fewer baskets than the prefix filter allows is safe; it only yields more candidates.
MOST_SET_ASIDE = 16
PAIRS_PER_TASK = 1_500_000
# Neighbour counting is split across tasks for products in more baskets than this.
TASK_BASKETS = 20_000


@dataclass(frozen=True)
class Baskets:
    """Basket tables, materialized to shared storage because every analysis reads them repeatedly.

    `items` has one row per `invoice_no` and `product_key`, with the number of `blocks` the basket
    is split into; a basket is large if it has more than one. `sizes` has each basket's `size` and
    a numeric `id`. `products` has each product's basket count, `baskets`.
    """

    items: DataFrame
    sizes: DataFrame
    products: DataFrame
    count: int

    @classmethod
    def of(cls, purchases: DataFrame) -> Baskets:
        distinct_items = materialize(
            purchases.select("invoice_no", "product_key").distinct()
        )
        item_counts = distinct_items.groupBy("invoice_no").agg(
            F.count("*").alias("size")
        )
        sizes = materialize(
            item_counts.withColumn("id", F.monotonically_increasing_id())
        )
        blocks = sizes.select(
            "invoice_no", F.ceil(F.col("size") / BLOCK_SIZE).alias("blocks")
        )
        large_baskets = materialize(blocks.where(F.col("blocks") > 1))
        items = lookup(distinct_items, large_baskets, "invoice_no").fillna(
            {"blocks": 1}
        )
        products = distinct_items.groupBy("product_key").agg(
            F.count("*").alias("baskets")
        )
        return cls(items, sizes, materialize(products), sizes.count())


def frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return all pairs `product_a` < `product_b` with `pair_baskets` of at least `min_baskets`.

    Infrequent products are dropped first. Then the prefix filter from set-similarity joins is
    applied: a frequent pair must also co-occur outside either product's `min_baskets - 1` largest
    baskets. Those baskets are deferred, and only checked for pairs that co-occur elsewhere.
    """
    frequent_products = baskets.products.where(F.col("baskets") >= min_baskets)
    frequent_items = lookup(
        baskets.items, frequent_products, "product_key", "left_semi"
    )
    largest_first = Window.partitionBy("product_key").orderBy(
        F.desc("blocks"), "invoice_no"
    )
    large_basket_items = frequent_items.where(F.col("blocks") > 1)
    deferred = materialize(
        large_basket_items.withColumn("place", F.row_number().over(largest_first))
        .where(F.col("place") <= min(min_baskets - 1, MOST_SET_ASIDE))
        .groupBy("product_key")
        .agg(F.collect_list("invoice_no").alias("aside"))
    )
    empty_array = F.array().cast("array<string>")
    deferred_invoices = F.coalesce("aside", empty_array)
    prefix_items = lookup(frequent_items, deferred, "product_key", probe=baskets.items)
    prefix_items = prefix_items.where(
        ~F.array_contains(deferred_invoices, F.col("invoice_no"))
    )
    pair_cols = ["product_a", "product_b"]
    candidates = materialize(
        _pairs_within_groups(
            prefix_items.withColumn("open", F.size(deferred_invoices)),
            ["invoice_no"],
            ["product_key", "open"],
        )
        .groupBy(
            *(F.col(f"{side}.product_key").alias(f"product_{side}") for side in "ab")
        )
        .agg(
            F.count("*").alias("met"),
            F.max(F.col("a.open") + F.col("b.open")).alias("open"),
        )
        .where(F.col("met") + F.col("open") >= min_baskets)
    )

    def find_deferred_matches(join_key: str, other_key: str) -> DataFrame:
        probes = lookup(
            candidates,
            deferred.withColumnRenamed("product_key", join_key),
            join_key,
            "inner",
        )
        probes = probes.select(*pair_cols, F.explode("aside").alias("invoice_no"))
        other_items = large_basket_items.select(
            "invoice_no", F.col("product_key").alias(other_key)
        )
        return probes.join(other_items, other_items.columns, "left_semi")

    deferred_matches = union_all(
        [find_deferred_matches(*pair_cols), find_deferred_matches(*reversed(pair_cols))]
    ).distinct()
    return (
        union_all([candidates, deferred_matches.withColumn("met", F.lit(1))])
        .groupBy(*pair_cols)
        .agg(F.sum("met").alias("pair_baskets"))
        .where(F.col("pair_baskets") >= min_baskets)
    )


def neighbour_counts(baskets: Baskets) -> DataFrame:
    """Return the exact number of distinct co-purchased products (`neighbours`) per product.

    Products in the same set of large baskets form an equivalence class (`kind`). In large baskets,
    classes are paired instead of products, so a basket containing the entire catalogue can collapse
    to a single row.
    """
    large_basket_items = baskets.items.where(F.col("blocks") > 1)
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(salt), "invoice_no")).alias(salt) for salt in "xy")
    )
    digests = materialize(
        large_basket_items.groupBy("product_key").agg(digest.alias("digest"))
    )
    class_id = F.min("product_key").alias("kind")
    class_size = F.count("*").alias("n")
    classes = digests.groupBy("digest").agg(class_id, class_size)
    product_classes = materialize(
        lookup(digests, materialize(classes), "digest").drop("digest")
    )

    representatives = product_classes.where(F.col("product_key") == F.col("kind"))
    basket_classes = materialize(
        lookup(
            large_basket_items.drop("blocks"), representatives, "product_key", "inner"
        )
    )
    blocks = basket_classes.groupBy("invoice_no").agg(
        F.ceil(F.count("*") / BLOCK_SIZE).alias("blocks")
    )
    class_pairs = _pairs_within_groups(
        lookup(basket_classes, blocks, "invoice_no"), ["invoice_no"], ["kind", "n"]
    )
    class_edges = materialize(class_pairs.select("a", "b").distinct())
    both_directions = F.array(F.struct("a.kind", "b.n"), F.struct("b.kind", "a.n"))
    intra_class_counts = representatives.select("kind", (F.col("n") - 1).alias("n"))
    by_class = union_all(
        [class_edges.select(F.inline(both_directions)), intra_class_counts]
    ).groupBy("kind")
    large_basket_neighbours = lookup(
        product_classes, materialize(by_class.agg(F.sum("n").alias("met"))), "kind"
    )

    small_basket_items = lookup(
        baskets.items.where(F.col("blocks") == 1), product_classes, "product_key"
    )
    class_pair_key = F.sort_array(F.array("a.kind", "b.kind")).alias("kinds")
    cross_class_pairs = (
        _pairs_within_groups(
            small_basket_items.where(F.isnotnull("kind")),
            ["invoice_no"],
            ["product_key", "kind"],
        )
        .where(F.col("a.kind") != F.col("b.kind"))
        .select(F.array("a.product_key", "b.product_key").alias("pair"), class_pair_key)
        .distinct()
    )
    uncounted_pairs = cross_class_pairs.join(
        class_edges.select(class_pair_key), "kinds", "left_anti"
    )
    endpoints = uncounted_pairs.select(
        F.explode("pair").alias("product_key"), F.lit(1).alias("met")
    )
    return (
        union_all(
            [
                endpoints,
                large_basket_neighbours,
                _count_small_basket_neighbours(baskets, small_basket_items),
                baskets.products,
            ]
        )
        .groupBy("product_key")
        .agg(F.coalesce(F.sum("met"), F.lit(0)).alias("neighbours"))
    )


def _count_small_basket_neighbours(baskets: Baskets, items: DataFrame) -> DataFrame:
    """Count each product's neighbours (`met`) over pairs where at least one side has a null `kind`.

    Baskets are shuffled to each product as arrays, so pairs only exist inside the task that counts
    them. To limit skew, a hot product's neighbours are hashed into shards that are counted
    separately and summed.
    """
    n_pairs = total(
        baskets.sizes.where(F.col("size") <= BLOCK_SIZE), F.col("size") * F.col("size")
    )
    n_partitions = max(
        shuffle_parallelism(items.sparkSession), math.ceil(n_pairs / PAIRS_PER_TASK)
    )
    product = F.col("product_key")
    shard = F.col("share")
    n_shards = F.col("shares")
    basket_arrays = items.groupBy("invoice_no").agg(
        F.sort_array(F.collect_list(product)).alias("everyone"),
        F.sort_array(F.collect_list(F.when(F.isnull("kind"), product))).alias(
            "kindless"
        ),
    )
    neighbours = F.when(F.array_contains("kindless", product), F.col("everyone"))
    neighbour_lists = basket_arrays.withColumn(
        "product_key", F.explode("everyone")
    ).select(product, neighbours.otherwise(F.col("kindless")).alias("partners"))
    required_shards = F.ceil(F.col("baskets") / TASK_BASKETS).alias("shares")
    hot_products = materialize(
        baskets.products.select(product, required_shards).where(n_shards > 1)
    )
    shard_neighbours = F.filter(
        "partners", lambda x: F.pmod(F.xxhash64(x), n_shards) == shard
    )
    return (
        lookup(neighbour_lists, hot_products, "product_key", probe=baskets.items)
        .withColumn("share", F.explode_outer(F.sequence(F.lit(0), n_shards - 1)))
        .withColumn(
            "partners",
            F.when(n_shards > 1, shard_neighbours).otherwise(F.col("partners")),
        )
        .repartition(n_partitions, product, shard)
        .select(product, shard, F.explode("partners").alias("partner"))
        .where(F.col("partner") != product)
        .distinct()
        .groupBy(product)
        .agg(F.count("*").alias("met"))
    )


def _pairs_within_groups(
    rows: DataFrame, group_cols: list[str], member_cols: list[str]
) -> DataFrame:
    """Return `group_cols` and every pair of members within a group as structs `a` < `b`.

    Each group is hash-partitioned into `blocks` blocks. Each block and each pair of blocks forms a
    tile that can be processed independently, so no row holds much more than two blocks of members.
    """
    n_partitions = shuffle_parallelism(rows.sparkSession)
    block = F.col("block")
    n_blocks = F.col("blocks")
    other_block = F.col("partner")
    block_arrays = (
        rows.withColumn("block", F.pmod(F.xxhash64(*member_cols), n_blocks))
        .repartition(n_partitions, *group_cols, block)
        .groupBy(*group_cols, block, n_blocks)
        .agg(F.sort_array(F.collect_list(F.struct(*member_cols))).alias("members"))
    )
    later_members = F.slice("members", F.col("index") + 2, F.size("members"))
    intra_block_pairs = block_arrays.select(
        "*", F.posexplode("members").alias("index", "a")
    ).select(*group_cols, "a", F.explode(later_members).alias("b"))
    cross_block_pairs = (
        block_arrays.where(n_blocks > 1)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .where(other_block != block)
        .withColumns(
            {"low": F.least(block, other_block), "high": F.greatest(block, other_block)}
        )
        .repartition(n_partitions, *group_cols, "low", "high")
        .groupBy(*group_cols, "low", "high")
        .agg(F.collect_list("members").alias("sides"))
        .withColumn("one", F.explode(F.get("sides", 0)))
        .withColumn("other", F.explode(F.get("sides", 1)))
        .select(
            *group_cols,
            F.least("one", "other").alias("a"),
            F.greatest("one", "other").alias("b"),
        )
    )
    return intra_block_pairs.unionByName(cross_block_pairs)
