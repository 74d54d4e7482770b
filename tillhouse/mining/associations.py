"""Association mining: product pairs with confidence and lift, and larger frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.mining.baskets import Baskets, frequent_pairs
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.session import shuffle_parallelism
from tillhouse.sources.scratch import materialize

TURNS_PER_ROW = 64


def pair_affinity(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return product pairs in at least `min_baskets` baskets, with two-way confidence and lift."""
    pairs = enriched = materialize(frequent_pairs(baskets, min_baskets))
    for side in "ab":
        counts = baskets.products.select(
            F.col("product_key").alias(f"product_{side}"),
            F.col("baskets").alias(f"baskets_{side}"),
        )
        enriched = lookup(enriched, counts, f"product_{side}", probe=pairs)
    pair_count = F.col("pair_baskets")
    count_a = F.col("baskets_a")
    count_b = F.col("baskets_b")
    return enriched.select(
        *pairs.columns,
        count_a,
        count_b,
        (pair_count / count_a).alias("confidence_ab"),
        (pair_count / count_b).alias("confidence_ba"),
        (pair_count * float(baskets.count) / (count_a.cast("double") * count_b)).alias(
            "lift"
        ),
    )


def frequent_bundles(
    baskets: Baskets,
    max_size: int = 4,
    min_baskets: int = 10,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return itemsets of two to `max_size` products that meet both thresholds, with exact counts.

    Itemsets grow by one product per pass, as in Apriori. A product in a basket is a candidate
    extension only if it is a frequent extension of every prefix of the itemset, so rare
    combinations are never enumerated. MLlib's FP-growth has no size limit, and would enumerate
    every subset of a recurring order.
    """
    min_count = max(min_baskets, math.ceil(baskets.count * min_support))
    pairs = frequent_pairs(baskets, min_count).select(
        F.array("product_a").alias("prefix"),
        F.col("product_b").alias("last"),
        F.col("pair_baskets").alias("baskets"),
    )
    levels = [materialize(pairs)]
    candidates = _extend_prefixes(_initial_candidates(baskets, levels[0]))
    for _ in range(3, max_size + 1):
        candidates = _extend_prefixes(
            materialize(_prune_candidates(candidates, levels[-1]))
        )
        counts = (
            candidates.select("prefix", F.explode("rest").alias("last"))
            .groupBy("prefix", "last")
            .agg(F.count("*").alias("baskets"))
        )
        levels.append(materialize(counts.where(F.col("baskets") >= min_count)))
    return union_all(levels).select(
        F.array_append("prefix", F.col("last")).alias("product_keys"),
        (F.size("prefix") + 1).alias("set_size"),
        "baskets",
        (F.col("baskets") / baskets.count).alias("support"),
    )


def _initial_candidates(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Collect each basket's products that are in a frequent pair as extensions of an empty prefix.

    The arrays are bounded regardless of data volume: the number of frequent products is at most
    the mean basket size divided by the minimum support.
    """
    pair_products = F.explode(F.array_append("prefix", F.col("last"))).alias(
        "product_key"
    )
    return (
        lookup(
            baskets.items,
            pairs.select(pair_products).distinct(),
            "product_key",
            "left_semi",
        )
        .repartition(shuffle_parallelism(pairs.sparkSession), "invoice_no")
        .groupBy("invoice_no")
        .agg(F.sort_array(F.collect_list("product_key")).alias("rest"))
        .where(F.size("rest") > 2)
        .select(F.array().cast("array<bigint>").alias("prefix"), "rest")
    )


def _extend_prefixes(offers: DataFrame) -> DataFrame:
    """Extend `prefix` with each product in `rest`, keeping the later products as the new `rest`.

    Long candidate arrays are first split into chunks of up to `TURNS_PER_ROW` extensions and
    repartitioned to spread the work across tasks.
    """
    rest_size = F.size("rest")
    is_long = rest_size > TURNS_PER_ROW
    chunks = (
        offers.where(is_long)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), rest_size, F.lit(TURNS_PER_ROW)))
        )
        .select("prefix", F.slice("rest", F.col("start"), rest_size).alias("rest"))
        .repartition(shuffle_parallelism(offers.sparkSession))
    )
    return (
        union_all([offers.where(~is_long), chunks])
        .select(
            "*",
            F.posexplode(F.slice("rest", 1, TURNS_PER_ROW)).alias("index", "product"),
        )
        .where(F.col("index") + 1 < F.size("rest"))
        .select(
            F.array_append("prefix", F.col("product")).alias("prefix"),
            F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        )
    )


def _prune_candidates(offers: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Filter `rest` to the frequent extensions of `prefix`, dropping rows with fewer than two."""
    extensions = frequent_itemsets.groupBy("prefix").agg(
        F.collect_list("last").alias("extensions")
    )
    return (
        lookup(offers, extensions.where(F.size("extensions") > 1), "prefix", "inner")
        .select(
            "prefix",
            F.sort_array(F.array_intersect("rest", "extensions")).alias("rest"),
        )
        .where(F.size("rest") > 1)
    )
