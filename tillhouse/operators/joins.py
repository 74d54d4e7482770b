"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import shuffle_parallelism

SAMPLE_FRACTION = 0.02
MIN_SAMPLED_ROWS = 20
MAX_BLOOM_FILTER_BLOCKS = 1 << 21

_SALT = "_salt"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with unique keys, using a left, inner, semi or anti join.

    The table is broadcast if its size is within the session's broadcast threshold. Otherwise both
    sides are shuffled, and hot keys are salted across all tasks. Hot keys are detected by sampling
    `probe`, which defaults to `rows`; pass an upstream DataFrame with the same keys if `rows` is
    expensive to compute.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    return salted_join(
        rows, table, keys, find_hot_keys(rows if probe is None else probe, keys), how
    )


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against the table's keys.

    Only possible matches need to be shuffled for a join. The Bloom filter is broadcast as at most
    `MAX_BLOOM_FILTER_BLOCKS` 64-bit words; beyond ten million keys it stays correct but gives more
    false positives. Key types must match.
    """
    key_hash = F.xxhash64(*keys)
    block = F.pmod(F.shiftright(key_hash, 12), F.lit(MAX_BLOOM_FILTER_BLOCKS)).alias(
        "_block"
    )
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    bit_a, bit_b = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = bit_a.bitwiseOR(bit_b)
    bloom_filter = table.groupBy(block).agg(F.bit_or(mask).alias("_bits"))
    joined = rows.select("*", block).join(F.broadcast(bloom_filter), "_block", "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined.where(cond).drop("_block", "_bits") for cond in (may_match, ~may_match)
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the keys estimated to fill at least half an average shuffle partition each.

    Returns at most two per partition. They only affect partitioning, so a hot key that the sample
    misses is still joined correctly.
    """
    num_partitions = shuffle_parallelism(rows.sparkSession)
    sample = rows.select(F.xxhash64(*keys).alias("hash")).sample(
        SAMPLE_FRACTION, seed=0
    )
    # The rollup's grand total, which has a null hash, sorts first.
    counts = sample.rollup("hash").count().orderBy(F.desc("count"), "hash")
    top_counts = counts.take(1 + 2 * num_partitions)
    if not top_counts:
        return []
    avg_rows = top_counts[0]["count"] / num_partitions
    return [
        key
        for key, count in top_counts[1:]
        if count >= max(avg_rows / 2, MIN_SAMPLED_ROWS)
    ]


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_hashes: Sequence[int],
    how: str,
) -> DataFrame:
    """Shuffle join that salts hot keys and replicates their lookup rows once per shuffle partition.

    The salt comes from the input partition ID, so identical rows are spread out too, and a retried
    task assigns the same salts regardless of row order.
    """
    if not hot_hashes:
        return rows.join(table, list(keys), how)
    num_salts = F.when(
        F.xxhash64(*keys).isin(*hot_hashes), shuffle_parallelism(rows.sparkSession)
    ).otherwise(1)
    # Align the join key types: equal values hash the same only if their types match.
    table = table.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    replicated = table.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    salted = rows.withColumn(_SALT, F.spark_partition_id() % num_salts)
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)
