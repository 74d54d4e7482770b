"""SparkSession helpers. Job results are independent of the session's time zone and ANSI mode."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# For scans whose tasks sort or cache their input: rows take ten times their Parquet size in memory.
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}

_split_lock = Lock()
_split_ref_counts: Counter[SparkSession] = Counter()
_original_split_sizes: dict[SparkSession, str | None] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a batch session. Master and resources default to those of `spark-submit`."""
    builder = (
        SparkSession.builder.appName("tillhouse")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_parallelism(spark: SparkSession) -> int:
    """Return the partition count for work whose cost cannot be estimated from its data size."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def min_shuffle_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily raise the number of shuffle partitions to at least `partitions`."""
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    with default_settings(spark, {key: previous}):
        spark.conf.set(key, max(int(previous), partitions))
        try:
            yield
        finally:
            spark.conf.set(key, previous)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size at `SMALL_SPLITS`.

    Contexts may overlap, e.g. when streams share a session. The last to exit restores the size.
    """
    ((key, max_size),) = SMALL_SPLITS.items()
    to_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    with _split_lock:
        previous = spark.conf.get(key, None)
        if previous is None or to_bytes(previous) > to_bytes(max_size):
            _original_split_sizes[spark] = previous
            spark.conf.set(key, max_size)
        _split_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _split_lock:
            if remaining_refs := _split_ref_counts.pop(spark) - 1:
                _split_ref_counts[spark] = remaining_refs
            elif spark in _original_split_sizes:
                if (previous := _original_split_sizes.pop(spark)) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous)


def run_concurrently[K: Hashable, V](
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent Spark actions concurrently so that small jobs don't leave cores idle.

    Returns each action's result under its key. Waits for all actions before raising any failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in futures.items()}
