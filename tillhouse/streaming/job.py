"""Write a stream to a table store with exactly-once semantics.

Each micro-batch is published as a single release together with its batch ID. If Spark replays a
batch after a crash, it was either already published and is skipped, or left no visible output.
Per-batch folders are compacted as they accumulate, and jobs that write to different tables can
share a store.

No job uses a watermark: exports arrive days or weeks late, and no line may be dropped. State
therefore grows with the data, so it is kept in RocksDB on executor disks instead of on the heap.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.errors import TillhouseError
from tillhouse.operators.frames import repartition_small_scan
from tillhouse.schema import Table
from tillhouse.session import (
    SMALL_SPLITS,
    min_shuffle_partitions,
    default_settings,
    run_concurrently,
    shuffle_parallelism,
    small_splits,
)
from tillhouse.sources import scratch
from tillhouse.sources.compaction import merge_tiers
from tillhouse.sources.store import Draft, Release, Store

# Parquet row groups are not splittable, so small tasks also require small files.
MAX_FILE_ROWS = 500_000
# State is stored on disk, but each task holds its groups for the current batch in memory.
MAX_STATE_TASK_ROWS = 2_000_000

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A job that transforms `source` rows with `plan` and writes each micro-batch with `apply`."""

    name: str
    source: Table
    plan: Callable[[DataFrame], DataFrame]
    apply: Callable[[Draft, DataFrame], None]

    def start(
        self, stream_df: DataFrame, store: Store, *, batch_rows: int = 0, **trigger
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from the checkpoint in the store.

        `trigger` is passed to `DataStreamWriter.trigger`. By default the job processes all
        available data and then stops. `batch_rows` is the expected batch size, used to choose the
        number of state partitions for a new stream.
        """
        checkpoint = store.root / "progress" / self.name
        if self.last_batch(store.current()) is not None and not checkpoint.exists():
            # Without the checkpoint, batch IDs would reset and new data be skipped as replays.
            raise TillhouseError(
                f"{self.name} has published batches, but {checkpoint.path} is gone"
            )
        writer = (
            self.plan(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint.path)
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(partial(self.commit, store))
        )
        with (
            default_settings(store.spark, _stream_defaults(store.spark)),
            min_shuffle_partitions(
                store.spark, math.ceil(batch_rows / MAX_STATE_TASK_ROWS)
            ),
        ):
            return writer.start()

    def run(
        self, stream_df: DataFrame, store: Store, *, batch_rows: int = 0, **trigger
    ) -> None:
        """Start the query with small input splits and block until it terminates.

        A file source splits each batch using the reader session's current split size, not the
        stream's own copy of the config, so the setting must stay in effect for the whole run.
        """
        with small_splits(stream_df.sparkSession):
            self.start(
                stream_df, store, batch_rows=batch_rows, **trigger
            ).awaitTermination()

    def commit(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        """Apply and publish one micro-batch of the plan's output, unless already published."""
        draft = store.draft()
        last_batch_id = self.last_batch(draft)
        if last_batch_id is not None and batch_id <= last_batch_id:
            # Stateful operators only commit their state once their output has been consumed.
            batch.write.format("noop").mode("append").save()
            return
        self.apply(draft, batch)
        for table in list(draft.appended_to):
            merge_tiers(draft, table)
        draft.notes[self._note] = batch_id
        draft.publish(rebase=True)

    @property
    def _note(self) -> str:
        return f"last_batch_of_{self.name}"

    def last_batch(self, release: Release) -> int | None:
        """Return the ID of this job's latest batch in the release, if any."""
        return release.notes.get(self._note)


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default Spark config for streaming queries.

    A stream's partition count is fixed on its first run, and each partition opens a state store.
    """
    is_local = scratch.is_local_mode(spark)
    partitions = (
        spark.sparkContext.defaultParallelism
        if is_local
        else shuffle_parallelism(spark)
    )
    return (
        _STATE_SETTINGS
        | SMALL_SPLITS
        | {"spark.sql.shuffle.partitions": str(partitions)}
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, max_files: int = 100_000
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders using the table's schema.

    A backlog is processed in batches of `max_files`, so a failure reprocesses only one batch.
    """
    reader = spark.readStream.schema(table.ddl)
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files
    ).parquet(folder)


def replay(job: StreamJob, rows: DataFrame, store: Store, batches: int = 3) -> Release:
    """Backfill a new store by replaying existing rows through a streaming job.

    Rows are replayed in key order, in batches of roughly equal size. The job stops after each
    batch and resumes from its checkpoint for the next.
    """
    if job.last_batch(store.current()) is not None:
        raise TillhouseError(
            f"{job.name} has run on {store.root.path}; a replay would count twice"
        )
    temp_dir = scratch.create_temp_folder(store.spark, "replay")
    staging_dir = temp_dir / "waiting"
    input_dir = temp_dir / "inbox"
    batch_rows = _write_batches(rows, job.source.key, batches, staging_dir.path)
    input_dir.make_folder()
    stream_df = read_parquet_stream(store.spark, input_dir.path, job.source)
    for index in sorted(
        int(name.removeprefix("batch=")) for name in staging_dir.names("batch=*")
    ):
        (staging_dir / f"batch={index}").move_to(input_dir / str(index))
        job.run(stream_df, store, batch_rows=batch_rows)
    return store.current()


def _write_batches(rows: DataFrame, key: str, batches: int, path: str) -> int:
    """Write one folder per batch and return the average number of rows per batch.

    Files are capped in size, with at least one per core. Each batch is a key range streamed from
    the scan to its files; a partitioned write would first sort all of a task's rows in memory.
    """
    spark, key_col = rows.sparkSession, F.col(key)
    percentiles = [index / batches for index in range(1, batches + 1)]
    row_count, max_keys = rows.agg(
        F.count("*"), F.percentile_approx(key, percentiles, 100)
    ).first()
    bounds = sorted(set(max_keys or []))[:-1]
    rows_per_core = math.ceil(
        row_count / (batches * spark.sparkContext.defaultParallelism)
    )
    rows_per_file = min(rows_per_core, MAX_FILE_ROWS)

    def write(index: int) -> None:
        batch = rows.where(key_col > bounds[index - 1]) if index else rows
        if index < len(bounds):
            batch = batch.where((key_col <= bounds[index]) | key_col.isNull())
        writer = repartition_small_scan(batch, key).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(f"{path}/batch={index}")

    if row_count:
        run_concurrently(
            spark, {index: partial(write, index) for index in range(len(bounds) + 1)}
        )
    return math.ceil(row_count / (len(bounds) + 1))
