"""Materialize intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

Data written here survives executor loss. Each temporary folder gets a unique random name, and
only those created by the running application are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import MissingSettingError
from tillhouse.session import default_settings
from tillhouse.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet v2 delta-encodes increasing values, such as row numbers and timestamps.
_COMPACT_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

type Keep = Callable[[DataFrame], DataFrame]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not path:
        if not is_local_mode(spark):
            raise MissingSettingError(SHARED_FOLDER_SETTING)
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        path = context.getCheckpointDir()
    return Location(spark, path)


def create_temp_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty folder that is deleted when the application exits."""
    folder = shared_folder(spark) / f"tillhouse-{purpose}-{uuid.uuid4().hex}"
    fs, path = folder.handles()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame, *, compact: bool = False) -> DataFrame:
    """Write the rows to Parquet and read them back. The files last until the application exits.

    This truncates lineage like a checkpoint, but the copy is columnar and has accurate size
    statistics, which enables column pruning and better join planning. `compact` trades write time
    for lower disk usage, which is worthwhile for data as large as a full export.
    """
    return _write_and_read_back(
        rows, create_temp_folder(rows.sparkSession, "step"), compact
    )


@contextmanager
def materialized(rows: DataFrame, *, compact: bool = False) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the context exits."""
    folder = create_temp_folder(rows.sparkSession, "step")
    try:
        yield _write_and_read_back(rows, folder, compact)
    finally:
        fs, path = folder.handles()
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)


@contextmanager
def materialized_with_count(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Like `materialized`, but also yield the row count observed during the write.

    Spark counts each partition once in a job's final stage, so task retries do not inflate it.
    """
    observation = Observation()
    with materialized(rows.observe(observation, F.count("*").alias("rows"))) as df:
        yield df, observation.get["rows"]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Keep]:
    """Yield a function that materializes a multi-step job's DataFrames until the context exits.

    Each step's shuffle files are released as soon as its output is written, so the job needs
    shuffle space only for its largest step rather than for all steps combined.
    """
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with default_settings(spark, shuffle_cleanup_conf), ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows until the context exits; lost partitions are recomputed from lineage."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, folder: Location, compact: bool) -> DataFrame:
    path = (folder / "rows").path
    rows.write.options(**(_COMPACT_OPTIONS if compact else {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
