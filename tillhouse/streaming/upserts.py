"""Merge-on-read result tables for streaming upserts."""

from __future__ import annotations

import math
from collections.abc import Container
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schema import Layout, Table
from tillhouse.session import shuffle_parallelism
from tillhouse.sources.compaction import merge_tiers
from tillhouse.sources.store import Draft, Release

# Cap the rows per task, since each task sorts all of its input to find the latest revisions.
MAX_TASK_REVISIONS = 1_000_000


@dataclass(frozen=True)
class UpsertTable:
    """A table where batches append only changed rows and reads return each key's latest revision.

    Write cost therefore scales with the changed rows, not the table size. Superseded revisions are
    dropped during size-tiered compaction, which leaves large, older folders untouched.
    """

    table: Table
    keys: tuple[str, ...]

    @classmethod
    def of(
        cls,
        name: str,
        keys: dict[str, str],
        values: dict[str, str],
        layout: Layout | None = None,
    ) -> UpsertTable:
        """Create a table from column names and types. A key's month partition must never change."""
        return cls(
            Table.of(name, keys | values | {"revision": "bigint"}, layout), tuple(keys)
        )

    def upsert(self, draft: Draft, rows: DataFrame) -> None:
        """Insert or replace rows by key. `rows` must contain at most one row per key."""
        draft.append(self.table, rows.withColumn("revision", F.lit(draft.number)))
        merge_tiers(draft, self.table, self._newest)

    def read(self, release: Release, months: Container[int] | None = None) -> DataFrame:
        """Return the current row for each key."""
        return self.latest(release.read(self.table, months))

    def latest(
        self, revisions_df: DataFrame, probe: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate stored revisions, keeping the latest for each key.

        The partition count is derived from the row count of `probe`, which defaults to
        `revisions_df`. Pass the underlying scan if `revisions_df` is expensive to compute.
        """
        return self._newest(revisions_df, probe).drop("revision")

    def _newest(
        self, revisions_df: DataFrame, probe: DataFrame | None = None
    ) -> DataFrame:
        partitions = math.ceil(
            (revisions_df if probe is None else probe).count() / MAX_TASK_REVISIONS
        )
        if partitions > 1:
            # Keys are unique within a folder, so map-side aggregation would save little.
            partitions = max(partitions, shuffle_parallelism(revisions_df.sparkSession))
            revisions_df = revisions_df.repartition(partitions, *self.keys)
        value_columns = [name for name in self.table.columns if name not in self.keys]
        latest_row = F.max_by(F.struct(*value_columns), "revision").alias("row")
        return (
            revisions_df.groupBy(*self.keys).agg(latest_row).select(*self.keys, "row.*")
        )
