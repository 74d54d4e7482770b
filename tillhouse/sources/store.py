"""A versioned store of Parquet tables with atomic multi-table commits.

    releases/0000000007.json                        manifest listing each table's folders
    tables/fact_sales/write=<id>/year_month=202301/ immutable data files

A job stages new folders in a `Draft` and commits them by publishing one small release manifest.
Readers see either the old or the new tables, never a mix, and output from failed jobs is never
referenced. Nothing is overwritten, so long-running queries keep reading the release they started
with. If only some files in a folder are superseded, the manifest lists the rest individually.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Collection, Container, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import ConcurrentPublishError, require_settings
from tillhouse.functions.calendar import to_month_key, year_month
from tillhouse.operators.frames import conform_to_schema, literal_numbers, literal_rows
from tillhouse.schema import Table
from tillhouse.session import run_concurrently
from tillhouse.sources import scratch
from tillhouse.sources.filesystem import Location

MONTH_COLUMN = "year_month"

type MonthSpan = tuple[int, int]

# Sentinel partition value: outlier rows are staged here during a write, then repartitioned.
_OUTLIER_PARTITION = 0

# Minimum share of a task's rows for a month to be a "main month" and get its own file in that task.
MAIN_MONTH_SHARE = 0.1
# A copy is fully rebalanced if its outlier share or the rows one task must sort exceed these limits.
MAX_OUTLIER_SHARE = 0.25
MAX_COPY_TASK_ROWS = 4_000_000

_CODEC = "zstd"

# Bloom filters are sized adaptively, from 2 KB up to Parquet's limit of 1 MB, which
# stays selective for row groups of up to a million rows.
_BLOOM_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number": 10,
    "parquet.block.row.count.limit": 1_000_000,
}


class Store:
    """Versioned tables under one root folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        require_settings(location=location)
        self.spark = spark
        self.root = Location(spark, location)
        self._own_writes: dict[str, Table] = {}

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> Store:
        """Open the store at `location`, or if None, a temporary one for the application's lifetime."""
        return cls(
            spark,
            (
                scratch.create_temp_folder(spark, "store").path
                if location is None
                else location
            ),
        )

    def current(self) -> Release:
        """Return the latest release, or the empty release 0 if nothing has been published."""
        name = (self.root / "releases").last_name("*.json")
        return self.release(int(name.removesuffix(".json")) if name else 0)

    def release(self, number: int) -> Release:
        """Load a release by its number."""
        if not number:
            return Release(self, 0, {}, {})
        manifest = json.loads(self.release_file(number).read_text())
        return Release(self, number, manifest["folders"], manifest["notes"])

    def release_file(self, number: int) -> Location:
        return self.root / "releases" / f"{number:010d}.json"

    def table_folder(self, table: Table) -> Location:
        return self.root / "tables" / table.name

    def draft(self) -> Draft:
        """Create a draft of the next release, based on the current one."""
        return Draft(self.current())

    def publish(self, tables: Mapping[Table, DataFrame]) -> Release:
        """Atomically replace the given tables, leaving all others unchanged."""
        draft = self.draft()
        writes = {
            table: partial(draft.replace, table, df) for table, df in tables.items()
        }
        run_concurrently(self.spark, writes)
        return draft.publish()

    def roll_back(self, number: int) -> Release:
        """Republish an earlier release's tables and notes as a new release."""
        draft, target = self.draft(), self.release(number)
        draft.folders, draft.notes = dict(target.folders), dict(target.notes)
        return draft.publish()

    def new_write(self, table: Table) -> str:
        """Register a new write to the table and return its unique folder name."""
        write_dir = f"write={uuid.uuid4().hex}"
        self._own_writes[write_dir] = table
        return write_dir

    def unlisted_folders(self, table: Table) -> list[str]:
        """List paths not in the current release: superseded, failed or in-progress writes."""
        root = self.table_folder(table)
        referenced = self.current().folders_of(table)
        unreferenced = (
            _find_unreferenced_paths(root, write_dir, table, referenced)
            for write_dir in root.names("write=*")
        )
        return [location.path for locations in unreferenced for location in locations]

    def delete_own_unlisted(self) -> None:
        """Delete data written by this instance that the current release does not reference.

        Releases and drafts that depend on those files become unreadable. Data written by other
        runs is left to its owner's retention job; see `unlisted_folders`.
        """
        current = self.current()
        for write_dir, table in self._own_writes.items():
            root = self.table_folder(table)
            for location in _find_unreferenced_paths(
                root, write_dir, table, current.folders_of(table)
            ):
                fs, path = location.handles()
                fs.delete(path, True)


class Release:
    """A consistent snapshot of all tables, with job progress metadata in `notes`."""

    def __init__(
        self, store: Store, number: int, folders: dict[str, list[str]], notes: dict
    ):
        self.store = store
        self.spark = store.spark
        self.number = number
        self.folders = folders
        self.notes = notes

    def folders_of(self, table: Table) -> list[str]:
        return self.folders.get(table.name, [])

    def read(self, table: Table, months: Container[int] | None = None) -> DataFrame:
        """Read a table, or only the given month partitions (yyyymm). A missing table is empty."""
        folders = self.folders_of(table)
        if months is not None:
            folders = [
                folder for folder in folders if parse_partition_month(folder) in months
            ]
        return self.read_parts(table, folders)

    def read_parts(
        self, table: Table, paths: list[str], with_file: bool = False
    ) -> DataFrame:
        """Read the given folders or files; `with_file` adds each row's manifest-style `file` path."""
        df = self._scan(table, paths)
        if not with_file:
            return df.select(*table.columns)
        file_path = F.col("_metadata.file_path") if paths else F.lit("")
        relative_path = F.substring_index(file_path, "/", -3 if table.layout else -2)
        return df.select(*table.columns, relative_path.alias("file"))

    def version_of(self, table: Table) -> str:
        """Return a short hash that changes whenever the table's files change."""
        return hashlib.sha256(" ".join(self.folders_of(table)).encode()).hexdigest()[
            :16
        ]

    def create_views(self, tables: Iterable[Table]) -> None:
        """Register tables as temp views. Partitioned ones expose `year_month` for pruning."""
        for table in tables:
            df = self._scan(table, self.folders_of(table))
            df.drop("write").createOrReplaceTempView(table.name)

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        schema = f"{table.ddl}, write string" + (
            f", {MONTH_COLUMN} bigint" if table.layout else ""
        )
        if not folders:
            return literal_rows(self.spark, schema, [])
        root = self.store.table_folder(table)
        reader = self.spark.read.schema(schema).option("basePath", root.path)
        return reader.parquet(*((root / folder).path for folder in folders))


class Draft(Release):
    """An unpublished release, visible only to its writer. Threads may write different tables at once."""

    def __init__(self, base: Release):
        super().__init__(
            base.store, base.number + 1, dict(base.folders), dict(base.notes)
        )
        self.base = base
        self.appended_to: set[Table] = set()
        self._used: set[str] = set()

    def folders_of(self, table: Table) -> list[str]:
        self._used.add(table.name)
        return super().folders_of(table)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        *,
        rebalance: bool = True,
        main_months: Sequence[MonthSpan] = (),
    ) -> DataFrame:
        """Append rows using the table's schema and layout, and return them as written.

        With `rebalance`, large month partitions are split across tasks and small ones coalesced.
        Evenly sized input partitions that each cover mostly a few months can skip most of that
        shuffle: pass each one's first and last main month in `main_months`, and only the rows
        outside that range are rebalanced.
        """
        root = self.store.table_folder(table)
        write_dir = self.store.new_write(table)
        _build_writer(
            conform_to_schema(rows, table), table, rebalance, main_months
        ).parquet((root / write_dir).path)
        if main_months:
            _repartition_outliers(root / write_dir, table)
        folders = _list_data_folders(root, write_dir, table)
        self.folders[table.name] = self.folders_of(table) + folders
        self.appended_to.add(table)
        return self.read_parts(table, folders)

    def leave_out(self, table: Table, paths: Collection[str]) -> None:
        """Remove the given folders or files from this release, keeping any sibling files."""
        root, paths = self.store.table_folder(table), set(paths)
        parent_dirs, candidates = {path.rpartition("/")[0] for path in paths}, []
        for entry in self.folders_of(table):
            candidates += (
                _list_parquet_files(root, entry) if entry in parent_dirs else [entry]
            )
        self.folders[table.name] = [path for path in candidates if path not in paths]

    def clear(self, table: Table, months: Container[int] | None = None) -> None:
        """Remove all of a table's rows, or only the given months, from this release."""
        self.folders[table.name] = [
            folder
            for folder in self.folders_of(table)
            if months is not None and parse_partition_month(folder) not in months
        ]

    def replace(
        self, table: Table, rows: DataFrame, months: Container[int] | None = None
    ) -> DataFrame:
        """Run `clear`, then `append`. The new rows may be derived from those they replace."""
        self.clear(table, months)
        return self.append(table, rows)

    def copy(self, table: Table, source_df: DataFrame) -> DataFrame:
        """Replace a table from a file scan, skipping the shuffle if files are clustered by month."""
        self.clear(table)
        main_months = _get_main_month_spans(source_df, table) if table.layout else ()
        return self.append(table, source_df, main_months=main_months)

    def publish(self, *, rebase: bool = False) -> Release:
        """Commit all changes atomically. Publishing an unchanged draft is a no-op.

        Raises `ConcurrentPublishError` if another job has published in the meantime. With `rebase`,
        raises only if that job changed a table this draft read or wrote, or a note it updated.
        """
        folders = {name: folders for name, folders in self.folders.items() if folders}
        if (folders, self.notes) == (self.base.folders, self.base.notes):
            return self.base
        release = Release(self.store, self.number, folders, dict(self.notes))
        while True:
            manifest = {"folders": release.folders, "notes": release.notes}
            try:
                manifest_file = self.store.release_file(release.number)
                manifest_file.create_text(
                    json.dumps(manifest, indent=1, sort_keys=True)
                )
                return release
            except FileExistsError as error:
                release = self._on_top_of(self.store.current()) if rebase else None
                if release is None:
                    raise ConcurrentPublishError(
                        f"release {self.number} exists already"
                    ) from error

    def _on_top_of(self, latest: Release) -> Release | None:
        base = self.base
        changed_notes = {
            name: note
            for name, note in self.notes.items()
            if note != base.notes.get(name)
        }
        if any(
            latest.folders.get(name) != base.folders.get(name) for name in self._used
        ):
            return None
        if any(
            latest.notes.get(name) != base.notes.get(name) for name in changed_notes
        ):
            return None
        merged = latest.folders | {name: self.folders.get(name) for name in self._used}
        folders = {name: paths for name, paths in merged.items() if paths}
        return Release(
            self.store, latest.number + 1, folders, latest.notes | changed_notes
        )


def month_partition_expr(table: Table) -> Column:
    """Return the expression for a row's partition value in a month-partitioned table."""
    source_column = table.layout.month_of
    to_month = to_month_key if table.types[source_column] == "bigint" else year_month
    return to_month(F.col(source_column))


def parse_partition_month(path: str) -> int | None:
    """Parse the month from a manifest path; return None if the table is unpartitioned."""
    month = path.partition(f"{MONTH_COLUMN}=")[2].partition("/")[0]
    return int(month) if month else None


def collect_months(rows: DataFrame, table: Table) -> set[int]:
    """Collect the distinct months in `rows` to the driver: at most one value per table partition."""
    return {
        month
        for (month,) in rows.select(month_partition_expr(table)).distinct().collect()
    }


def _get_main_month_spans(source_df: DataFrame, table: Table) -> list[MonthSpan]:
    """Return each task's first and last main month, or [] if a full rebalance is preferable."""
    num_tasks = source_df.rdd.getNumPartitions()
    if num_tasks < 2:
        return []
    main_months = F.filter(
        "months", lambda entry: entry["count"] >= F.col("size") * MAIN_MONTH_SHARE
    )
    task_stats = (
        source_df.select(
            F.spark_partition_id().alias("task"),
            month_partition_expr(table).alias("month"),
        )
        .groupBy("task", "month")
        .count()
        .groupBy("task")
        .agg(
            F.sum("count").alias("size"),
            F.bool_or(F.col("month") == _OUTLIER_PARTITION).alias("has_reserved_month"),
            F.collect_list(F.struct("month", "count")).alias("months"),
        )
        .withColumn(
            "months", F.filter(main_months, lambda entry: entry["month"].isNotNull())
        )
        .collect()
    )
    spans, outlier_count = [(0, 0)] * num_tasks, 0
    for task_id, row_count, has_reserved_month, months in task_stats:
        if has_reserved_month or row_count > MAX_COPY_TASK_ROWS:
            return []
        month_counts = dict(months)
        spans[task_id] = min(month_counts, default=0), max(month_counts, default=0)
        outlier_count += row_count - sum(month_counts.values())
    is_clustered = outlier_count <= MAX_OUTLIER_SHARE * sum(
        row["size"] for row in task_stats
    )
    return spans if is_clustered and len(task_stats) > 1 else []


def _build_writer(
    rows: DataFrame,
    table: Table,
    rebalance: bool = True,
    main_months: Sequence[MonthSpan] = (),
) -> DataFrameWriter:
    if not table.layout:
        return rows.write.options(compression=_CODEC)
    month = month_partition_expr(table)
    if main_months:
        span = (
            F.get(literal_numbers(bounds), F.spark_partition_id())
            for bounds in zip(*main_months)
        )
        month = F.when(month.between(*span), month).otherwise(_OUTLIER_PARTITION)
        rebalance = False
    with_month_df = rows.withColumn(MONTH_COLUMN, month)
    balanced_df = (
        with_month_df.hint("rebalance", MONTH_COLUMN) if rebalance else with_month_df
    )
    sorted_df = balanced_df.sortWithinPartitions(MONTH_COLUMN, *table.layout.sorted_by)
    bloom_flags = {
        f"parquet.bloom.filter.enabled#{name}": True
        for name in table.layout.bloom_filters
    }
    writer = sorted_df.write.partitionBy(MONTH_COLUMN)
    return writer.options(compression=_CODEC, **_BLOOM_OPTIONS, **bloom_flags)


def _repartition_outliers(write_dir: Location, table: Table) -> None:
    """Move the staged outlier rows of a new, unpublished write into their month partitions."""
    outlier_dir = write_dir / f"{MONTH_COLUMN}={_OUTLIER_PARTITION}"
    if outlier_dir.exists():
        outliers_df = write_dir.spark.read.schema(table.ddl).parquet(outlier_dir.path)
        _build_writer(outliers_df, table).mode("append").parquet(write_dir.path)
        fs, path = outlier_dir.handles()
        if not fs.delete(path, True):
            raise OSError(f"cannot remove {outlier_dir.path}")


def _list_data_folders(root: Location, write_dir: str, table: Table) -> list[str]:
    if not table.layout:
        return [write_dir]
    return [
        f"{write_dir}/{month}"
        for month in (root / write_dir).names(f"{MONTH_COLUMN}=*")
    ]


def _list_parquet_files(root: Location, folder: str) -> list[str]:
    return [f"{folder}/{name}" for name in (root / folder).names("*.parquet")]


def _find_unreferenced_paths(
    root: Location, write_dir: str, table: Table, manifest_paths: list[str]
) -> list[Location]:
    referenced = {path for path in manifest_paths if path.startswith(write_dir)}
    partly_referenced, candidates = {path.rpartition("/")[0] for path in referenced}, []
    for folder in _list_data_folders(root, write_dir, table):
        candidates += (
            _list_parquet_files(root, folder)
            if folder in partly_referenced
            else [folder]
        )
    return [root / path for path in candidates if path not in referenced]
