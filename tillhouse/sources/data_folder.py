"""Read a folder of Parquet inputs, one `<name>.parquet` per table, with explicit schemas.

The folder holds a raw export (`invoice_lines`), CSV deliveries (`invoice_files`), a warehouse
snapshot (`stored_*`) and unvalidated staging rows (`staged_*`). Only the tables that a job reads
need to exist.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schema
from tillhouse.errors import MissingSourceError, require_settings
from tillhouse.operators.frames import repartition_small_scan
from tillhouse.schema import Table
from tillhouse.session import SMALL_SPLITS, default_settings, run_concurrently
from tillhouse.sources.filesystem import Location
from tillhouse.sources.store import Store
from tillhouse.star.cleaning import RAW_LINES
from tillhouse.star.members import hours

INVOICE_FILES = Table.of(
    "invoice_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp",
        "content": "binary",
    },
)
STAGED_SALES = Table.of(
    "staged_sales",
    schema.FACT_SALES.types
    | {
        "quantity": "bigint",
        "unit_price": "decimal(18,4)",
        "total_amount": "decimal(18,4)",
    },
)
STAGED_PRODUCTS = Table.of("staged_products", schema.DIM_PRODUCT.types)

SNAPSHOT_FILES = {
    schema.DIM_DATE: "stored_dates",
    schema.DIM_COUNTRY: "stored_countries",
    schema.DIM_CUSTOMER: "stored_customers",
    schema.DIM_PRODUCT: "stored_products",
    schema.FACT_SALES: "stored_sales",
    schema.FACT_FEES: "stored_fees",
    schema.FACT_ADJUSTMENTS: "stored_adjustments",
}
SNAPSHOT_TABLES = tuple(SNAPSHOT_FILES)


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet path with the table's schema; raise `MissingSourceError` if it is missing."""
    if not Location(spark, path).exists():
        raise MissingSourceError(f"no {table.name} at {path}")
    return spark.read.schema(table.ddl).parquet(path)


def read_export(
    spark: SparkSession, path: str, task_rows: int | None = None
) -> DataFrame:
    """Read raw invoice lines from Parquet for parallel parsing; see `repartition_small_scan`."""
    return repartition_small_scan(
        read_parquet(spark, path, RAW_LINES), "src_row", task_rows=task_rows
    )


class DataFolder:
    """Reader for the input tables in a single folder."""

    def __init__(self, spark: SparkSession, location: str):
        require_settings(source=location)
        self.spark = spark
        self.root = Location(spark, location)

    def invoice_lines(self, task_rows: int | None = None) -> DataFrame:
        return read_export(self.spark, self._path(RAW_LINES.name), task_rows)

    def invoice_files(self) -> DataFrame:
        return repartition_small_scan(self.read(INVOICE_FILES), "file_id", run_length=1)

    def read(self, table: Table) -> DataFrame:
        """Read an input or snapshot table. The time dimension is generated rather than stored."""
        if table == schema.DIM_TIME:
            return hours(self.spark)
        return read_parquet(
            self.spark, self._path(SNAPSHOT_FILES.get(table, table.name)), table
        )

    def restore(
        self, location: str | None, tables: Iterable[Table] = SNAPSHOT_TABLES
    ) -> Store:
        """Publish snapshot tables unchanged to the store at `location` (see `Store.at`)."""
        store = Store.at(self.spark, location)
        draft = store.draft()
        copy_tasks = {
            table: partial(draft.copy, table, self.read(table)) for table in tables
        }
        with default_settings(self.spark, SMALL_SPLITS):
            run_concurrently(self.spark, copy_tasks)
        draft.publish()
        return store

    def _path(self, name: str) -> str:
        return (self.root / f"{name}.parquet").path
