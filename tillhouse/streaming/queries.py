"""Replay the streaming jobs over the tables in a data folder.

Each query feeds its full source table through a job in several batches, restarting between them,
and returns the result from a new store at `output` (a temporary store by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.schema import FACTS, KEYED_DIMENSIONS
from tillhouse.sources.data_folder import INVOICE_FILES, DataFolder
from tillhouse.sources.store import Release, Store
from tillhouse.star.cleaning import RAW_LINES
from tillhouse.star.dimensions import get_max_key, flag_new_members
from tillhouse.star.facts import build_denormalized_ledger
from tillhouse.streaming import loading, repeats, returns, totals
from tillhouse.streaming.job import StreamJob, replay


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all deliveries, deduplicated by content, and return their valid lines."""
    files_df = DataFolder(spark, data_dir).read(INVOICE_FILES)
    return replay(loading.FILE_INGEST, files_df, Store.at(spark, output)).read(
        loading.LANDED_LINES
    )


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load deliveries into the warehouse and return the new fact rows, denormalised."""
    folder = DataFolder(spark, data_dir)
    files_df = folder.read(INVOICE_FILES)
    store = folder.restore(output)
    base = store.current()
    name_col = F.col("fact_table")
    max_key = F.coalesce(
        *(F.when(name_col == fact.name, get_max_key(base, fact)) for fact in FACTS)
    )
    ledger_df = build_denormalized_ledger(
        replay(loading.WAREHOUSE_LOAD, files_df, store)
    )
    return ledger_df.where(F.col("fact_key") > max_key).drop("description")


def stream_fact_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route lines to the sales, fee and adjustment tables and return the routed rows."""
    release = _replay_lines(loading.FACT_ROUTING, spark, data_dir, output)
    return loading.read_routed_lines(release).select(
        "fact_table",
        "src_row",
        "invoice_no",
        "stock_code",
        "invoice_ts",
        "quantity",
        "unit_price",
        "total_amount",
        "kind",
    )


def stream_dimension_upkeep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new countries, customers and products, and return all members with `is_new` flags."""
    folder = DataFolder(spark, data_dir)
    lines_df = folder.read(RAW_LINES)
    store = folder.restore(output, KEYED_DIMENSIONS)
    base = store.current()
    updated = replay(loading.DIMENSION_MAINTENANCE, lines_df, store)
    return union_all(
        flag_new_members(base.read(table), updated.read(table), table).select(
            F.lit(table.name).alias("dimension"),
            F.col(table.natural_key).alias("natural_key"),
            F.col(table.key).alias("member_key"),
            "is_new",
        )
        for table in KEYED_DIMENSIONS
    )


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate sales and returns by event-time hour and country, including late-arriving lines."""
    return totals.HOURLY_SALES_TABLE.read(
        _replay_lines(totals.HOURLY_SALES, spark, data_dir, output)
    )


def stream_invoice_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest totals for each invoice."""
    return totals.INVOICE_TOTALS_TABLE.read(
        _replay_lines(totals.INVOICE_TOTALS, spark, data_dir, output)
    )


def stream_unbacked_returns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each return against the customer's purchases of the product in the prior 30 days."""
    release = _replay_lines(returns.UNBACKED_RETURNS, spark, data_dir, output)
    return returns.RETURN_VALIDATIONS.read(release).drop("invoice_ts")


def stream_repeated_line_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one alert per duplicate line, excluding the first occurrence."""
    return _replay_lines(repeats.REPEATED_LINE_ALERTS, spark, data_dir, output).read(
        repeats.ALERTS
    )


def _replay_lines(
    job: StreamJob, spark: SparkSession, data_dir: str, output: str | None
) -> Release:
    return replay(
        job, DataFolder(spark, data_dir).read(RAW_LINES), Store.at(spark, output)
    )
