"""Streaming jobs for file ingestion, star schema loads, fact routing and dimension maintenance."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup, split_by_bloom_filter
from tillhouse.plans.load import append_lines
from tillhouse.schema import AMOUNT, FACTS, KEYED_DIMENSIONS, PRICE, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.data_folder import INVOICE_FILES
from tillhouse.sources.deliveries import content_digest, read_deliveries
from tillhouse.sources.scratch import cached, materialized
from tillhouse.sources.store import Draft, Release
from tillhouse.star import cleaning, facts
from tillhouse.star.cleaning import CLEAN_TYPES, QUARANTINE, RAW_LINES
from tillhouse.star.dimensions import extend_dimensions
from tillhouse.streaming.job import StreamJob

SEEN_DELIVERIES = Table.of(
    "seen_deliveries", {"content_sha256": "string", "file_id": "bigint"}
)
LANDED_LINES = Table.of(
    "landed_lines", {"content_sha256": "string", "record_no": "bigint"} | CLEAN_TYPES
)
# Routed lines keep their natural keys so that a downstream step can look up the surrogate keys.
ROUTED_FACTS = {
    fact: Table.of(
        f"routed_{fact.name}",
        {"src_row": "bigint"}
        | CLEAN_TYPES
        | {"unit_price": PRICE, "total_amount": AMOUNT, "kind": "string"},
    )
    for fact in FACTS
}


def _register_new_deliveries(draft: Draft, files: DataFrame) -> DataFrame:
    """Deduplicate files by content digest, then record and return those not seen before.

    Only digests are shuffled, and those from earlier batches are pre-filtered to possible matches.
    """
    deduped_df = files.groupBy("content_sha256").agg(F.min("file_id").alias("file_id"))
    seen_df, _ = split_by_bloom_filter(
        draft.read(SEEN_DELIVERIES), files, ["content_sha256"]
    )
    new_df = deduped_df.join(seen_df, "content_sha256", "left_anti")
    return lookup(
        files, draft.append(SEEN_DELIVERIES, new_df), new_df.columns, "left_semi"
    )


def _load_deliveries(draft: Draft, files: DataFrame) -> None:
    """Append new deliveries to the star schema. Invoices can span files, so none are replaced."""
    row_id = F.shiftleft("file_id", 32).bitwiseOR(F.col("record_no"))
    raw = read_deliveries(_register_new_deliveries(draft, files)).withColumn(
        "src_row", row_id
    )
    with materialized(
        cleaning.parse_lines(raw.withColumnRenamed("file_id", "source"))
    ) as parsed_df:
        append_lines(draft, parsed_df)


def _ingest_deliveries(draft: Draft, files: DataFrame) -> None:
    new_files_df = _register_new_deliveries(draft, files)
    with cached(
        cleaning.parse_lines(read_deliveries(new_files_df, "content_sha256"))
    ) as parsed_df:
        invalid_df = cleaning.rejected(parsed_df).withColumnRenamed(
            "content_sha256", "source"
        )
        _append_all(
            draft,
            {LANDED_LINES: cleaning.filter_accepted(parsed_df), QUARANTINE: invalid_df},
        )


def _route_lines(draft: Draft, batch: DataFrame) -> None:
    with cached(batch) as parsed_df:
        lines_df = cleaning.filter_accepted(parsed_df)
        routed_dfs = {
            table: facts.route(lines_df, fact).withColumn(
                "kind", facts.transaction_type(fact)
            )
            for fact, table in ROUTED_FACTS.items()
        }
        _append_all(draft, routed_dfs | {QUARANTINE: cleaning.rejected(parsed_df)})


def _insert_dimension_members(draft: Draft, batch: DataFrame) -> None:
    with cached(batch) as lines_df:
        extend_dimensions(draft, KEYED_DIMENSIONS, lines_df)


def _select_dimension_fields(raw: DataFrame) -> DataFrame:
    columns = ("src_row", "stock_code", "description", "customer_id", "country_name")
    return cleaning.clean_lines(raw).select(*columns)


def _with_digest(files: DataFrame) -> DataFrame:
    return files.select("file_id", "content", content_digest().alias("content_sha256"))


def _append_all(draft: Draft, dfs_by_table: dict[Table, DataFrame]) -> None:
    writes = {
        table: partial(draft.append, table, df) for table, df in dfs_by_table.items()
    }
    run_concurrently(draft.spark, writes)


def read_routed_lines(release: Release) -> DataFrame:
    """Return the rows published by `FACT_ROUTING`, each labelled with its `fact_table`."""
    return union_all(
        release.read(table).select(F.lit(fact.name).alias("fact_table"), "*")
        for fact, table in ROUTED_FACTS.items()
    )


FILE_INGEST = StreamJob("file_ingest", INVOICE_FILES, _with_digest, _ingest_deliveries)
WAREHOUSE_LOAD = StreamJob(
    "warehouse_load", INVOICE_FILES, _with_digest, _load_deliveries
)
FACT_ROUTING = StreamJob("fact_routing", RAW_LINES, cleaning.parse_lines, _route_lines)
DIMENSION_MAINTENANCE = StreamJob(
    "dimension_upkeep", RAW_LINES, _select_dimension_fields, _insert_dimension_members
)
