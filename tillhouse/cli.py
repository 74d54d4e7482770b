"""Command-line interface for the warehouse jobs: `python -m tillhouse --help`.

An expected error, such as a rejected load, prints its cause and exits with status 1, leaving
the published warehouse unchanged. Every command is safe for a scheduler to retry.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import MissingSourceError, TillhouseError
from tillhouse.functions.rules import DEFAULT_RULES, BusinessRules
from tillhouse.plans import (
    database_load,
    load,
    lookups,
    purge,
    replay,
    retention,
    summary,
)
from tillhouse.schema import STAR_TABLES
from tillhouse.session import build_session
from tillhouse.sources.csv_files import read_csv_files
from tillhouse.sources.data_folder import read_export
from tillhouse.sources.database import Database
from tillhouse.sources.store import Release, Store
from tillhouse.star.cleaning import QUARANTINE
from tillhouse.streaming import loading, repeats, returns, totals
from tillhouse.streaming.job import read_parquet_stream

STREAM_JOBS = {
    job.name: job
    for job in (
        loading.FILE_INGEST,
        loading.WAREHOUSE_LOAD,
        loading.FACT_ROUTING,
        loading.DIMENSION_MAINTENANCE,
        totals.HOURLY_SALES,
        totals.INVOICE_TOTALS,
        returns.UNBACKED_RETURNS,
        repeats.REPEATED_LINE_ALERTS,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        options.run(Store(spark, options.warehouse), options)
    except TillhouseError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Retail warehouse jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("warehouse", help="root folder of the published tables")
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command(
        "refresh", _refresh, "replace the warehouse by an export"
    )
    refresh_parser.add_argument(
        "--keep-dimensions", action="store_true", help="replace only the facts"
    )
    refresh_parser.add_argument(
        "--allow-unusable",
        action="store_true",
        help="even if files lack columns or no line fits",
    )
    upsert_parser = add_command(
        "upsert", _upsert, "add an export; invoices sent again replace their rows"
    )
    for load_parser in (refresh_parser, upsert_parser):
        load_parser.add_argument("source", help="a file, or a folder of files")
        load_parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
        load_parser.add_argument(
            "--strict", action="store_true", help="refuse if any line is rejected"
        )
    replay_parser = add_command(
        "replay", _replay, "mend the quarantined lines and load those that then fit"
    )
    for load_parser in (refresh_parser, upsert_parser, replay_parser):
        load_parser.add_argument(
            "--rules",
            type=lambda path: BusinessRules(**json.loads(Path(path).read_bytes())),
            default=DEFAULT_RULES,
            help="a JSON file with any of fee_codes, note_keywords and date_formats",
        )

    sql_parser = add_command("sql", _sql, "query the current release with Spark SQL")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )

    export_parser = add_command(
        "to-database", _to_database, "copy the current release into a JDBC database"
    )
    export_parser.add_argument("--url", help="instead of spark.tillhouse.database.url")
    export_parser.add_argument(
        "--keep-tables", action="store_true", help="only if no key has changed"
    )
    export_parser.add_argument(
        "--constraints",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="declare natural keys, foreign keys and indexes",
    )

    stream_parser = add_command(
        "stream", _stream, "run a streaming job on Parquet files arriving in a folder"
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    add_command("purge", _purge, "delete the dimension members that no fact uses")
    add_command("compact", _compact, "merge the fact files of many small loads")
    add_command(
        "summarise",
        _summarise,
        "start a product-by-month summary that loads keep current",
    )
    rollback_parser = add_command(
        "rollback", _rollback, "publish an earlier release again"
    )
    rollback_parser.add_argument("release", type=int)
    anonymise_parser = add_command(
        "anonymise", _anonymise, "erase customers without recent business"
    )
    anonymise_parser.add_argument("--days", type=int, default=retention.RETENTION_DAYS)
    return parser


def _refresh(store: Store, options: argparse.Namespace) -> None:
    report = load.refresh(
        store,
        _read_source(store.spark, options),
        keep_dimensions=options.keep_dimensions,
        strict=options.strict,
        allow_unusable=options.allow_unusable,
        book=options.rules,
    )
    _print_report(report)


def _upsert(store: Store, options: argparse.Namespace) -> None:
    raw_df = _read_source(store.spark, options)
    _print_report(
        load.upsert_invoices(store, raw_df, strict=options.strict, book=options.rules)
    )


def _replay(store: Store, options: argparse.Namespace) -> None:
    _require_published_release(store)
    reason_counts_df = (
        replay.replay_quarantine(store, book=options.rules).groupBy("reason").count()
    )
    print(
        json.dumps(
            {reason or "loaded": count for reason, count in reason_counts_df.collect()}
        )
    )


def _summarise(store: Store, _options: argparse.Namespace) -> None:
    _require_published_release(store)
    summary.start_summary(store)


def _rollback(store: Store, options: argparse.Namespace) -> None:
    if not 0 < options.release <= _require_published_release(store).number:
        raise MissingSourceError(f"no release {options.release} at {store.root.path}")
    print(json.dumps({"release": store.roll_back(options.release).number}))


def _anonymise(store: Store, options: argparse.Namespace) -> None:
    _require_published_release(store)
    anonymised_count = (
        retention.anonymise_lapsed(store, options.days).where("is_anonymised").count()
    )
    superseded_paths = [
        path for table in STAR_TABLES for path in store.unlisted_folders(table)
    ]
    print(json.dumps({"rows_moved": anonymised_count, "superseded": superseded_paths}))


def _sql(store: Store, options: argparse.Namespace) -> None:
    _require_published_release(store).create_views(
        (*STAR_TABLES, QUARANTINE, load.LOAD_AUDIT, summary.PRODUCT_MONTHS)
    )
    store.spark.sql(options.statement).show(options.rows, truncate=False)


def _to_database(store: Store, options: argparse.Namespace) -> None:
    database = Database.from_session(store.spark, options.url)
    release = _require_published_release(store)
    tables = {table: release.read(table) for table in STAR_TABLES}
    if not options.keep_tables:
        database_load.reset_tables(database, constraints=options.constraints)
    inserted_counts = database_load.load_database(database, tables)
    print(
        json.dumps(
            {table.name: row_count for table, row_count in inserted_counts.items()}
        )
    )


def _stream(store: Store, options: argparse.Namespace) -> None:
    job = STREAM_JOBS[options.job]
    trigger = {"processingTime": options.every} if options.every else {}
    stream_df = read_parquet_stream(store.spark, options.inbox, job.source)
    job.run(stream_df, store, **trigger)


def _purge(store: Store, _options: argparse.Namespace) -> None:
    draft = store.draft()
    purge.purge_members(draft, _require_published_release(store))
    draft.publish()


def _compact(store: Store, _options: argparse.Namespace) -> None:
    _require_published_release(store)
    lookups.compact_facts(store)


def _read_source(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (read_csv_files if options.format == "csv" else read_export)(
        spark, options.source
    )


def _require_published_release(store: Store) -> Release:
    release = store.current()
    if not release.number:
        raise MissingSourceError(f"nothing is published at {store.root.path}")
    return release


def _print_report(report: load.LoadReport) -> None:
    metrics = {
        "release": report.release.number,
        "lines_read": report.lines.read,
        "lines_rejected": report.lines.rejected,
        "rows_inserted": {
            table.name: row_count for table, row_count in report.rows_inserted.items()
        },
    }
    print(json.dumps(metrics))
