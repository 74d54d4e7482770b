"""Cluster fact tables for point lookups, and query the clustered tables.

Date ranges prune month partitions, and invoice lists prune files through the invoice index.
Filters on invoice, product and customer are pushed down to the Parquet scan, where page statistics,
dictionaries and Bloom filters skip unrelated data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import IncompleteWriteError
from tillhouse.operators.joins import lookup
from tillhouse.plans.invoice_index import files_with, update_index
from tillhouse.schema import FACTS, Table, TableSource
from tillhouse.session import run_concurrently
from tillhouse.sources.compaction import TARGET_FILE_BYTES, compact_months
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Release, Store
from tillhouse.star.facts import build_ledger


def cluster_facts(store: Store, source: TableSource) -> Release:
    """Rewrite the three fact tables in their clustered layout, and publish if row counts match."""
    draft = store.draft()

    def rewrite_fact(fact: Table) -> None:
        df = source.read(fact)
        written = draft.replace(fact, df).count()
        expected = df.count()
        if written != expected:
            raise IncompleteWriteError(
                f"{fact.name}: wrote {written} of {expected} rows"
            )

    run_concurrently(store.spark, {fact: partial(rewrite_fact, fact) for fact in FACTS})
    update_index(draft)
    return draft.publish()


def compact_facts(store: Store, target_bytes: int = TARGET_FILE_BYTES) -> Release:
    """Compact the small files from incremental loads, skipping months that are already compact."""
    draft = store.draft()
    jobs = {fact: partial(compact_months, draft, fact, target_bytes) for fact in FACTS}
    run_concurrently(store.spark, jobs)
    update_index(draft)
    return draft.publish()


def find_rows(
    release: Release,
    fact: Table,
    date_keys: tuple[int, int] | None = None,
    **filters: object,
) -> DataFrame:
    """Filter a fact table by an optional inclusive date key range and by exact column values."""
    if date_keys:
        start_key, end_key = date_keys
        df = release.read(fact, months=range(start_key // 100, end_key // 100 + 1))
        df = df.where(F.col("date_key").between(start_key, end_key))
    else:
        df = release.read(fact)
    for column, value in filters.items():
        df = df.where(F.col(column) == value)
    return df


def fetch_invoices(release: Release, invoices: DataFrame) -> DataFrame:
    """Return each row of the three fact tables whose `invoice_no` is in `invoices`, exactly once."""
    invoice_numbers = materialize(
        invoices.select(F.col("invoice_no").cast("string")).distinct()
    )
    files = files_with(release, invoice_numbers)
    ledger = build_ledger(
        {fact: release.read_parts(fact, files[fact]) for fact in FACTS}
    )
    return lookup(ledger, invoice_numbers, "invoice_no", "left_semi").select(
        *ledger.columns
    )
