"""Tests for date formats, rule changes, compaction, rollback and conflicts, on synthetic data."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tests.support import create_raw_lines, collect_sorted
from tillhouse.errors import ConcurrentPublishError
from tillhouse.functions.rules import DEFAULT_RULES, BusinessRules
from tillhouse.plans import queries
from tillhouse.plans.replay import replay_quarantine
from tillhouse.plans.retention import anonymise_lapsed
from tillhouse.quality.rule_changes import find_reclassified_lines
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_FEES,
    FACT_SALES,
    Layout,
    Table,
)
from tillhouse.sources.compaction import compact_months, month_sizes
from tillhouse.sources.store import Store
from tillhouse.star.cleaning import QUARANTINE, explain_formats

PARTITIONED_TABLE = Table.of(
    "rows", {"id": "bigint", "date_key": "bigint"}, Layout("date_key")
)
UNPARTITIONED_TABLE = Table.of("other", {"id": "bigint"})


def create_month_df(spark, month: int, row_count: int):
    return (
        spark.range(row_count)
        .select(F.xxhash64("id"), F.lit(month * 100 + 1))
        .toDF(*PARTITIONED_TABLE.columns)
    )


def test_parses_custom_date_formats(spark):
    rules = BusinessRules(
        date_formats=["M/d/yy H:mm", "d/M/yy H:mm", "d-MMM-yyyy h:mm a"]
    )
    cases = {
        "2/3/2023": (0, datetime(2023, 2, 3)),
        " 2/3/76 8:26": (1, datetime(2076, 2, 3, 8, 26)),
        "26/3/23 1:30": (2, datetime(2023, 3, 26, 1, 30)),
        "13/3/77 0:00": (2, datetime(1977, 3, 13)),
        "1-Dec-2010 12:05 AM": (3, datetime(2010, 12, 1, 0, 5)),
        "1-Dec-2010 12:05 PM": (3, datetime(2010, 12, 1, 12, 5)),
        **dict.fromkeys(
            ["30/2/23 1:00", "1-Dec-1677 1:00 AM", "1-May-2010 0:00 PM"], (None, None)
        ),
    }
    parsed_rows = collect_sorted(
        explain_formats(
            create_raw_lines(spark, *({"invoice_date": text} for text in cases)), rules
        )
    )
    assert [row[1:] for row in parsed_rows] == [
        (text, *expected, bool(expected[1])) for text, expected in cases.items()
    ]
    with pytest.raises(ValueError):
        explain_formats(
            create_raw_lines(spark), BusinessRules(date_formats=["M/d H:mm"])
        )


def test_finds_lines_reclassified_by_revised_rules(spark):
    raw_df = create_raw_lines(
        spark,
        {},
        {"stock_code": "d"},
        {"stock_code": "S"},
        {"stock_code": "post", "unit_price": None},
        {"description": "school foundation", "unit_price": "0"},
    )
    assert collect_sorted(
        find_reclassified_lines(raw_df, DEFAULT_RULES, queries.REVISED_RULES)
    ) == [
        (2, "d", True, False, None, "Discount", None, None, 5, -5),
        (3, "S", False, True, "Sample", None, None, None, 5, 5),
        (5, "A1", False, False, None, None, "Found", "Donation", 0, 0),
    ]


def test_compaction_approaches_target_file_size_and_is_idempotent(spark, store):
    draft, target_bytes = store.draft(), 20_000
    for month, row_count in [(202301, 5)] * 3 + [(202302, 5), (202303, 20_000)]:
        draft.append(PARTITIONED_TABLE, create_month_df(spark, month, row_count))
    original_rows = collect_sorted(draft.read(PARTITIONED_TABLE))
    february_files = draft.read(PARTITIONED_TABLE, {202302}).inputFiles()
    compact_months(draft, PARTITIONED_TABLE, target_bytes)
    for file_count, size_bytes in month_sizes(draft, PARTITIONED_TABLE).values():
        assert (
            size_bytes / (2 * target_bytes)
            <= file_count
            <= 1 + 2 * size_bytes / target_bytes
        )
    assert (
        collect_sorted(draft.read(PARTITIONED_TABLE)) == original_rows
        and draft.read(PARTITIONED_TABLE, {202302}).inputFiles() == february_files
    )
    compacted_version = draft.version_of(PARTITIONED_TABLE)
    compact_months(draft, PARTITIONED_TABLE, target_bytes)
    assert draft.version_of(PARTITIONED_TABLE) == compacted_version


def test_cleanup_after_rollback_deletes_only_current_run_files(spark, store):
    for month in (202301, 202302):
        store.publish({PARTITIONED_TABLE: create_month_df(spark, month, 1)})
    second_run_store = Store(spark, store.root.path)
    second_run_store.publish({PARTITIONED_TABLE: create_month_df(spark, 202303, 1)})
    second_run_store.roll_back(2)
    second_run_store.delete_own_unlisted()
    assert collect_sorted(store.current().read(PARTITIONED_TABLE), "date_key") == [
        (20230201,)
    ]
    assert [path[-6:] for path in store.unlisted_folders(PARTITIONED_TABLE)] == [
        "202301"
    ]


def test_rebase_raises_on_read_write_conflict(spark, store):
    draft = store.draft()
    draft.append(UNPARTITIONED_TABLE, draft.read(PARTITIONED_TABLE))
    store.publish({PARTITIONED_TABLE: create_month_df(spark, 202301, 1)})
    with pytest.raises(ConcurrentPublishError):
        draft.publish(rebase=True)
