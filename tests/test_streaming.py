"""Streaming tests: results are independent of batching and restarts, and retries are idempotent."""

import hashlib
import shutil
from contextlib import ExitStack
from dataclasses import replace
from operator import methodcaller

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tests.odd_data import write_table
from tests.support import create_raw_lines, collect_sorted, override_spark_conf
from tillhouse import cli
from tillhouse.errors import TillhouseError
from tillhouse.schema import DIM_CUSTOMER, Table
from tillhouse.session import small_splits
from tillhouse.sources import compaction
from tillhouse.sources.store import Draft
from tillhouse.star.cleaning import QUARANTINE, RAW_LINES
from tillhouse.streaming import job as jobs
from tillhouse.streaming import loading, repeats, returns, totals, upserts
from tillhouse.streaming.job import StreamJob, replay, read_parquet_stream
from tillhouse.streaming.upserts import UpsertTable


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a helper that writes any given lines to the inbox and runs a job on pending input."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_and_run(job, *lines):
        if lines:
            batch_index = len(list(inbox.iterdir()))
            create_raw_lines(spark, *lines, first_row=100 * batch_index).write.parquet(
                str(inbox / str(batch_index))
            )
        job.start(
            read_parquet_stream(spark, str(inbox), RAW_LINES), store
        ).awaitTermination()
        return store.current()

    return write_and_run


def test_surrogate_keys_are_stable_across_batches(feed):
    feed(loading.DIMENSION_MAINTENANCE, {"customer_id": "9"})
    relocated_customer = {"customer_id": "9", "country": "Elsewhere"}
    release = feed(
        loading.DIMENSION_MAINTENANCE, {"customer_id": "1"}, relocated_customer
    )
    assert collect_sorted(release.read(DIM_CUSTOMER)) == [
        (1, "9", "Tessmark"),
        (2, "1", "Tessmark"),
    ]


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publish", "after_publish"]
)
@pytest.mark.parametrize(
    "job, read, column, expected",
    [
        (loading.FACT_ROUTING, loading.read_routed_lines, "src_row", [0, 100, 200]),
        (
            loading.DIMENSION_MAINTENANCE,
            methodcaller("read", DIM_CUSTOMER),
            "customer_key",
            [1, 2],
        ),
        (totals.HOURLY_SALES, totals.HOURLY_SALES_TABLE.read, "line_count", [3]),
        (
            repeats.REPEATED_LINE_ALERTS,
            methodcaller("read", repeats.ALERTS),
            "copy_no",
            [2, 3],
        ),
    ],
    ids=["routing", "dimensions", "hours", "alerts"],
)
def test_failed_batch_is_applied_exactly_once_after_restart(
    feed, job, read, column, expected, published
):
    def apply_then_fail(draft, batch_df):
        job.apply(draft, batch_df)
        if published:
            draft.notes[f"last_batch_of_{job.name}"] = 1
            draft.publish()
        raise RuntimeError("stopped for the test")

    feed(job, {})
    with pytest.raises(StreamingQueryException):
        feed(
            replace(job, apply=apply_then_fail),
            {},
            {"customer_id": "7", "unit_price": "-1"},
        )
    assert [
        value for (value,) in collect_sorted(read(feed(job, {})), column)
    ] == expected


def test_fact_routing_continues_after_rejected_lines(feed):
    zero_price_discount = {"stock_code": "D", "unit_price": "0"}
    release = feed(loading.FACT_ROUTING, {"quantity": "two"}, zero_price_discount)
    assert collect_sorted(release.read(QUARANTINE), "src_row", "reason") == [
        (0, "quantity")
    ]
    assert collect_sorted(loading.read_routed_lines(release), "kind", "quantity") == [
        ("Discount", -2),
        ("Warehouse Adjustment", 2),
    ]


def test_alerts_are_emitted_in_same_batch_as_duplicate(feed, monkeypatch):
    monkeypatch.setattr(repeats, "ALERTS_PER_ROW", 2)
    unpriced_line = {"unit_price": None}
    other_line = {"stock_code": "A2"}
    alert_snapshots = []
    for batch in (
        [unpriced_line, other_line, other_line],
        [unpriced_line] * 5,
        [other_line],
    ):
        alerts_df = feed(repeats.REPEATED_LINE_ALERTS, *batch).read(repeats.ALERTS)
        alert_snapshots.append(
            [
                f"{code}:{copy_no}"
                for code, copy_no in collect_sorted(alerts_df, "stock_code", "copy_no")
            ]
        )
    unpriced_alerts = [f"A1:{copy_no}" for copy_no in range(2, 7)]
    assert alert_snapshots == [
        ["A2:2"],
        [*unpriced_alerts, "A2:2"],
        [*unpriced_alerts, "A2:2", "A2:3"],
    ]


def test_late_purchases_update_return_validation_across_months(feed):
    def run_validation(*lines):
        release = feed(returns.UNBACKED_RETURNS, *lines)
        return collect_sorted(
            returns.RETURN_VALIDATIONS.read(release),
            "src_row",
            "bought_units",
            "is_backed",
        )

    def make_purchase(invoice_date: str, quantity: int) -> dict:
        return {"invoice_date": invoice_date, "quantity": str(quantity)}

    return_line = {
        "invoice_no": "C1",
        "quantity": "-5",
        "invoice_date": "3/1/2023 9:00",
    }
    assert run_validation(return_line) == [(0, 0, False)]
    assert run_validation(
        make_purchase("1/30/2023 9:00", 4), make_purchase("1/30/2023 8:59", 50)
    ) == [(0, 4, False)]
    assert run_validation(
        make_purchase("3/1/2023 9:00", 1),
        make_purchase("3/1/2023 9:01", 50),
        return_line,
    ) == [
        (0, 5, True),
        (202, 5, True),
    ]


def test_compaction_keeps_latest_rows(feed, monkeypatch):
    monkeypatch.setattr(compaction, "TIER_PARTS", 2)
    feed(totals.INVOICE_TOTALS, {}, {"invoice_no": "2"})
    assert (
        feed(totals.INVOICE_TOTALS, {}).read(totals.INVOICE_TOTALS_TABLE.table).count()
        == 2
    )
    invoices_df = totals.INVOICE_TOTALS_TABLE.read(feed(totals.INVOICE_TOTALS, {}))
    assert collect_sorted(invoices_df, "invoice_no", "sales_lines") == [
        ("1001", 3),
        ("2", 1),
    ]


def test_missing_checkpoint_raises_instead_of_skipping_new_data(feed, store):
    draft = Draft(store.current())
    draft.notes["last_batch_of_fact_routing"] = 4
    draft.publish()
    with pytest.raises(TillhouseError, match="is gone"):
        feed(loading.FACT_ROUTING, {})


def test_cli_runs_streaming_job(spark, store, tmp_path):
    create_raw_lines(spark, {}, {}).write.parquet(str(tmp_path / "inbox"))
    assert (
        cli.main(["stream", store.root.path, "hourly_sales", str(tmp_path / "inbox")])
        == 0
    )
    assert collect_sorted(
        totals.HOURLY_SALES_TABLE.read(store.current()), "line_count", "gross_amount"
    ) == [(2, 10)]


def test_concurrent_jobs_share_store_with_bounded_folder_count(
    spark, store, monkeypatch
):
    monkeypatch.setattr(compaction, "TIER_PARTS", 3)
    log_table = Table.of("log", {"batch": "bigint"})
    logging_job = StreamJob(
        "logging", log_table, None, lambda draft, df: draft.append(log_table, df)
    )
    upsert_table = UpsertTable.of("latest", {"key": "bigint"}, {"batch": "bigint"})

    def upsert_with_concurrent_commit(draft, df):
        upsert_table.upsert(draft, df)
        logging_job.commit(store, df, df.first().batch)

    for batch_id in range(8):
        batch_df = spark.range(batch_id, batch_id + 1).selectExpr(
            "id % 2 AS key", "id AS batch"
        )
        StreamJob("latest", log_table, None, upsert_with_concurrent_commit).commit(
            store, batch_df, batch_id
        )
        assert all(len(folders) < 3 for folders in store.current().folders.values())
    assert collect_sorted(upsert_table.read(store.current())) == [(0, 6), (1, 7)]
    assert collect_sorted(store.current().read(log_table)) == [
        (batch_id,) for batch_id in range(8)
    ]


@pytest.mark.parametrize(
    "count, expected",
    [(0, []), (1, [[1]]), (2, [[1], [2]]), (6, [[1, 2], [3, 4], [5, 6]])],
)
def test_replay_splits_batches_without_partitioned_write(
    spark, store, monkeypatch, count, expected
):
    received_batches = []

    def record_batch(draft, batch_df):
        received_batches.append(
            [src_row for (src_row,) in collect_sorted(batch_df, "src_row")]
        )

    monkeypatch.setattr(
        DataFrameWriter, "partitionBy", lambda *_: pytest.fail("sorts each task")
    )
    job = StreamJob("arrivals", RAW_LINES, lambda df: df, record_batch)
    replay(job, create_raw_lines(spark, *[{}] * count), store)
    assert received_batches == expected


def test_large_replay_routes_facts_with_bounded_file_and_split_sizes(
    spark, store, monkeypatch
):
    monkeypatch.setattr(jobs, "MAX_FILE_ROWS", 5, raising=False)
    row_count = 20 * spark.sparkContext.defaultParallelism
    batch_stats = []

    def plan_with_file_path(raw_df):
        return loading.FACT_ROUTING.plan(
            raw_df.withColumn("file", F.col("_metadata.file_path"))
        )

    def record_and_route(draft, batch_df):
        max_file_rows = batch_df.groupBy("file").count().agg(F.max("count")).first()[0]
        batch_stats.append(
            (
                max_file_rows,
                batch_df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes"),
            )
        )
        loading.FACT_ROUTING.apply(draft, batch_df)

    job = replace(
        loading.FACT_ROUTING, plan=plan_with_file_path, apply=record_and_route
    )
    release = replay(job, create_raw_lines(spark, *[{}] * row_count), store, batches=1)
    assert batch_stats == [(5, "16m")]
    assert collect_sorted(loading.read_routed_lines(release), "src_row") == [
        (n + 1,) for n in range(row_count)
    ]


def test_invoice_split_across_files_preserves_first_line_and_totals(
    spark, store, monkeypatch
):
    monkeypatch.setattr(jobs, "MAX_FILE_ROWS", 2, raising=False)
    monkeypatch.setattr(
        jobs.scratch, "shared_folder", lambda spark: store.root / "shared"
    )
    row_count = 8 * spark.sparkContext.defaultParallelism
    lines_df = create_raw_lines(
        spark, *({"customer_id": str(9000 - n)} for n in range(row_count))
    )
    invoices_df = totals.INVOICE_TOTALS_TABLE.read(
        replay(totals.INVOICE_TOTALS, lines_df, store, batches=2)
    )
    assert collect_sorted(
        invoices_df, "customer_id", "sales_lines", "goods_amount"
    ) == [("9000", row_count, 5 * row_count)]
    assert (
        len(spark.read.parquet(f"{store.root.path}/shared/*/inbox/*").inputFiles())
        >= row_count / 2
    )


def test_state_partition_count_scales_with_batch_size(spark, store, monkeypatch):
    monkeypatch.setattr(jobs, "MAX_STATE_TASK_ROWS", 2, raising=False)
    lines_df = create_raw_lines(spark, *({"quantity": str(n % 38)} for n in range(40)))
    alerts_df = replay(repeats.REPEATED_LINE_ALERTS, lines_df, store, batches=2).read(
        repeats.ALERTS
    )
    assert collect_sorted(alerts_df, "quantity", "copy_no") == [(0, 2), (1, 2)]
    state_dir = (
        store.root / "progress" / repeats.REPEATED_LINE_ALERTS.name / "state" / "0"
    )
    assert len(state_dir.names("[0-9]*")) == 10
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_only_candidate_duplicates_are_joined_to_counts(feed, monkeypatch):
    joined_rows, original_lookup = [], repeats.lookup

    def spy_lookup(lines_df, *args):
        joined_rows.extend(collect_sorted(lines_df, "quantity"))
        return original_lookup(lines_df, *args)

    monkeypatch.setattr(repeats, "lookup", spy_lookup)
    release = feed(
        repeats.REPEATED_LINE_ALERTS, *({"quantity": str(n % 9)} for n in range(10))
    )
    assert joined_rows == [(0,), (0,)]
    assert collect_sorted(release.read(repeats.ALERTS), "quantity", "copy_no") == [
        (0, 2)
    ]


@pytest.fixture
def task_sizes(spark):
    """Yield a job and its recorded row counts per task, with input partitioned by split size only.

    Spark counts each file as at least 4 MB, so a 16 MB split holds four tiny files.
    """
    task_row_counts = []

    def record_row_counts(draft, batch_df):
        task_row_counts.extend(
            row["count"] for row in batch_df.groupBy("task").count().collect()
        )

    def add_partition_id(raw_df):
        return raw_df.withColumn("task", F.spark_partition_id())

    with override_spark_conf(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield StreamJob(
            "tasks", RAW_LINES, add_partition_id, record_row_counts
        ), task_row_counts


@pytest.mark.parametrize("split, files", [(None, 4), ("1g", 4), ("8m", 2)])
def test_replay_caps_input_split_size(
    spark, store, monkeypatch, task_sizes, split, files
):
    monkeypatch.setattr(jobs, "MAX_FILE_ROWS", 1)
    (job, task_row_counts), conf_key = task_sizes, "spark.sql.files.maxPartitionBytes"
    with override_spark_conf(spark, {conf_key: split} if split else {}):
        replay(job, create_raw_lines(spark, *[{}] * 24), store, batches=2)
        assert spark.conf.get(conf_key, None) == split
    assert task_row_counts == [files] * (24 // files)


def test_cli_stream_caps_input_split_size(
    spark, store, tmp_path, monkeypatch, task_sizes
):
    (job, task_row_counts), inbox = task_sizes, str(tmp_path / "inbox")
    monkeypatch.setitem(cli.STREAM_JOBS, job.name, job)
    create_raw_lines(spark, *[{}] * 12).write.option("maxRecordsPerFile", 1).parquet(
        inbox
    )
    assert cli.main(["stream", store.root.path, job.name, inbox]) == 0
    assert task_row_counts == [4, 4, 4]


def test_split_size_is_restored_only_after_last_overlapping_stream_ends(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with ExitStack() as stack:
        with small_splits(spark):
            stack.enter_context(small_splits(spark))
        assert spark.conf.get(conf_key) == "16m"
    assert spark.conf.get(conf_key, None) is None


def test_read_and_merge_parallelism_scales_with_revision_count(
    spark, store, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_TASK_REVISIONS", 20, raising=False)
    monkeypatch.setattr(compaction, "TIER_PARTS", 3)
    upsert_table = UpsertTable.of("latest", {"key": "bigint"}, {"text": "string"})
    task_count = spark.sparkContext.defaultParallelism + 8
    merge_partition_counts = []
    keys_df = spark.range(20 * task_count).toDF("key")

    def spy_merge_tiers(draft, table, reduce):
        def spy_reduce(revisions_df):
            latest_df = reduce(revisions_df)
            merge_partition_counts.append(latest_df.rdd.getNumPartitions())
            return latest_df

        compaction.merge_tiers(draft, table, spy_reduce)

    monkeypatch.setattr(upserts, "merge_tiers", spy_merge_tiers)
    for text, folder_count in (("first", 1), ("second", 2), ("last", 1)):
        draft = store.draft()
        upsert_table.upsert(draft, keys_df.withColumn("text", F.lit(text)))
        latest_df = upsert_table.read(draft.publish())
        assert collect_sorted(latest_df) == [
            (key, text) for key in range(20 * task_count)
        ]
        assert latest_df.rdd.getNumPartitions() == folder_count * task_count
    assert merge_partition_counts == [3 * task_count]
