"""Tests for physical plan and file layout properties that affect scalability."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_sorted, override_spark_conf
from tests.test_crosscheck import QUERIES
from tillhouse.operators import running
from tillhouse.plans.lookups import find_rows, cluster_facts
from tillhouse.schema import DIM_PRODUCT, FACT_SALES
from tillhouse.sources.data_folder import DataFolder
from tillhouse.sources.deliveries import read_deliveries
from tillhouse.star.cleaning import parse_lines

FORBIDDEN_OPERATORS = re.compile(r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas")
SHUFFLE_INPUT_PATTERN = re.compile(r"\) Exchange\nInput \[\d+\]: (.*)")


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def count_scanned_rows(df) -> int:
    with override_spark_conf(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_filters_on_cleaned_lines_do_not_repeat_parsing(spark, small):
    plan = get_physical_plan(QUERIES["monthly_sales_by_country"](spark, small))
    assert plan.count("RLIKE") == 6
    assert "description" not in plan


def test_csv_parsing_codegen_stays_below_jit_method_size_limit(spark, small):
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        parsed_df = parse_lines(
            read_deliveries(DataFolder(spark, small).invoice_files())
        )
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(parsed_df, "codegen")
        )
    assert max(map(int, method_sizes)) < 8000


def test_report_uses_predicate_pushdown_and_column_pruning(spark, small):
    plan = get_physical_plan(QUERIES["product_price_history"](spark, small))
    assert "GreaterThan(quantity,0), GreaterThan(unit_price,0.00)" in plan
    assert "invoice_no" not in plan


def test_fact_lookups_use_partition_pruning_and_data_skipping(spark, medium, store):
    folder = DataFolder(spark, medium)
    release = cluster_facts(store, folder)
    sales_df = folder.read(FACT_SALES)

    date_range_df = find_rows(release, FACT_SALES, date_keys=(20220315, 20220410))
    months = {
        re.search(r"year_month=(\d+)", file)[1] for file in date_range_df.inputFiles()
    }
    assert months == {"202203", "202204"}
    assert collect_sorted(date_range_df) == collect_sorted(
        sales_df.where(F.col("date_key").between(20220315, 20220410))
    )

    for column in ("invoice_no", "product_key", "customer_key"):
        rarest_value = (
            sales_df.groupBy(column).count().orderBy("count", column).first()[0]
        )
        matched_df = find_rows(release, FACT_SALES, **{column: rarest_value})
        assert 0 < count_scanned_rows(matched_df) < sales_df.count() / 4
        assert collect_sorted(matched_df) == collect_sorted(
            sales_df.where(F.col(column) == rarest_value)
        )


@pytest.mark.parametrize(
    "date_key, is_shuffled",
    [
        ("if(id % 50 = 0, 20211215, 20220115 + id div 100 * 100)", False),
        ("20220115 + id % 12 * 100", True),
        ("if(id = 7, 0, 20220115)", True),
    ],
)
def test_restore_shuffles_only_facts_not_ordered_by_month(
    spark, tmp_path, written_plans, date_key, is_shuffled
):
    column_exprs = dict.fromkeys(FACT_SALES.columns, "1") | {
        "sales_key": "id",
        "date_key": date_key,
    }
    cast_exprs = (
        f"cast({sql} AS {FACT_SALES.types[name]}) {name}"
        for name, sql in column_exprs.items()
    )
    stored_df = spark.range(400, numPartitions=4).selectExpr(*cast_exprs)
    stored_df.write.parquet(str(tmp_path / "stored_sales.parquet"))

    release = DataFolder(spark, str(tmp_path)).restore(None, [FACT_SALES]).current()
    assert bool(SHUFFLE_INPUT_PATTERN.search(written_plans[1])) == is_shuffled
    assert collect_sorted(release.read(FACT_SALES)) == collect_sorted(stored_df)
    january_df = stored_df.where("date_key = 20220115")
    assert collect_sorted(release.read(FACT_SALES, [202201])) == collect_sorted(
        january_df
    )


def create_numbered_labelled_df(spark):
    """Return 40 numbered rows joined to a label lookup table that is missing one join key."""
    df = spark.range(40).selectExpr("id", "id % 5 AS code")
    labels_df = spark.range(1, 1000).selectExpr("id AS code", "id * 10 AS label")
    slices = running.Slices.of(df, [], ["id"])
    row_counts = dict(slices.sliced(df).groupBy(running.SLICE).count().collect())
    slice_sizes = [row_counts.get(slice_id, 0) for slice_id in range(len(slices))]
    numbered_df = slices.number(df, "number", slice_sizes, lookups={"code": labels_df})
    assert collect_sorted(numbered_df, "number", "label") == [
        (n + 1, n % 5 * 10 or None) for n in range(40)
    ]
    return numbered_df


def test_small_input_does_not_shuffle_large_lookup_table(spark, as_if_large):
    shuffle_inputs = SHUFFLE_INPUT_PATTERN.findall(
        get_physical_plan(create_numbered_labelled_df(spark))
    )
    assert [
        running.SLICE in columns for columns in shuffle_inputs if "label" in columns
    ] == [True]


def test_large_input_shuffles_lookup_keys_once(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(running, "MAX_SLICE_ROWS", 10)
    shuffle_inputs = SHUFFLE_INPUT_PATTERN.findall(
        get_physical_plan(create_numbered_labelled_df(spark))
    )
    assert (
        sum(
            "label" not in columns and "id#" not in columns
            for columns in shuffle_inputs
        )
        == 1
    )
