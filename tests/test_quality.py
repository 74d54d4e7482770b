"""Tests for constraint checks on candidate tables and schema conformance of staged batches."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted
from tillhouse.errors import ConstraintViolationError, MissingColumnsError
from tillhouse.quality import constraints
from tillhouse.quality.offers import StagedBatch, conform_batches
from tillhouse.quality.queries import CandidateWarehouse
from tillhouse.schema import DIM_PRODUCT, FACT_ADJUSTMENTS, FACT_SALES, FACTS
from tillhouse.sources.data_folder import DataFolder


def get_publish_decisions(warehouse) -> list[bool]:
    facts = {fact: warehouse.read(fact) for fact in FACTS}
    checks = (
        constraints.check_nulls,
        constraints.check_domains,
        constraints.check_uniqueness,
    )
    results = [check(facts) for check in checks] + [
        constraints.check_orphans(facts, warehouse)
    ]
    return [result.may_publish for result in results]


def test_only_valid_candidate_can_be_published(spark, medium):
    assert get_publish_decisions(DataFolder(spark, medium)) == [True] * 4
    assert get_publish_decisions(CandidateWarehouse(spark, medium)) == [False] * 4


@pytest.mark.parametrize(
    "rule, column, value",
    [
        ("not_null", "quantity", None),
        ("not_null", "sales_key", None),
        ("domain", "invoice_no", "9" * 51),
        ("unique", "sales_key", "highest"),
        ("foreign_key", "product_key", -5),
        ("foreign_key", "time_key", 24),
    ],
)
def test_enforce_constraints_reports_single_invalid_value(
    spark, small, rule, column, value
):
    folder = DataFolder(spark, small)
    sales_df = folder.read(FACT_SALES)
    min_key, max_key = sales_df.agg(F.min("sales_key"), F.max("sales_key")).first()
    invalid_expr = F.when(
        F.col("sales_key") == min_key, max_key if value == "highest" else value
    )
    with pytest.raises(ConstraintViolationError) as exc_info:
        constraints.enforce_constraints(
            folder,
            {
                FACT_SALES: sales_df.withColumn(
                    column, invalid_expr.otherwise(F.col(column))
                )
            },
        )
    violations = [
        (finding["rule"], finding["column_name"]) for finding in exc_info.value.findings
    ]
    assert violations == [(rule, column)]


def test_defaults_fill_omitted_columns_but_not_nulls(spark, small, store):
    products_df = spark.createDataFrame([(1, "A", "MUG", None)] * 2, DIM_PRODUCT.ddl)
    adjustments_df = DataFolder(spark, small).read(FACT_ADJUSTMENTS)
    batches = [
        StagedBatch("whole", DIM_PRODUCT, products_df),
        StagedBatch(
            "shuffled",
            DIM_PRODUCT,
            products_df.select("description", "product_key", "stock_code"),
        ),
        StagedBatch(
            "unpriced",
            FACT_ADJUSTMENTS,
            adjustments_df.drop("unit_price", "total_amount"),
        ),
    ]
    assert collect_sorted(conform_batches(store, batches)) == [
        ("shuffled", "is_physical", "true", 2),
        ("unpriced", "total_amount", "0.00", adjustments_df.count()),
        ("unpriced", "unit_price", "0.00", adjustments_df.count()),
        ("whole", "is_physical", "null", 2),
    ]
    reordered_df, unpriced_df = (
        store.current().read(batch.staging_table) for batch in batches[1:]
    )
    assert collect_sorted(reordered_df) == [(1, "A", "MUG", True)] * 2
    assert unpriced_df.dtypes == adjustments_df.dtypes
    assert set(collect_sorted(unpriced_df, "unit_price")) == {(Decimal(0),)}


def test_batch_missing_required_column_is_rejected(spark, store):
    products_df = spark.createDataFrame([(1, "A", "MUG", True)], DIM_PRODUCT.ddl)
    batches = [
        StagedBatch("good", DIM_PRODUCT, products_df),
        StagedBatch("bad", DIM_PRODUCT, products_df.drop("stock_code")),
    ]
    with pytest.raises(MissingColumnsError, match="stock_code"):
        conform_batches(store, batches)
    assert not store.root.exists()
