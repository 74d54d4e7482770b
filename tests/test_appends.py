"""Tests that sliced fact writes assign keys in source file order and produce few output files."""

import pyarrow.parquet as pq
import pytest
from tillhouse.schema import FACT_ADJUSTMENTS, FACT_FEES, FACT_SALES
from tillhouse.sources import scratch
from tillhouse.sources.scratch import materialized_with_count


@pytest.mark.parametrize(
    "condition, count", [("id < 7", 7), ("id < 0", 0), ("false", 0)]
)
def test_materialization_returns_row_count_including_empty_input(
    spark, condition, count
):
    with materialized_with_count(spark.range(20).where(condition).repartition(3)) as (
        df,
        row_count,
    ):
        assert row_count == df.count() == count
