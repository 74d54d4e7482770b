"""Tests comparing sketch estimates with exact counts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tillhouse.reports.sketches import find_heavy_hitters


@pytest.fixture(params=["medium", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_heavy_hitters(rows: list, exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimates = {row["key_value"]: row["line_count"] for row in rows}
    assert len(estimates) == len(rows) and {row["total_lines"] for row in rows} == {
        total
    }
    assert set(estimates) >= {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    }
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.004 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total
        )


def test_heavy_hitters_at_thresholds_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows, bucket = 400_000, F.col("id") % 1000
    key = F.when(bucket < 5, "just in").when(
        (bucket < 9) & (F.col("id") > 1000), "just out"
    )
    lines_df = spark.range(num_rows).select(
        F.coalesce(key, F.col("id").cast("string")).alias("key")
    )
    exact_counts = Counter(lines_df.toArrow()["key"].to_pylist())
    assert_heavy_hitters(find_heavy_hitters(lines_df, ["key"]).collect(), exact_counts)
