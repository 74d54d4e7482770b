"""Tests comparing skew-resistant operators with brute-force results on data with a hot key."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted,
    override_spark_conf,
)
from tillhouse.operators import running
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup, split_by_bloom_filter
from tillhouse.operators.sequences import (
    as_of_join,
    order_statistics,
    intersect_intervals,
    collapse_runs,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(params=["as_is", "as_if_large"])
def any_size(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


def generate_skewed_rows(num_rows: int) -> list[tuple]:
    rng = random.Random(num_rows)
    keys = ["hot"] * 6 + ["a", "é", "😀", None]
    values = [None, -3, 0, 1, 1, 1, 7]
    timestamps = rng.sample(range(-999, 999), num_rows)
    return [(rng.choice(keys), ts, rng.choice(values)) for ts in timestamps]


def create_df(spark, rows):
    return spark.createDataFrame(rows, "key string, at bigint, value bigint")


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_running_aggregates_match_brute_force(spark, any_size):
    rows = generate_skewed_rows(300)
    measures = {
        "n": running.running_count(),
        "total": running.running_sum(F.col("value")),
        "record": running.running_max(F.col("value"), includes_row=False),
    }
    expected = []
    for key, ts, value in rows:
        window_rows = [(t, v) for k, t, v in rows if k == key and t <= ts]
        values = [v for _, v in window_rows if v is not None]
        prev_max = max(
            (v for t, v in window_rows if v is not None and t < ts), default=None
        )
        expected.append(
            (
                key,
                ts,
                value,
                len(window_rows),
                sum(values) if values else None,
                prev_max,
            )
        )
    result_df = running.accumulate(create_df(spark, rows), ["key"], ["at"], measures)
    assert_same_rows(result_df.collect(), expected)


def test_row_numbers_follow_code_point_order_regardless_of_partitioning(
    spark, as_if_large
):
    names = ["", "-1", "100", "99", "A", "a", 'q"\\', "é", "～", "😀", "\x00", "a\n"]
    df = spark.createDataFrame([(name,) for name in names], "name string")
    for partitioned_df in (df.coalesce(1), df.repartition(5, "name")):
        slices = running.Slices.of(partitioned_df, [], ["name"])
        numbered_df = running.number_rows(partitioned_df, "key", slices, after=10)
        assert collect_sorted(numbered_df, "key", "name") == list(
            enumerate(sorted(names), start=11)
        )


def test_plan_stays_small_with_thousands_of_slices(spark, monkeypatch):
    monkeypatch.setattr(running, "MAX_SLICE_ROWS", 50)
    df = spark.range(200_000)
    slices = running.Slices.of(df, [], ["id"])
    assert len(slices.cuts) == 3999
    assert (
        get_physical_plan(running.number_rows(df, "n", slices)).count("CASE WHEN") < 40
    )


def test_running_count_distributes_hot_key_across_tasks(spark, as_if_large):
    measures = {"n": running.running_count()}
    result_df = running.accumulate(
        create_df(spark, generate_skewed_rows(1500)), ["key"], ["at"], measures
    )
    assert largest_task_share(result_df) < 2 / spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, any_size, how):
    df = create_df(spark, generate_skewed_rows(200) * 2)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("é", 2), ("z", 3), (None, 4)], "key string, n int"
    )
    assert collect_sorted(lookup(df, lookup_df, "key", how)) == collect_sorted(
        df.join(lookup_df, "key", how)
    )


def test_lookup_distributes_duplicate_rows_when_it_cannot_broadcast(spark, as_if_large):
    df = spark.range(4000, numPartitions=8).selectExpr("least(id % 10, 2) AS id")
    with override_spark_conf(spark, NO_COALESCING):
        joined_df = lookup(df, spark.range(5).withColumn("n", F.col("id") * 2), "id")
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert largest_task_share(joined_df) < 0.5


def test_as_of_join_matches_latest_record_at_or_before_timestamp(spark, any_size):
    history = [(key, ts // 40, ts) for key, ts, _ in generate_skewed_rows(120)]
    rows = [(key, ts // 40, value) for key, ts, value in generate_skewed_rows(80)]

    def get_latest_value(key, ts):
        return max(
            (value for k, t, value in history if k == key and t <= ts), default=None
        )

    joined_df = as_of_join(
        create_df(spark, rows), create_df(spark, history), ["key"], ["at"], "found"
    )
    expected = [(key, ts, value, get_latest_value(key, ts)) for key, ts, value in rows]
    assert_same_rows(
        collect_sorted(joined_df, "key", "at", "value", "found.value"), expected
    )


def test_intersect_intervals_matches_brute_force(spark, any_size):
    def generate_intervals(seed: int) -> list[tuple]:
        rng, rows = random.Random(seed), []
        for key, count in (("hot", 60), ("a", 5), (f"only {seed}", 3)):
            bounds = sorted(rng.choices(range(100), k=count))
            rows += [
                (key, n, *interval)
                for n, interval in enumerate(zip(bounds, bounds[1:]))
                if n % 7
            ]
        return rows

    left = generate_intervals(1)
    right = generate_intervals(2)
    expected = [
        (
            left_key,
            left_id,
            right_id,
            min(left_end, right_end) - max(left_start, right_start),
        )
        for left_key, left_id, left_start, left_end in left
        for right_key, right_id, right_start, right_end in right
        if left_key == right_key
        and min(left_end, right_end) > max(left_start, right_start)
    ]
    schema = "key string, id int, start int, end int"
    input_dfs = (
        spark.createDataFrame(intervals, schema) for intervals in (left, right)
    )
    assert_same_rows(intersect_intervals(*input_dfs, ["key"]).collect(), expected)


def test_collapse_runs_matches_brute_force(spark, any_size):
    rows, expected = generate_skewed_rows(200), []
    for key in {row[0] for row in rows}:
        sorted_rows = sorted((ts, value) for k, ts, value in rows if k == key)
        runs = [list(run) for _, run in groupby(sorted_rows, key=lambda row: row[1])]
        for run_no, run in enumerate(runs, start=1):
            next_start = runs[run_no][0][0] if run_no < len(runs) else None
            expected.append((key, run_no, run[0][1], len(run), run[0][0], next_start))
    result_df = collapse_runs(create_df(spark, rows), ["key"], ["at"], "value")
    columns = ("key", "run_no", "value", "row_count", "first.at", "next.at")
    assert_same_rows(collect_sorted(result_df, *columns), expected)


def test_order_statistics_match_brute_force(spark, any_size):
    rows = generate_skewed_rows(90)
    ranks = [1, 18, 18, 45, 90]
    actual = order_statistics(
        create_df(spark, rows), {"x": F.abs("at") % 20, "y": -F.col("at")}, ranks
    )
    xs = sorted(abs(ts) % 20 for _, ts, _ in rows)
    ys = sorted(-ts for _, ts, _ in rows)
    assert actual == {"x": [xs[r - 1] for r in ranks], "y": [ys[r - 1] for r in ranks]}


@pytest.mark.parametrize("task_edges", [0, 1000])
def test_connected_components_of_long_chain_star_and_cycle(spark, task_edges):
    chain = [(n, n + 1) for n in range(1999)]
    star = [(5000, n) for n in range(5001, 5500)]
    edges = chain + star + [(-1, -2), (-2, -3), (-3, -1), (-3, -1), (9999, 9999)]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), task_edges
    )
    groups = groupby(
        collect_sorted(labels_df, "component", "node"), key=lambda row: row[0]
    )
    components = sorted([node for _, node in group] for _, group in groups)
    assert components == [[-3, -2, -1], list(range(2000)), list(range(5000, 5500))]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 100)
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, ["id"])
    assert (
        set(collect_sorted(keys_df)) <= set(collect_sorted(candidates_df))
        and candidates_df.count() < 220
    )
    assert candidates_df.count() + unmatched_df.count() == 20_000
