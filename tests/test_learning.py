"""Test holdout accuracy against simple baselines and check for holdout data leakage."""

import shutil
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted,
    override_spark_conf,
    query_duckdb,
)
from tillhouse.crosscheck import build_sql
from tillhouse.learning import demand, queries, segments

PURCHASES_WITH_AGE_SQL = f"""
    SELECT *, (SELECT max(date) FROM stored_dates) - date AS age FROM ({build_sql("known_purchases")})
"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(sample_data, request) -> str:
    return str(sample_data / request.param)


def copy_with_perturbed_holdout(
    data_dir: str, holdout_days: int, output_dir: Path
) -> str:
    """Copy the tables, downsampling and perturbing sales in the last `holdout_days` days."""
    for name in ("stored_dates", "stored_customers"):
        shutil.copyfile(f"{data_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    with connect_duckdb(data_dir) as connection:
        connection.execute(f"""
            COPY (
                WITH held_out AS (SELECT date_key FROM stored_dates ORDER BY date DESC LIMIT {holdout_days})
                SELECT * REPLACE (quantity * 7 AS quantity, product_key + 1 AS product_key)
                FROM stored_sales SEMI JOIN held_out USING (date_key) WHERE customer_key % 2 = 0
                UNION ALL
                SELECT * FROM stored_sales ANTI JOIN held_out USING (date_key)
            ) TO '{output_dir}/stored_sales.parquet'
            """)
    return str(output_dir)


def roc_auc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    pairwise_diffs = scores[labels][:, None] - scores[~labels][None, :]
    return (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_converged(spark, sample_data, scale):
    data_dir = str(sample_data / scale)
    rows = collect_sorted(queries.customer_segments(spark, data_dir))
    rfm_rows = query_duckdb(data_dir, build_sql("customer_rfm_scores"))
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in rfm_rows])

    log_rfm = np.log1p(np.maximum(np.array([row[1:4] for row in rows], float), 0))
    points = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    labels = np.array([row[4] for row in rows]) - 1
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    distances = ((points[:, None] - centroids[None]) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert distances[np.arange(len(points)), labels].sum() <= 0.4 * (points**2).sum()


def test_segments_are_deterministic_and_saved_model_assigns_new_customers(
    spark, medium, store
):
    first_run = collect_sorted(
        queries.customer_segments(spark, medium, store.root.path)
    )
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted(queries.customer_segments(spark, medium)) == first_run
    new_customers_df = spark.createDataFrame(
        [row[1:4] for row in first_run[:20]], list(segments.RFM_COLUMNS)
    )
    assigned_df = segments.assign_segments(
        new_customers_df, store.current().read(segments.SEGMENT_MODEL)
    )
    assert_same_rows(assigned_df.collect(), [row[1:] for row in first_run[:20]])


def test_identical_customers_form_one_segment(spark):
    columns = ["customer_key", *segments.RFM_COLUMNS]
    customers_df = spark.createDataFrame(
        [(key, 3, 1, -5.0) for key in range(4)], columns
    )
    assigned_df = segments.assign_segments(
        customers_df, segments.fit_segments(customers_df)
    )
    assert collect_sorted(assigned_df, "segment") == [(1,)] * 4


def test_repeat_purchase_model_is_calibrated_and_competitive_with_recency_baseline(
    spark, data_dir
):
    rows = collect_sorted(queries.repeat_purchase_prediction(spark, data_dir))
    expected_rows = query_duckdb(
        data_dir,
        f"""
        SELECT customer_key, count(DISTINCT invoice_no) FILTER (age >= 90), bool_or(age < 90),
            min(age) FILTER (age >= 90)
        FROM ({PURCHASES_WITH_AGE_SQL}) GROUP BY 1 HAVING max(age) >= 90 ORDER BY 1
        """,
    )
    assert [row[:3] for row in rows] == [expected[:3] for expected in expected_rows]
    labels = [row[2] for row in rows]
    probabilities = [row[3] for row in rows]
    recency_auc = roc_auc([-expected[3] for expected in expected_rows], labels)
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    assert roc_auc(probabilities, labels) >= recency_auc - 0.05
    assert abs(np.mean(probabilities) - np.mean(labels)) <= 0.15


def test_recommendations_are_personalized_and_competitive_with_popularity_baseline(
    spark, data_dir
):
    pairs_sql = f"SELECT DISTINCT customer_key, product_key FROM ({PURCHASES_WITH_AGE_SQL}) WHERE age"
    train_pairs, holdout_pairs = (
        set(query_duckdb(data_dir, f"{pairs_sql} {op} 90")) for op in (">=", "<")
    )
    buyer_counts = Counter(product for _, product in train_pairs)
    recs_by_customer = defaultdict(list)
    for customer, *rec in collect_sorted(
        queries.product_recommendations(spark, data_dir)
    ):
        recs_by_customer[customer].append(rec)
    assert set(recs_by_customer) == {customer for customer, _ in train_pairs}

    hits, product_set_counts = 0, Counter()
    for customer, recs in recs_by_customer.items():
        ranks, products, scores, is_hit = zip(*recs)
        assert (
            ranks == tuple(range(1, 11))
            and len(set(products) & buyer_counts.keys()) == 10
        )
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )
        assert is_hit == tuple(
            (customer, product) in holdout_pairs for product in products
        )
        hits += sum(is_hit)
        product_set_counts[frozenset(products)] += 1
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )[:10]
    baseline_hits = sum(
        (customer, product) in holdout_pairs
        for customer in recs_by_customer
        for product in best_sellers
    )
    assert max(product_set_counts.values()) <= len(recs_by_customer) / 2
    assert hits >= 0.7 * baseline_hits


def test_forecast_beats_naive_baseline_with_bounded_bias(spark, data_dir):
    rows = collect_sorted(queries.product_demand_forecast(spark, data_dir))
    expected_rows = query_duckdb(
        data_dir,
        f"""
        SELECT product_key, first_day + 7 * week,
            sum(if(date - first_day - 7 * week BETWEEN 0 AND 6, quantity, 0)),
            sum(if(first_day - date BETWEEN 1 AND 7, quantity, 0))
        FROM (
            SELECT *, (SELECT max(date) - 27 FROM stored_dates) AS first_day,
                unnest([0, 1, 2, 3]) AS week
            FROM ({build_sql("purchase_rows")}) JOIN stored_dates USING (date_key)
        )
        GROUP BY 1, 2 HAVING bool_or(date < first_day)
        """,
    )
    assert_same_rows([row[:4] for row in rows], expected_rows)
    actual, naive, forecast = np.minimum(
        np.array([row[2:] for row in rows], float), 500
    ).T
    assert forecast.min() >= 0
    assert np.abs(forecast - actual).sum() < np.abs(naive - actual).sum()
    assert abs(forecast.sum() / actual.sum() - 1) <= 0.3


@pytest.mark.parametrize(
    "query, days, outcome",
    [
        (queries.repeat_purchase_prediction, 90, "bought_again"),
        (queries.product_recommendations, 90, "is_hit"),
        (queries.product_demand_forecast, 28, "actual_units"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, medium, tmp_path, query, days, outcome
):
    original_df = query(spark, medium)
    perturbed_df = query(spark, copy_with_perturbed_holdout(medium, days, tmp_path))
    assert collect_sorted(perturbed_df) != collect_sorted(original_df)
    assert collect_sorted(perturbed_df.drop(outcome)) == collect_sorted(
        original_df.drop(outcome)
    )


def test_forecast_preserves_best_seller_volume_and_dampens_outliers(spark):
    rng = np.random.default_rng(0)
    weekly_sales = [
        (n, week, int(rng.poisson(4)) + 1, 1)
        for n in range(3, 40)
        for week in range(60)
    ]
    weekly_sales += [(0, week, int(rng.normal(5000, 200)), 50) for week in range(60)]
    weekly_sales += [(1, week, 800, 9) for week in range(60)]
    weekly_sales += [(2, week, 90_000 if week == 1 else 5, 1) for week in range(60)]
    history_df = spark.createDataFrame(
        weekly_sales, ["product_key", "weeks_ago", "units", "orders"]
    )
    forecasts = collect_sorted(demand.forecast(history_df).where("product_key < 3"))
    assert [units for *_, units in forecasts[:8]] == pytest.approx(
        [5000] * 4 + [800] * 4, rel=0.1
    )
    assert all(units < 2000 for *_, units in forecasts[8:])
