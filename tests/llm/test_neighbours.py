"""Test k-means tree nearest-neighbour search against exact inner products."""

import math

import numpy as np

from tests.llm.support import create_df, read_sample_rows
from tests.support import collect_sorted
from tillhouse.llm import queries
from tillhouse.llm.kmeans_tree import KMeansTree
from tillhouse.llm.neighbours import VectorIndex, find_nearest_neighbours


def create_vectors_df(spark, rows):
    rows_with_extras = ((*row, "extra", "extra") for row in rows)
    return create_df(
        spark,
        "vec_id long, embedding array<double>, leaf string, score string",
        rows_with_extras,
    )


def brute_force_neighbours(rows: list[tuple], query_ids, k: int) -> list[tuple]:
    ids = [n for n, _ in rows]
    matrix = np.array([vector for _, vector in rows])
    neighbours = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids.index(query_id)]).cumsum(axis=1)[:, -1]
        top_k = sorted((-score, n) for score, n in zip(scores, ids) if n != query_id)[
            :k
        ]
        neighbours += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(top_k, start=1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[:3:2] for row in actual} & {row[:3:2] for row in expected}) / len(
        expected
    )


def generate_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 16))
    points = centroids[rng.integers(30, size=n_rows)] + 0.3 * rng.normal(
        size=(n_rows, 16)
    )
    return points * rng.uniform(0.5, 2, size=(n_rows, 1))


def test_traversal_visits_every_leaf_once():
    points = generate_clustered_vectors(2000)
    tree = KMeansTree.fit(points, branching=4, leaf_rows=10)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert len(leaves) > 64 and set(tree.leaves_of(points)) <= set(leaves)
    assert sorted(tree.best_bins(points[0])) == leaves


def test_calibration_meets_target_recall_with_few_leaf_visits(spark):
    rows = list(enumerate(generate_clustered_vectors(4000).tolist()))
    index = VectorIndex.build(create_vectors_df(spark, rows), 1500, 8, 8)
    query_df = create_vectors_df(spark, rows[::10])
    calibration = index.calibrate(query_df, k=10, recall=0.95, sample_queries=100)
    assert calibration.recall >= 0.95 and calibration.leaf_visits < index.n_leaves / 4
    actual = collect_sorted(index.search(query_df, 10, calibration.leaf_visits))
    assert len(actual) == 4000
    assert recall(actual, brute_force_neighbours(rows, range(0, 4000, 10), 10)) >= 0.93


def test_shards_skewed_vectors_and_breaks_ties_by_id(spark):
    points = generate_clustered_vectors(300).tolist()
    rows = [(n, points[n if n % 3 else 0]) for n in range(300)]
    index = VectorIndex.build(
        create_vectors_df(spark, rows), leaf_rows=5, shard_rows=25
    )
    neighbours_df = index.search(
        create_vectors_df(spark, rows[::20]), 7, index.n_leaves
    )
    assert collect_sorted(neighbours_df) == brute_force_neighbours(
        rows, range(0, 300, 20), 7
    )
    assert (
        index.search(create_vectors_df(spark, rows[::20]), 150, leaf_visits=1).count()
        == 15 * 150
    )


def test_ignores_invalid_vectors(spark):
    valid_rows = [(0, [1.0, 2.0]), (1, [-3.0, 0.0]), (2, [0.5, 0.5]), (2, [0.5, 0.5])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    df = create_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9.0, 9.0])]
    )
    assert collect_sorted(find_nearest_neighbours(df, df)) == brute_force_neighbours(
        valid_rows, [0, 1, 2], 20
    )


def test_handles_empty_input(spark):
    assert (
        find_nearest_neighbours(
            create_vectors_df(spark, []), create_vectors_df(spark, [])
        ).count()
        == 0
    )


def test_recall_on_sample_data(spark, medium):
    rows = read_sample_rows(medium, "embeddings", "vec_id", "embedding")
    expected = brute_force_neighbours(rows, [n for n, _ in rows if n % 20 == 0], 20)
    actual = collect_sorted(queries.nearest_vectors(spark, medium))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
