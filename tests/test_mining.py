"""Tests for market basket mining (vs. brute force, including large baskets) and note themes."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_raw_lines,
    collect_sorted,
    query_duckdb,
)
from tillhouse.crosscheck import build_sql
from tillhouse.mining import baskets as basket_module
from tillhouse.mining import associations, centrality, notes, queries
from tillhouse.mining.associations import frequent_bundles
from tillhouse.mining.baskets import Baskets, frequent_pairs, neighbour_counts
from tillhouse.mining.centrality import copurchase_rank
from tillhouse.mining.identity import identity_groups
from tillhouse.star.cleaning import clean_lines


def generate_baskets() -> list[list[int]]:
    rng = random.Random(1)
    small_baskets = [rng.sample(range(-3, 14), rng.randint(1, 4)) for _ in range(120)]
    large_baskets = [
        rng.sample(range(-3, 40), size) for size in (40, 33, 33, 25, 12, 9, 7, 6)
    ]
    return [sorted(basket) for basket in small_baskets + large_baskets] + [
        [77],
        [78],
        [78],
    ]


def count_itemsets(transactions, size: int) -> Counter:
    return Counter(
        itemset for basket in transactions for itemset in combinations(basket, size)
    )


def brute_force_rank(transactions) -> list[tuple]:
    graph = {product: {} for basket in transactions for product in basket}
    for (a, b), weight in count_itemsets(transactions, 2).items():
        graph[a][b] = graph[b][a] = weight
    num_nodes = len(graph)
    scores = dict.fromkeys(graph, 1 / num_nodes)
    for _ in range(20):
        contributions = defaultdict(float)
        for product, neighbours in graph.items():
            targets = neighbours or dict.fromkeys(graph, 1)
            total_weight = sum(targets.values())
            for target, weight in targets.items():
                contributions[target] += scores[product] * weight / total_weight
        scores = {
            product: 0.15 / num_nodes + 0.85 * contributions[product]
            for product in graph
        }
    return [(product, len(graph[product]), scores[product]) for product in graph]


@pytest.fixture(params=[0, 1, 4], ids=["none_aside", "one_aside", "all_aside"])
def baskets(spark, request, monkeypatch) -> Baskets:
    monkeypatch.setattr(basket_module, "MOST_SET_ASIDE", request.param)
    monkeypatch.setattr(associations, "TURNS_PER_ROW", 3)
    monkeypatch.setattr(basket_module, "BLOCK_SIZE", 5)
    rows = [
        (str(n), product)
        for n, basket in enumerate(generate_baskets())
        for product in basket
    ]
    purchases_df = spark.createDataFrame(
        rows + rows[:20], "invoice_no string, product_key bigint"
    )
    return Baskets.of(purchases_df)


@pytest.mark.parametrize("needed", [1, 3])
def test_frequent_pairs_match_brute_force(baskets, needed):
    pair_counts = count_itemsets(generate_baskets(), 2)
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= needed
    ]
    assert_same_rows(frequent_pairs(baskets, needed).collect(), expected)


def test_frequent_bundles_match_brute_force(baskets):
    expected = [
        (list(itemset), size, count, count / baskets.count)
        for size in (2, 3, 4)
        for itemset, count in count_itemsets(generate_baskets(), size).items()
        if count >= 5
    ]
    assert any(size == 4 for _, size, _, _ in expected)
    assert_same_rows(frequent_bundles(baskets, min_baskets=5).collect(), expected)


def test_neighbour_counts_match_brute_force(baskets):
    expected = [row[:2] for row in brute_force_rank(generate_baskets())]
    assert_same_rows(neighbour_counts(baskets).collect(), expected)


@pytest.mark.parametrize("baskets", [4], indirect=True)
def test_pagerank_with_isolated_products_and_salted_joins(baskets, as_if_large):
    assert_same_rows(
        copurchase_rank(baskets).collect(), brute_force_rank(generate_baskets())
    )


@pytest.mark.parametrize("baskets", [4], indirect=True)
def test_pagerank_with_oversized_baskets_and_popular_products(baskets, monkeypatch):
    monkeypatch.setattr(centrality, "GIANT_SIZE", 10)
    monkeypatch.setattr(basket_module, "TASK_BASKETS", 4)
    monkeypatch.setattr(basket_module, "BLOCK_SIZE", 50)
    assert_same_rows(
        copurchase_rank(Baskets.of(baskets.items)).collect(),
        brute_force_rank(generate_baskets()),
    )


def test_neighbour_counts_do_not_materialize_pairs_for_small_baskets(
    spark, monkeypatch
):
    written_row_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        original_parquet(writer, path)
        written_row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    purchases_df = spark.range(300).selectExpr(
        "string(id % 3) AS invoice_no", "id AS product_key"
    )
    assert collect_sorted(neighbour_counts(Baskets.of(purchases_df))) == [
        (n, 99) for n in range(300)
    ]
    assert max(written_row_counts) == 300


def test_baskets_with_all_products_are_not_exploded_into_pairs(spark):
    # Exploding these two baskets into pairs would produce ten billion rows.
    all_products_df = spark.range(100_000).select(
        F.explode(F.lit(["all", "all again"])).alias("invoice_no"),
        F.col("id").alias("product_key"),
    )
    baskets = Baskets.of(
        all_products_df.union(spark.createDataFrame([("few", 1), ("few", 2)]))
    )
    assert collect_sorted(frequent_pairs(baskets, 3)) == [(1, 2, 3)]
    assert collect_sorted(neighbour_counts(baskets).groupBy("neighbours").count()) == [
        (99_999, 100_000)
    ]


def test_identity_groups_match_transitively_but_not_on_placeholders_or_non_ascii_case(
    spark,
):
    products = [
        ("a1", "mug"),
        ("A1", "cup"),
        ("Z9", "cup"),
        ("Z9", "cup"),
        ("é1", None),
        ("É1", None),
    ]
    raw_df = create_raw_lines(
        spark,
        *({"stock_code": code, "description": name} for code, name in products),
        {"stock_code": "é1", "description": "mug", "unit_price": "0"},
    )
    assert collect_sorted(identity_groups(clean_lines(raw_df))) == [
        ("A1", "A1", 3, 4),
        ("Z9", "A1", 3, 4),
        ("a1", "A1", 3, 4),
        ("É1", "É1", 1, 1),
        ("é1", "é1", 1, 1),
    ]


def test_differently_worded_notes_form_one_theme(spark):
    # Synthetic notes: variants of two themes, plus notes that must not yield a proposed type.
    texts = [
        "soaked by the rain",
        "soaking box",
        "all soaked",
        "all soaked",
        "wrong labels",
    ]
    texts += [
        "label missing",
        "the label",
        "zebra",
        "??",
        None,
        "red mug",
        "damaged by rain",
    ]
    raw_df = create_raw_lines(
        spark, {}, *({"description": text, "unit_price": "0"} for text in texts)
    )
    themes_df = notes.note_themes(clean_lines(raw_df))
    assert collect_sorted(
        themes_df, "theme", "proposed_type", "distinct_notes", "line_count"
    ) == [
        (notes.NO_NOTE, None, 2, 2),
        (notes.PRODUCT_NAME, None, 1, 1),
        (notes.RARE, None, 1, 1),
        ("LABEL", "Label Missing", 3, 3),
        ("SOAK", "All Soaked", 3, 4),
    ]


def test_theme_totals_reconcile_with_unclassified_adjustments(spark, medium):
    themes = queries.warehouse_note_themes(spark, medium).collect()
    adjustments = query_duckdb(medium, build_sql("build_fact_inventory_adjustments"))
    quantities = [row[5] for row in adjustments if row[-1] == "Warehouse Adjustment"]
    assert sum(theme["line_count"] for theme in themes) == len(quantities)
    assert sum(
        theme["units_added"] - theme["units_removed"] for theme in themes
    ) == sum(quantities)
    proposals = [theme for theme in themes if theme["proposed_type"]]
    assert len(proposals) >= 5
    assert all(theme["theme"] in theme["typical_note"] for theme in proposals)


def test_themes_tolerate_priced_lines_and_group_misspellings(spark):
    # Synthetic notes with intentional misspellings.
    texts = ["wet boxes"] * 50 + ["crushed", "crushed", "crshd", "crusshed"]
    texts += ["dmgd", "dmgd", "dammaged", "damged"]
    note_lines = ({"description": text, "unit_price": "0"} for text in texts)
    priced_lines = [{"description": "wet boxes"}] * 3
    themes_df = notes.note_themes(
        clean_lines(create_raw_lines(spark, *priced_lines, *note_lines))
    )
    assert collect_sorted(themes_df, "proposed_type", "is_new_type", "line_count") == [
        ("Crushed", True, 4),
        ("Damaged", False, 4),
        ("Wet Boxes", True, 50),
    ]


def test_pair_and_neighbour_counts_are_exact_with_many_large_baskets(
    spark, monkeypatch
):
    monkeypatch.setattr(basket_module, "BLOCK_SIZE", 5)
    rng = random.Random(2)
    transactions = [
        sorted(rng.sample(range(400), rng.randint(6, 30))) for _ in range(200)
    ]
    transactions += generate_baskets()
    rows = [
        (str(n), product) for n, basket in enumerate(transactions) for product in basket
    ]
    baskets = Baskets.of(
        spark.createDataFrame(rows, "invoice_no string, product_key bigint")
    )
    pair_counts = count_itemsets(transactions, 2)
    expected = [(*pair, count) for pair, count in pair_counts.items() if count >= 3]
    assert_same_rows(frequent_pairs(baskets, 3).collect(), expected)
    degrees = Counter(product for pair in pair_counts for product in pair)
    assert collect_sorted(neighbour_counts(baskets)) == sorted(
        {(n, degrees[n]) for _, n in rows}
    )
