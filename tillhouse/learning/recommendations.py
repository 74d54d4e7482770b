"""Product recommendations per customer, backtested on the last days of the calendar.

Candidates are limited to a customer's past purchases and the overall best sellers, so cost scales
with purchases rather than with the customer-product cross join. They are ranked by a classifier
trained one horizon earlier on purchase frequency, recency and popularity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.learning.training import fit_classifier, probability
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.reports import inputs
from tillhouse.schema import TableSource
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

HORIZON_DAYS = 90


def backtest(warehouse: TableSource, top_k: int = 10) -> DataFrame:
    """Return recommendations as of 90 days ago; `is_hit` flags those the customer then bought."""
    purchases = inputs.purchases_with_age(warehouse).select(
        "customer_key", "product_key", "age"
    )
    known_customers = inputs.known_customers(warehouse).select("customer_key")
    events = materialize(
        lookup(purchases, known_customers, "customer_key", "left_semi")
    )
    history = events.where(F.col("age") >= HORIZON_DAYS)

    def fit_model():
        examples = _generate_candidates(history, 2 * HORIZON_DAYS, top_k).select(
            "customer_key",
            "product_key",
            "features",
            F.col("is_hit").cast("double").alias("label"),
        )
        return fit_classifier(examples, len(_feature_columns()))

    results = run_concurrently(
        events.sparkSession,
        {
            "model": fit_model,
            "offers": lambda: _generate_candidates(events, HORIZON_DAYS, top_k),
        },
    )
    # Spark also applies the rank limit before the shuffle, which reduces skew from wholesalers.
    by_score_desc = Window.partitionBy("customer_key").orderBy(
        F.desc("score"), "product_key"
    )
    return (
        results["offers"]
        .withColumn("score", probability(results["model"]))
        .withColumn("place", F.row_number().over(by_score_desc))
        .where(F.col("place") <= top_k)
        .select("customer_key", "place", "product_key", "score", "is_hit")
    )


def _generate_candidates(
    events: DataFrame, snapshot_age: int, n_best_sellers: int
) -> DataFrame:
    """Build candidate `features` as of `snapshot_age` days ago and flag purchases in the horizon."""
    days_ago = F.col("age") - snapshot_age
    interactions = materialize(
        events.groupBy("customer_key", "product_key").agg(
            F.count_if(days_ago >= 0).alias("times"),
            F.min(F.when(days_ago >= 0, days_ago)).alias("days_since"),
            F.bool_or(days_ago.between(-HORIZON_DAYS, -1)).alias("is_hit"),
        )
    )
    past_purchases = interactions.where(F.col("times") > 0)
    popularity = materialize(
        past_purchases.groupBy("product_key").agg(F.count("*").alias("buyers"))
    )
    best_sellers = popularity.orderBy(F.desc("buyers"), "product_key").take(
        n_best_sellers
    )
    best_seller_keys = F.lit([row["product_key"] for row in best_sellers]).cast(
        "array<bigint>"
    )
    customers = (
        past_purchases.select("customer_key")
        .distinct()
        .withColumn("is_leader", F.lit(True))
    )
    candidates = (
        union_all(
            [
                interactions,
                customers.withColumn("product_key", F.explode(best_seller_keys)),
            ]
        )
        .groupBy("customer_key", "product_key")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("times", "days_since", "is_hit", "is_leader")
            )
        )
        .fillna({"times": 0, "is_hit": False})
        .where((F.col("times") > 0) | F.col("is_leader"))
    )
    with_popularity = lookup(candidates, popularity, "product_key")
    return with_popularity.withColumn("features", F.array(*_feature_columns()))


def _feature_columns() -> list[Column]:
    is_reorder = (F.col("times") > 0).cast("double")
    recency_decay = F.coalesce(F.exp(-F.col("days_since") / HORIZON_DAYS), F.lit(0.0))
    return [is_reorder, F.log1p("times"), recency_decay, F.log("buyers")]
