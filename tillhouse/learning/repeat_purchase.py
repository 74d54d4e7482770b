"""Repeat-purchase probability per customer, backtested on the last days of the calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_units
from tillhouse.learning.training import fit_classifier, probability
from tillhouse.reports import inputs
from tillhouse.schema import TableSource
from tillhouse.sources.scratch import materialize

HORIZON_DAYS = 90
# Training snapshot offsets, in days before the holdout period: two recent, one in the same season
# a year earlier. Each is at least the horizon, so every label is known before the holdout starts.
TRAINING_LAGS = (HORIZON_DAYS, 2 * HORIZON_DAYS, 365)

_FEATURES = (
    "days_silent",
    "days_known",
    "past_invoices",
    "invoices_in_year",
    "invoices_lately",
)


def backtest(warehouse: TableSource, model_path: str) -> DataFrame:
    """Train with the last 90 days held out, save the model, and score with the reloaded model.

    Returns each prior buyer's predicted `probability` and actual outcome, `bought_again`.
    """
    visits = materialize(_visits(warehouse))
    history = visits.where(F.col("age") >= HORIZON_DAYS)
    examples = _build_feature_snapshots(
        history, [HORIZON_DAYS + lag for lag in TRAINING_LAGS]
    ).select(
        "customer_key", "features", F.col("bought_again").cast("double").alias("label")
    )
    fit_classifier(examples, len(_FEATURES)).save(model_path)
    prediction = probability(LogisticRegressionModel.load(model_path))
    return _build_feature_snapshots(visits, [HORIZON_DAYS]).select(
        "customer_key", "past_invoices", "bought_again", prediction.alias("probability")
    )


def _visits(warehouse: TableSource) -> DataFrame:
    """Return one row per known customer and purchase day (`age`), counting its new `invoices`."""
    # The collected set is bounded by the calendar length and almost always has a single element.
    invoices = (
        inputs.purchases_with_age(warehouse)
        .groupBy("customer_key", "invoice_no")
        .agg(F.collect_set("age").alias("ages"))
    )
    purchase_days = (
        invoices.withColumn("age", F.explode("ages"))
        .groupBy("customer_key", "age")
        .agg(F.count_if(F.col("age") == F.array_max("ages")).alias("invoices"))
    )
    return inputs.filter_known_customers(purchase_days, warehouse)


def _build_feature_snapshots(
    visits: DataFrame, snapshot_ages: Sequence[int]
) -> DataFrame:
    """Build customer features as of the end of each snapshot day, with the subsequent outcome."""
    days_ago = F.col("age") - F.col("snapshot")
    is_past = days_ago >= 0
    return (
        visits.withColumn("snapshot", F.explode(F.lit(list(snapshot_ages))))
        .groupBy("customer_key", "snapshot")
        .agg(
            F.min(F.when(is_past, days_ago)).alias("days_silent"),
            F.max(days_ago).alias("days_known"),
            sum_units("invoices", is_past).alias("past_invoices"),
            sum_units("invoices", is_past & (days_ago < 365)).alias("invoices_in_year"),
            sum_units("invoices", is_past & (days_ago < HORIZON_DAYS)).alias(
                "invoices_lately"
            ),
            F.bool_or(days_ago.between(-HORIZON_DAYS, -1)).alias("bought_again"),
        )
        .where(F.isnotnull("days_silent"))
        .withColumn("features", F.array(*map(F.log1p, _FEATURES)))
    )
