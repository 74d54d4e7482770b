"""Queries that train and evaluate the models on a data folder's warehouse snapshot.

Models are saved under `output`, which defaults to a temporary directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import demand, recommendations, repeat_purchase, segments
from tillhouse.reports.customers import rfm_measures
from tillhouse.sources.data_folder import DataFolder
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store


def customer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and publish a five-segment model, then use it to assign every known buyer a segment."""
    customers = materialize(rfm_measures(DataFolder(spark, data_dir)))
    table = segments.SEGMENT_MODEL
    release = Store.at(spark, output).publish({table: segments.fit_segments(customers)})
    return segments.assign_segments(customers, release.read(table))


def repeat_purchase_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the last 90 days."""
    model_dir = (
        Store.at(spark, output).root / "models" / f"repeat_purchase-{uuid.uuid4().hex}"
    )
    return repeat_purchase.backtest(DataFolder(spark, data_dir), model_dir.path)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top ten recommendations for the last 90 days, flagging purchases."""
    return recommendations.backtest(DataFolder(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast and actual units for the last four weeks."""
    return demand.backtest(DataFolder(spark, data_dir))
