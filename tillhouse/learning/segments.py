"""Customer segmentation: k-means on log-transformed, standardised recency, frequency and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.learning.training import cached_training_set
from tillhouse.operators.frames import literal_rows
from tillhouse.schema import Table

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
# One row per segment. Arrays hold one value per RFM measure; all rows share the scaling parameters.
SEGMENT_MODEL = Table.of(
    "segment_model",
    {
        "segment": "int",
        "centre": "array<double>",
        "means": "array<double>",
        "deviations": "array<double>",
    },
)


def fit_segments(customers: DataFrame, n_segments: int = 5, seed: int = 0) -> DataFrame:
    """Fit a `SEGMENT_MODEL` to customers' RFM measures. Segment 1 has the highest spend."""
    log_features = [_log_transform(name) for name in RFM_COLUMNS]
    count, means, stddevs = customers.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    centroids = []
    if count:
        examples = customers.select(
            "customer_key", _standardise_features(means, stddevs).alias("features")
        )
        with cached_training_set(examples) as training_set:
            model = KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.01).fit(
                training_set
            )
        centroids = sorted(
            (c.tolist() for c in model.clusterCenters()), key=lambda c: c[::-1]
        )
    rows = (
        {
            "segment": segment_id,
            "centre": centroid,
            "means": means,
            "deviations": stddevs,
        }
        for segment_id, centroid in enumerate(reversed(centroids), start=1)
    )
    return literal_rows(customers.sparkSession, SEGMENT_MODEL.ddl, rows)


def assign_segments(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `segment` with the nearest centroid, for either training or unseen customers."""
    segments = model.collect()
    if not segments:
        return customers.withColumn("segment", F.lit(None).cast("int"))

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )

    distances = (
        F.struct(
            squared_distance(row["centre"]).alias("distance"),
            F.lit(row["segment"]).alias("segment"),
        )
        for row in segments
    )
    return (
        customers.withColumn(
            "point",
            _standardise_features(segments[0]["means"], segments[0]["deviations"]),
        )
        .withColumn("segment", F.array_min(F.array(*distances))["segment"])
        .drop("point")
    )


def _log_transform(measure: str) -> Column:
    return F.log1p(F.greatest(F.col(measure).cast("double"), F.lit(0.0)))


def _standardise_features(means: list[float], stddevs: list[float]) -> Column:
    return F.array(
        *(
            (_log_transform(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(RFM_COLUMNS, means, stddevs)
        )
    )
