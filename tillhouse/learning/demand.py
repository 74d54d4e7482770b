"""Weekly demand forecast per product, backtested on the last weeks of the calendar.

Most products' sales are too sparse for a per-product model, so the forecast is top-down: a single
regression over all products estimates each one's share of demand, and the much more stable
store-wide weekly total sets the level. Shares are weighted by the probability of any sale, which
lowers the absolute error at the cost of under-forecasting the slowest movers.
The more stable a product's demand, regardless of volume, the more weight its own recent mean gets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import integer_divide, sum_units
from tillhouse.learning.training import DECIMALS, cached_training_set, weighted_sum
from tillhouse.reports import inputs
from tillhouse.schema import TableSource
from tillhouse.sources.scratch import materialize

HORIZON_WEEKS = 4
WEEKS_PER_YEAR = 52
LOOKBACK_WEEKS = (4, 13, WEEKS_PER_YEAR)
# Training snapshot offsets, in weeks before the holdout period. Each is at least the horizon.
TRAINING_LAGS = (4, 8, 12, 16)
# An outlier week exceeds both this store-wide quantile and this multiple of the product's next best.
OUTLIER_QUANTILE = 0.995
OUTLIER_FACTOR = 2
# Coefficient of variation at which the recent mean and the regression get equal weight.
STABLE_DEMAND_VARIATION = 0.25
STABILITY_WINDOW_WEEKS = 13


def backtest(warehouse: TableSource) -> DataFrame:
    """Hold out the last four weeks and return forecast, actual and naive (last-week) units."""
    weekly_sales = materialize(
        inputs.purchases_with_age(warehouse)
        .groupBy("product_key", integer_divide(F.col("age"), 7).alias("weeks_ago"))
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("orders"))
    )
    history = weekly_sales.withColumn("weeks_ago", F.col("weeks_ago") - HORIZON_WEEKS)
    predicted = forecast(history.where(F.col("weeks_ago") >= 0))

    def units_in_week(weeks_ago: int) -> Column:
        return sum_units("units", F.col("weeks_ago") == weeks_ago)

    observed = history.groupBy("product_key").agg(
        units_in_week(0).alias("naive_units"),
        F.array(*(units_in_week(-1 - ahead) for ahead in range(HORIZON_WEEKS))).alias(
            "actual"
        ),
    )
    _, end_date = inputs.calendar_span(warehouse)
    return predicted.join(observed, "product_key").select(
        "product_key",
        F.date_add(F.lit(end_date), 1 + 7 * (F.col("ahead") - HORIZON_WEEKS)).alias(
            "week_start"
        ),
        F.get("actual", "ahead").alias("actual_units"),
        "naive_units",
        "forecast_units",
    )


def forecast(history: DataFrame) -> DataFrame:
    """Return `forecast_units` for each product and zero-based week `ahead`.

    `history` holds each product's `units` and `orders` by `weeks_ago`, where the latest week is 0.
    """
    history = materialize(_cap_outliers(history))
    weights = _fit_weights(_build_feature_snapshots(history, TRAINING_LAGS))
    sale_probability = 1 - F.exp(-HORIZON_WEEKS * F.col("orders_per_week"))
    rate = F.greatest(weighted_sum(weights), F.lit(0.0)) * sale_probability
    rates = materialize(
        _build_feature_snapshots(history, [0]).select("product_key", rate.alias("rate"))
    )
    total_rate = rates.agg(F.sum("rate")).first()[0] or 1.0
    levels = F.posexplode(F.lit(_forecast_weekly_totals(history))).alias(
        "ahead", "level"
    )
    top_down = F.col("level") * F.col("rate") / total_rate
    mean_weight = F.col("trust")
    units = F.round(
        mean_weight * F.col("mean") + (1 - mean_weight) * top_down, DECIMALS
    )
    product_weeks = rates.join(
        _compute_demand_stability(history), "product_key"
    ).select("*", levels)
    return product_weeks.select("product_key", "ahead", units.alias("forecast_units"))


def _cap_outliers(history: DataFrame) -> DataFrame:
    """Cap the units in each product's peak week if that week is an outlier."""
    by_units_desc = Window.partitionBy("product_key").orderBy(
        F.desc("units"), "weeks_ago"
    )
    threshold = history.agg(F.ceil(F.percentile("units", OUTLIER_QUANTILE))).first()[0]
    upper_bound = F.greatest(
        OUTLIER_FACTOR * F.lead("units").over(by_units_desc), F.lit(threshold)
    )
    peak_week_cap = F.when(F.row_number().over(by_units_desc) == 1, upper_bound)
    return history.withColumn("units", F.least("units", peak_week_cap))


def _compute_demand_stability(history: DataFrame) -> DataFrame:
    """Return each product's recent weekly `mean` and its weight `trust` (0 erratic, 1 constant)."""
    recent = F.when(
        F.col("weeks_ago") < STABILITY_WINDOW_WEEKS, F.col("units").cast("double")
    ).otherwise(0)
    mean = F.sum(recent) / STABILITY_WINDOW_WEEKS
    variance = F.greatest(
        F.sum(recent * recent) / STABILITY_WINDOW_WEEKS - mean * mean, F.lit(0.0)
    )
    reference_variance = (STABLE_DEMAND_VARIATION * mean) ** 2
    mean_weight = F.coalesce(
        F.try_divide(reference_variance, reference_variance + variance), F.lit(0.0)
    )
    return history.groupBy("product_key").agg(
        mean.alias("mean"), mean_weight.alias("trust")
    )


def _build_feature_snapshots(history: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Build each product's trailing weekly rates per lag, labelled with its rate over the horizon."""
    weeks_before_snapshot = F.col("weeks_ago") - F.col("lag")

    def weekly_rate(measure: str, start: int, weeks: int) -> Column:
        return (
            sum_units(measure, weeks_before_snapshot.between(start, start + weeks - 1))
            / weeks
        )

    rates = [
        weekly_rate(measure, 0, weeks)
        for measure in ("units", "orders")
        for weeks in LOOKBACK_WEEKS
    ]
    return (
        history.withColumn("lag", F.explode(F.lit(list(lags))))
        .groupBy("product_key", "lag")
        .agg(
            F.array(*rates).alias("features"),
            weekly_rate("units", -HORIZON_WEEKS, HORIZON_WEEKS).alias("label"),
            weekly_rate("orders", 0, WEEKS_PER_YEAR).alias("orders_per_week"),
            F.max(weeks_before_snapshot).alias("weeks_known"),
        )
        .where(F.col("weeks_known") >= 0)
    )


def _fit_weights(examples: DataFrame) -> list[float]:
    """Fit least-squares feature weights, falling back to equal weights without repeat sales."""
    with cached_training_set(
        examples.where(F.array_max("features") > 0)
    ) as training_set:
        if training_set.select(F.stddev_pop("label")).first()[0]:
            model = LinearRegression(fitIntercept=False, regParam=0.01).fit(
                training_set
            )
            if model.coefficients.toArray().max() > 0:
                return model.coefficients.toArray().tolist()
    return [1.0] * (2 * len(LOOKBACK_WEEKS))


def _forecast_weekly_totals(history: DataFrame) -> list[float]:
    """Forecast total weekly units as the mean of the trailing averages and the same week last year.

    An unweighted average of simple forecasts is hard to beat on a single short, noisy series.
    """
    last_year = history.where(F.col("weeks_ago") < WEEKS_PER_YEAR)
    totals = dict(last_year.groupBy("weeks_ago").agg(F.sum("units")).collect())
    series = [totals.get(week, 0) for week in range(max(totals, default=0) + 1)]
    trailing_averages = [
        sum(series[:weeks]) / len(series[:weeks]) for weeks in LOOKBACK_WEEKS
    ]
    levels = []
    for ahead in range(HORIZON_WEEKS):
        year_ago = WEEKS_PER_YEAR - 1 - ahead
        estimates = trailing_averages + series[year_ago : year_ago + 1]
        levels.append(sum(estimates) / len(estimates))
    return levels
