"""Derive dimension members from cleaned lines, before surrogate keys are assigned.

Lines are first reduced with count and min, which are partially aggregated before the shuffle,
so hot keys such as the anonymous customer or the domestic market do not cause skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.functions.calendar import date_key, time_of_day
from tillhouse.functions.rules import DEFAULT_RULES, BusinessRules
from tillhouse.schema import MAX_LENGTH


def days(lines: DataFrame) -> DataFrame:
    """Return every date in the invoice date range with its calendar attributes; Monday is 1."""
    day = F.col("date")
    date_range_df = lines.agg(
        F.min("invoice_ts").cast("date").alias("first"),
        F.max("invoice_ts").cast("date").alias("last"),
    )
    return date_range_df.select(
        F.explode(F.sequence("first", "last")).alias("date")
    ).select(
        date_key(day).alias("date_key"),
        day,
        F.dayofmonth(day).alias("day"),
        F.month(day).alias("month"),
        F.quarter(day).alias("quarter"),
        F.year(day).alias("year"),
        (F.weekday(day) + 1).alias("day_of_week"),
        (F.weekday(day) >= 5).alias("is_weekend"),
    )


def hours(spark: SparkSession) -> DataFrame:
    """Return all 24 hours with their time-of-day labels."""
    hour = F.col("id").cast("int")
    return spark.range(24, numPartitions=1).select(
        hour.alias("time_key"),
        hour.alias("hour"),
        F.lit(0).alias("minute"),
        time_of_day(hour).alias("time_of_day"),
    )


def countries(lines: DataFrame) -> DataFrame:
    """Return each country with `first_row`, the source row where it first appears."""
    return lines.groupBy("country_name").agg(F.min("src_row").alias("first_row"))


def customers(lines: DataFrame) -> DataFrame:
    """Return each customer with the country from their first line in the source file."""
    return (
        lines.groupBy("customer_id", "country_name")
        .agg(F.min("src_row").alias("first_row"))
        .groupBy("customer_id")
        .agg(F.min_by("country_name", "first_row").alias("country_name"))
    )


def products(lines: DataFrame, book: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Return each stock code with its most frequent description, breaking ties by first occurrence.

    Every line is counted unless its description is unknown or exceeds the column's length limit.
    """
    description = F.col("description")
    is_valid = (description != rules.UNKNOWN_DESCRIPTION) & (
        F.length(description) <= MAX_LENGTH["description"]
    )
    counts_df = lines.groupBy(
        "stock_code", F.when(is_valid, description).alias("candidate")
    ).agg(F.count("*").alias("votes"), F.min("src_row").alias("first_row"))
    most_frequent = F.min_by(
        "candidate", F.struct(F.isnull("candidate"), -F.col("votes"), "first_row")
    )
    return (
        counts_df.groupBy("stock_code")
        .agg(
            F.coalesce(most_frequent, F.lit(rules.UNKNOWN_DESCRIPTION)).alias(
                "description"
            )
        )
        .withColumn("is_physical", ~rules.is_service(book))
    )
