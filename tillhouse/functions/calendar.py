"""Date keys, month keys and time-of-day labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numbers import integer_divide

# Vietnamese dashboard labels for morning, midday/afternoon and evening/night.
MORNING = "Sáng"
AFTERNOON = "Trưa/Chiều"
NIGHT = "Tối/Đêm"


def year_month(moment: Column) -> Column:
    """Convert a date or local timestamp to a yyyymm integer."""
    return (F.year(moment) * 100 + F.month(moment)).cast("bigint")


def date_key(moment: Column) -> Column:
    """Convert a date or local timestamp to a yyyymmdd integer."""
    return year_month(moment) * 100 + F.dayofmonth(moment)


def to_month_key(key: Column) -> Column:
    """Convert a yyyymmdd date key to a yyyymm month key."""
    return integer_divide(key, 100)


def time_of_day(hour: Column) -> Column:
    """Return the time-of-day label for an hour."""
    return (
        F.when(hour.between(5, 11), MORNING)
        .when(hour.between(12, 17), AFTERNOON)
        .otherwise(NIGHT)
    )
