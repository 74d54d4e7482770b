"""Parsing of local invoice timestamps in mixed formats.

The standard formats, in priority order, are `yyyy-MM-dd`, `M/d/yyyy` and `d/M/yyyy`, optionally
followed by `H:mm` or `H:mm:ss`. No time zone conversion is applied, so timestamps within a
daylight saving transition are preserved.

Custom formats support `yyyy`, `yy` (1977 to 2076), `MMM` (Jan to Dec), `M`, `d`, `H`, `h`
(1 to 12), `m`, `s` and `a` (AM or PM). A doubled letter matches exactly two digits.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO = "iso"
MONTH_FIRST = "month_first"
DAY_FIRST = "day_first"

# Limit years to 1678-2261 for compatibility with tools that use nanosecond timestamps.
_YEAR_PATTERN = r"(?:2[01]\d\d|1[7-9]\d\d|167[89]|16[89]\d|22[0-5]\d|226[01])"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
_ISO_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d(?:[ T]{_TIME_PATTERN})?\z"
# If the first number is at most 12, any valid day-first date is also valid as month-first,
# which takes precedence. The first number alone therefore determines the format.
_MONTH_FIRST_PATTERN = rf"^(?:0?\d|1[0-2])/\d\d?/{_YEAR_PATTERN}(?: {_TIME_PATTERN})?\z"
_DAY_FIRST_PATTERN = rf"^(?:1[3-9]|[23]\d)/\d\d?/{_YEAR_PATTERN}(?: {_TIME_PATTERN})?\z"
_SLASH_DATE_PATTERN = r"^(\d+)/(\d+)/(\d+)"

TWO_DIGIT_YEAR_START = 1977
MONTH_NAMES = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_FORMAT_FIELDS = (
    {"yyyy": _YEAR_PATTERN, "yy": r"\d\d", "MMM": "|".join(MONTH_NAMES), "a": "AM|PM"}
    | {letter * width: rf"\d{{{width},2}}" for letter in "MdH" for width in (1, 2)}
    | {"h": "0?[1-9]|1[0-2]", "hh": "0[1-9]|1[0-2]"}
    | {"m": r"[0-5]?\d", "mm": r"[0-5]\d", "s": r"[0-5]?\d", "ss": r"[0-5]\d"}
)


def parse_timestamp(text: Column, custom_formats: Sequence[str] = ()) -> Column:
    """Parse a trimmed string to a timestamp, or null if invalid. The time defaults to midnight."""
    year_first_text = (
        F.when(
            text.rlike(_MONTH_FIRST_PATTERN),
            F.regexp_replace(text, _SLASH_DATE_PATTERN, "$3-$1-$2"),
        )
        .when(text.rlike(_ISO_PATTERN), text)
        .when(
            text.rlike(_DAY_FIRST_PATTERN),
            F.regexp_replace(text, _SLASH_DATE_PATTERN, "$3-$2-$1"),
        )
    )
    fallbacks = (_parse_with_format(text, pattern) for pattern in custom_formats)
    return F.coalesce(year_first_text.try_cast("timestamp_ntz"), *fallbacks)


def detect_format_index(text: Column, custom_formats: Sequence[str]) -> Column:
    """Return the index of the format `parse_timestamp` uses: 0 if standard, 1-based if custom."""
    candidates = [
        parse_timestamp(text),
        *(_parse_with_format(text, pattern) for pattern in custom_formats),
    ]
    return F.coalesce(
        *(
            F.when(timestamp.isNotNull(), index)
            for index, timestamp in enumerate(candidates)
        )
    )


def _parse_with_format(text: Column, pattern: str) -> Column:
    """Parse a timestamp in a custom format using a regex.

    Spark's built-in patterns map two-digit years to 2000 onwards and apply a time zone.
    """
    tokens = [match[0] for match in re.finditer(r"(.)\1*", pattern)]
    fields = [token for token in tokens if token in _FORMAT_FIELDS]
    group_indices = {token[0]: index for index, token in enumerate(fields, start=1)}
    if not set("yMd") <= set(group_indices) or ("h" in group_indices) != (
        "a" in group_indices
    ):
        raise ValueError(
            f"{pattern!r} needs a year, a month and a day, and 'a' together with 'h'"
        )
    regex_parts = (
        f"({_FORMAT_FIELDS[token]})" if token in fields else re.escape(token)
        for token in tokens
    )
    regex = rf"^{''.join(regex_parts)}\z"

    def extract_field(letter: str) -> Column:
        return (
            F.regexp_extract(text, regex, group_indices[letter])
            if letter in group_indices
            else F.lit("0")
        )

    year, month, day, hour, minute, second = (
        extract_field(letter).try_cast("int") for letter in "yMdHms"
    )
    if "yy" in fields:
        year = TWO_DIGIT_YEAR_START + F.pmod(year - TWO_DIGIT_YEAR_START, F.lit(100))
    if "MMM" in fields:
        month = F.find_in_set(extract_field("M"), F.lit(",".join(MONTH_NAMES)))
    if "h" in group_indices:
        hour = extract_field("h").try_cast("int") % 12 + F.when(
            extract_field("a") == "PM", 12
        ).otherwise(0)
    timestamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when(text.rlike(regex), timestamp)


def date_form(text: Column) -> Column:
    """Classify a valid timestamp string as ISO, day-first or month-first."""
    return (
        F.when(text.contains("-"), ISO)
        .when(text.rlike(_DAY_FIRST_PATTERN), DAY_FIRST)
        .otherwise(MONTH_FIRST)
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a local timestamp to the hour; `date_trunc` would apply the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(timestamp))
