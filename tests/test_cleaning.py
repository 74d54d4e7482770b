"""Tests for parsing individual raw fields. The malformed values are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_raw_lines, collect_sorted, override_spark_conf
from tillhouse.functions.timestamps import hour_start
from tillhouse.star import cleaning

PARSING_CASES = {
    ("invoice_no", "invoice_no"): {" C7 ": " C7 ", " ": " ", "😀" * 50: "😀" * 50},
    ("stock_code", "stock_code"): {"NA": "nan", " NA": "NA", "\xa0a1\t": "a1", " ": ""},
    ("country", "country_name"): {
        None: "nan",
        "\x1cA\tB\u3000": "A\tB",
        "\u200b": "\u200b",
    },
    ("description", "description"): {
        "": "UNKNOWN",
        "\n": "",
        " straße  é ": "STRASSE  É",
    },
    ("quantity", "quantity"): {
        "6.0": 6,
        " +7. ": 7,
        "-.00": 0,
        "0" * 30 + "2147483647": 2**31 - 1,
    },
    ("customer_id", "customer_id"): {
        "N/A": "-1",
        "0420.7": "420",
        "-0.9": "0",
        "-7.9": "-7",
        "99999999999999.99999": "99999999999999",
    },
    ("unit_price", "unit_price"): {
        "": None,
        ".5": Decimal("0.5"),
        "-0.00005": Decimal("-0.0001"),
        "0.00004" + "9" * 60: Decimal(0),
    },
    ("invoice_date", "invoice_ts"): {
        "1/2/2023": datetime(2023, 1, 2),
        "13/1/2023 08:00": datetime(2023, 1, 13, 8),
        "2/29/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2023-03-26T1:30": datetime(2023, 3, 26, 1, 30),
        "3/12/2023 2:30": datetime(2023, 3, 12, 2, 30),
        "1678-01-01": datetime(1678, 1, 1),
        "31/12/2261": datetime(2261, 12, 31),
    },
}
INVALID_VALUES = {
    "invoice_no": [None, "NULL", "1" * 50 + " "],
    "invoice_date": [
        None,
        "soon",
        "2/29/2023",
        "0/1/2023",
        "13/13/2023",
        "1/2/23",
        "2023-1-2",
        "1/2/2023T9:00",
        "1/2/2023  9:00",
        "1/2/2023 24:00",
        "1/2/2023 9:00:60",
        "2023-01-02 09:00:00Z",
        "1677-12-31",
        "2262-01-01",
    ],
    "quantity": [
        None,
        "two",
        "1e2",
        "1,000",
        "+",
        ".",
        "1." + "0" * 50 + "1",
        "-2147483648",
    ],
    "unit_price": [" ", "£2", "1.2.3", "1d", "Infinity", "99999999.99495", "9" * 60],
    "customer_id": [" ", "guest", "4 2", "1" + "0" * 14],
    "stock_code": ["x" * 51],
    "country": ["x" * 101],
}


@pytest.fixture(params=[("America/New_York", "true"), ("Asia/Kathmandu", "false")])
def any_session(spark, request):
    time_zone, ansi_enabled = request.param
    with override_spark_conf(
        spark,
        {
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.ansi.enabled": ansi_enabled,
        },
    ):
        yield spark


@pytest.mark.parametrize("field, cleaned", PARSING_CASES)
def test_parses_valid_values(any_session, field, cleaned):
    cases = PARSING_CASES[field, cleaned]
    cleaned_df = cleaning.clean_lines(
        create_raw_lines(any_session, *({field: text} for text in cases))
    )
    assert collect_sorted(cleaned_df, "src_row", cleaned) == list(
        enumerate(cases.values(), start=1)
    )


@pytest.mark.parametrize("field", INVALID_VALUES)
def test_rejected_values_preserve_raw_text(any_session, field):
    raw_df = create_raw_lines(
        any_session, *({field: text} for text in INVALID_VALUES[field])
    )
    parsed_df = cleaning.parse_lines(raw_df)
    expected = [
        (src_row, field, text)
        for src_row, text in enumerate(INVALID_VALUES[field], start=1)
    ]
    assert (
        collect_sorted(cleaning.get_rejected_values(cleaning.rejected(parsed_df)))
        == expected
    )


def test_cross_field_validation_sets_rejection_reason(spark):
    raw_df = create_raw_lines(
        spark,
        {"stock_code": " POST ", "unit_price": None},
        {"stock_code": "B", "unit_price": "NA"},
        {"stock_code": "post", "unit_price": None},
        {"quantity": "2000000000", "unit_price": "5"},
        {"quantity": "2000000000", "unit_price": "99999999"},
        {"quantity": "two", "invoice_date": "soon", "customer_id": "guest"},
    )
    reasons = [
        reason
        for _, reason in collect_sorted(
            cleaning.parse_lines(raw_df), "src_row", "reason"
        )
    ]
    assert reasons == ["unit_price"] * 2 + [None] + ["total_amount"] * 2 + [
        "invoice_date"
    ]


def test_only_swappable_month_first_dates_are_ambiguous(spark):
    texts = ["1/2/2023", "2/2/2023", "1/13/2023", "13/1/2023", "2023-01-02", "NA", " "]
    explained_df = cleaning.explain_timestamps(
        create_raw_lines(spark, *({"invoice_date": t} for t in texts))
    )
    assert [
        row[1:]
        for row in collect_sorted(explained_df, "src_row", "date_form", "is_ambiguous")
    ] == [
        ("month_first", True),
        ("month_first", False),
        ("month_first", False),
        ("day_first", False),
        ("iso", False),
        ("missing", False),
        ("unreadable", False),
    ]


def test_hour_truncation_uses_wall_clock_time(any_session):
    cleaned_df = cleaning.clean_lines(
        create_raw_lines(any_session, {"invoice_date": "3/12/2023 2:30:15"})
    )
    assert collect_sorted(cleaned_df.select(hour_start(F.col("invoice_ts")))) == [
        (datetime(2023, 3, 12, 2),)
    ]
