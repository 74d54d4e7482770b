"""Tests for export audits, using synthetic lines and hand-calculated expected results."""

from datetime import datetime
from decimal import Decimal

from tests.shop import ABROAD, HOME, FakeWarehouse
from tests.support import (
    assert_same_rows,
    create_raw_lines,
    collect_sorted,
    override_spark_conf,
)
from tillhouse.quality import export_audit
from tillhouse.star.cleaning import clean_lines


def test_every_line_is_counted_on_exactly_one_route(spark):
    raw_df = create_raw_lines(
        spark,
        {},
        {"quantity": "4"},
        {"stock_code": "POST"},
        {"unit_price": "0"},
        {"stock_code": "B"},
        {"stock_code": "POST", "unit_price": "0"},
        {"unit_price": "-1"},
        {"quantity": "many"},
    )
    expected = [
        ("sale", 2, 6, 15, 1),
        ("fee", 1, 2, 5, 3),
        ("adjustment", 1, 2, 0, 4),
        ("sale_and_adjustment", 1, 2, 5, 5),
        ("fee_and_adjustment", 1, 2, 0, 6),
        ("dropped", 1, 2, -2, 7),
        ("rejected", 1, None, None, 8),
    ]
    assert_same_rows(export_audit.route_counts(raw_df).collect(), expected)


def test_profile_distinguishes_missing_from_padded_and_breaks_ties_by_value(spark):
    countries = [ABROAD, ABROAD, HOME, HOME, f"{HOME}\t", " NA", "NA", "", None]
    raw_df = create_raw_lines(
        spark, *({"country": name, "customer_id": "nan"} for name in countries)
    )
    profile = {
        row[0]: row[1:] for row in collect_sorted(export_audit.profile_columns(raw_df))
    }
    assert profile["country"] == (3, 6, 2, 4, 9, HOME, 2)
    assert profile["customer_id"] == (9, 0, 0, 0, None, None, None)


def test_detects_duplicates_after_cleaning(spark):
    raw_df = create_raw_lines(
        spark, {}, {"quantity": "3"}, {"customer_id": "420"}, {"stock_code": " A1"}
    )
    assert collect_sorted(export_audit.find_duplicate_lines(clean_lines(raw_df))) == [
        (1, 4, "1001", "A1", 3, 10)
    ]


def test_detects_header_conflicts_on_customer_country_or_date_but_not_time(spark):
    overrides_by_invoice = {
        "1": {"customer_id": None},
        "2": {"country": ABROAD},
        "3": {"invoice_date": "2/18/2023 0:00"},
        "4": {"invoice_date": "2/17/2023 23:59"},
    }
    lines = (
        {"invoice_no": n} | line
        for n, override in overrides_by_invoice.items()
        for line in ({}, override)
    )
    first_ts = datetime(2023, 2, 17, 9, 5)
    assert collect_sorted(
        export_audit.find_header_conflicts(clean_lines(create_raw_lines(spark, *lines)))
    ) == [
        ("1", 2, 2, 1, 1, first_ts, first_ts),
        ("2", 2, 1, 2, 1, first_ts, first_ts),
        ("3", 2, 1, 1, 2, first_ts, datetime(2023, 2, 18)),
    ]


def test_diffs_resent_invoice_by_product(spark):
    stored_sales = [
        {"product_key": key, "quantity": 2, "total_amount": 5} for key in (1, 2, 3)
    ]
    warehouse = FakeWarehouse(spark, [*stored_sales, {"invoice_no": "not sent again"}])
    resent_items = [("P1", "1"), ("P1", "1"), ("P2", "3"), ("P4", "2")]
    lines = (
        {"invoice_no": "1", "stock_code": code, "quantity": n}
        for code, n in resent_items
    )
    raw_df = create_raw_lines(spark, *lines, {"invoice_no": "new"})
    assert collect_sorted(export_audit.diff_resent_invoices(raw_df, warehouse)) == [
        ("1", "P1", 2, 2, 5, 5, "same"),
        ("1", "P2", 2, 3, 5, Decimal("7.50"), "changed"),
        ("1", "P3", 2, None, 5, None, "removed"),
        ("1", "P4", None, 2, None, 5, "added"),
    ]


def test_shuffles_full_rows_only_for_duplicate_candidates(spark):
    def count_full_rows_shuffled(node) -> int:
        children = node.children()
        child_total = sum(
            count_full_rows_shuffled(children.apply(n)) for n in range(children.size())
        )
        if (
            node.nodeName() == "Exchange"
            and "description" in node.schema().fieldNames()
        ):
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    unique_lines = ({"quantity": str(n)} for n in range(500))
    null_price_lines = [{"unit_price": None}] * 2
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        duplicates_df = export_audit.find_duplicate_lines(
            clean_lines(create_raw_lines(spark, *unique_lines, *null_price_lines))
        )
        assert collect_sorted(duplicates_df) == [(501, 502, "1001", "A1", 2, None)]
    assert (
        count_full_rows_shuffled(duplicates_df._jdf.queryExecution().executedPlan())
        == 1
    )
