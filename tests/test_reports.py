"""Tests comparing reports with hand-computed results and plain Python implementations."""

import random
from collections import Counter, defaultdict, deque
from datetime import date
from decimal import Decimal

from tests.shop import DEFAULT_SALE, FakeWarehouse
from tests.support import assert_same_rows, create_raw_lines, collect_sorted
from tillhouse.operators.frames import literal_rows
from tillhouse.quality.export_audit import find_swapped_dates
from tillhouse.quality.fact_rules import check_rules
from tillhouse.reports import customers, invoices, products
from tillhouse.schema import DIM_PRODUCT, FACT_ADJUSTMENTS


def test_returns_match_purchases_in_fifo_order(spark, as_if_large):
    rng, sales = random.Random(3), []
    for _ in range(400):
        quantity = rng.choice([-9, -4, -1, 1, 2, 3, 8])
        sales.append(
            {
                "customer_key": rng.choice([1, 1, 1, 1, 2, -1]),
                "date_key": rng.randrange(30),
                "quantity": quantity,
                "is_cancelled": quantity < 0,
            }
        )
    purchase_queues = defaultdict(deque)
    matches = Counter()
    for sales_key, sale in sorted(
        enumerate(sales, 1), key=lambda entry: entry[1]["date_key"]
    ):
        queue = purchase_queues[sale["customer_key"]]
        queue.extend([sales_key] * sale["quantity"])
        for _ in range(-sale["quantity"]):
            matches[
                sales_key, queue.popleft() if queue else None, sale["customer_key"], 1
            ] += 1
    expected = [(*match, units) for match, units in matches.items() if match[2] != -1]
    assert_same_rows(
        invoices.match_returns(FakeWarehouse(spark, sales)).collect(), expected
    )


def test_fee_allocation_assigns_leftover_cents_by_largest_remainder_then_lowest_key(
    spark,
):
    lines = (
        [("even", 5)] * 3 + [("odd", 1), ("odd", -2), ("odd", 4)] + [("free", 0)] * 2
    )
    fees = [
        ("even", "1.00"),
        ("odd", "0.20"),
        ("odd", "-0.30"),
        ("free", "0.03"),
        ("alone", "9"),
    ]
    warehouse = FakeWarehouse(
        spark,
        [
            {"invoice_no": invoice_no, "total_amount": amount}
            for invoice_no, amount in lines
        ]
        + [{}],
        [
            {"invoice_no": invoice_no, "total_amount": amount}
            for invoice_no, amount in fees
        ],
    )
    allocated_fees = [
        str(fee) for _, _, fee, _ in collect_sorted(invoices.allocate_fees(warehouse))
    ]
    assert allocated_fees == "0.34 0.33 0.33 -0.01 -0.03 -0.06 0.02 0.01 0.00".split()


def test_abc_classes_change_at_cumulative_share_thresholds(spark):
    amounts = {1: 80, 2: 15, 3: 5, 4: -7}
    warehouse = FakeWarehouse(
        spark,
        [{"product_key": key, "total_amount": net} for key, net in amounts.items()],
    )
    assert collect_sorted(
        products.abc_classes(warehouse), "place", "stock_code", "abc_class"
    ) == [
        (1, "P1", "A"),
        (2, "P2", "B"),
        (3, "P3", "C"),
        (4, "P5", "C"),
        (5, "P4", "C"),
    ]


def test_price_outlier_thresholds_are_inclusive_with_interpolated_median(spark):
    prices = ["0.50", "0.51", "2.00", "3.00", "12.49", "12.50"]
    low_volume_sales = [
        {"product_key": 2, "unit_price": price} for price in (1, 1, 1, 99)
    ]
    outliers_df = products.price_outliers(
        FakeWarehouse(spark, [{"unit_price": p} for p in prices] + low_volume_sales)
    )
    assert collect_sorted(
        outliers_df, "sales_key", "median_price", "direction", "excess_amount"
    ) == [
        (1, Decimal("2.5"), "low", -2),
        (6, Decimal("2.5"), "high", 10),
    ]


def test_equal_spend_gets_equal_rfm_scores(spark):
    spend = enumerate([10, 10, 10, 20, 30, 30, 40])
    warehouse = FakeWarehouse(
        spark, [{"customer_key": key, "total_amount": amount} for key, amount in spend]
    )
    scores = collect_sorted(
        customers.rfm_scores(warehouse), "customer_key", "m_score", "f_score"
    )
    assert [row[1:] for row in scores] == [
        (score, 1) for score in (1, 1, 1, 3, 3, 3, 5)
    ]


def test_customers_stay_active_for_30_days_and_count_as_reactivated_after_90(spark):
    purchases = [(1, 0), (1, 0), (1, 90), (2, 0), (2, 91), (-1, 0)]
    warehouse = FakeWarehouse(
        spark, [{"customer_key": key, "date_key": day} for key, day in purchases]
    )
    daily_counts = [
        row[1:] for row in collect_sorted(customers.rolling_active(warehouse))
    ]
    assert [daily_counts[day] for day in (0, 29, 30, 90, 91)] == [
        (2, 2, 2, 2, 0),
        (0, 2, 2, 0, 0),
        (0, 0, 2, 0, 0),
        (1, 1, 2, 0, 0),
        (1, 2, 2, 0, 1),
    ]


def test_each_fact_rule_flags_only_its_invalid_row(spark):
    def make_fact_rows(
        key_column: str, valid_row: dict, *overrides: dict
    ) -> list[dict]:
        return [
            DEFAULT_SALE | valid_row | {key_column: n} | override
            for n, override in enumerate([{}, *overrides], 1)
        ]

    wrong_amount = {"total_amount": 9}
    negative_price = {"unit_price": -1, "total_amount": -1}
    discount = {
        "product_key": 7,
        "fee_type": "Discount",
        "quantity": -1,
        "total_amount": -1,
    }
    loss = {"unit_price": 0, "total_amount": 0, "adjustment_type": "Lost"}
    positive_amount = {"quantity": 1, "unit_price": 1, "total_amount": 1}
    warehouse = FakeWarehouse(
        spark,
        [{}, wrong_amount, negative_price, {"product_key": 7}, {"is_cancelled": True}],
        make_fact_rows(
            "fee_key", discount, wrong_amount, {"fee_type": "Shipping"}, positive_amount
        ),
    )
    write_off = {"adjustment_type": "Bad Debt Write-off"}
    warehouse.rows[FACT_ADJUSTMENTS] = make_fact_rows(
        "adj_key", loss, wrong_amount, write_off, positive_amount
    )
    warehouse.rows[DIM_PRODUCT].append(
        {"product_key": 7, "stock_code": "D", "is_physical": False}
    )
    violations = collect_sorted(
        check_rules(warehouse), "table_name", "first_key", "rule", "violations"
    )
    assert [row[1:] for row in violations] == [
        (2, "amount_fits_price", 1),
        (3, "type_fits_code", 1),
        (4, "free_or_bad_debt", 1),
        (2, "amount_fits_price", 1),
        (3, "type_fits_code", 1),
        (4, "discount_not_positive", 1),
        (2, "amount_fits_price", 1),
        (3, "price_not_negative", 1),
        (4, "product_is_physical", 1),
        (5, "cancelled_as_numbered", 1),
    ]


def test_detects_swapped_day_and_month_without_flagging_valid_dates(spark):
    invoice_dates = ["4/30/2023", "5/1/2023", "2/5/2023", "5/3/2023", "1/9/2023"]
    swapped_df = find_swapped_dates(
        create_raw_lines(spark, *({"invoice_date": day} for day in invoice_dates))
    )
    assert collect_sorted(swapped_df) == [
        (3, date(2023, 2, 5), date(2023, 5, 2), date(2023, 4, 30))
    ]
