"""Tests for time, country and product reports, using synthetic sales and hand-computed results."""

from datetime import date
from decimal import Decimal

from tests.shop import ABROAD, HOME, RETURN_OVERRIDES, DEFAULT_SALE, FakeWarehouse
from tests.support import assert_same_rows, create_raw_lines, collect_sorted
from tillhouse.functions.calendar import AFTERNOON, MORNING, NIGHT
from tillhouse.reports import customers, products, sales
from tillhouse.schema import DIM_CUSTOMER, DIM_PRODUCT
from tillhouse.star.cleaning import clean_lines

BAD_DEBT = {"product_key": 9, "stock_code": "B", "is_physical": True}


def make_sale(day: int, amount: int = 1, **overrides) -> dict:
    return {"date_key": day, "total_amount": amount} | overrides


def test_monthly_sales_subtract_returns_and_round_each_line(spark):
    half_cent_line = {"unit_price": "0.0025"}
    raw_df = create_raw_lines(
        spark,
        {},
        half_cent_line,
        half_cent_line,
        {"invoice_no": "C7", "quantity": "-1"},
        {"stock_code": "POST"},
        {"unit_price": "0"},
        {"invoice_date": "3/15/2023 9:05"},
        {"country": ABROAD},
    )
    assert collect_sorted(sales.monthly_by_country(clean_lines(raw_df))) == [
        (HOME, 2023, 2, 4, 1, Decimal("2.52")),
        (HOME, 2023, 3, 1, 0, 5),
        (ABROAD, 2023, 2, 1, 0, 5),
    ]


def test_rollup_counts_distinct_invoices_across_months_and_countries(spark):
    warehouse = FakeWarehouse(
        spark,
        [
            make_sale(0, 10),
            make_sale(31, 20, country_key=2),
            RETURN_OVERRIDES | make_sale(90, -4),
        ],
    )
    rows = collect_sorted(sales.calendar_rollup(warehouse))
    assert [row[:4] + row[5:] for row in rows if row[4] is None] == [
        ("all", None, None, None, 3, 2, 30, -4, 26),
        ("month", 2022, 1, 1, 1, 1, 10, 0, 10),
        ("month", 2022, 1, 2, 1, 1, 20, 0, 20),
        ("month", 2022, 2, 4, 1, 1, 0, -4, -4),
        ("quarter", 2022, 1, None, 2, 1, 30, 0, 30),
        ("quarter", 2022, 2, None, 1, 1, 0, -4, -4),
        ("year", 2022, None, None, 3, 2, 30, -4, 26),
    ]
    assert ("all", None, None, None, HOME, 2, 2, 10, -4, 6) in rows
    assert len(rows) == 7 + 6 + 4


def test_daily_trend_fills_gaps_resets_ytd_and_lags_52_weeks(spark):
    warehouse = FakeWarehouse(
        spark,
        [make_sale(0, 5), make_sale(6, 7), make_sale(364, 11), make_sale(365, 13)],
        days=366,
    )
    rows = collect_sorted(sales.daily_trend(warehouse))
    domestic_rows = [row[2:] for row in rows if row[0] == HOME]
    assert [domestic_rows[day] for day in (6, 7, 363, 364, 365)] == [
        (7, 12, 12, None),
        (0, 7, 12, None),
        (0, 0, 12, None),
        (11, 11, 23, 5),
        (13, 24, 13, 0),
    ]
    assert [row[2] for row in rows if row[0] == ABROAD] == [0] * 366


def test_day_parts_split_at_hour_boundaries_and_averages_include_days_without_sales(
    spark,
):
    saturday_sales = [
        make_sale(0, 3, time_key=hour) for hour in (4, 5, 11, 12, 17, 18, 23)
    ]
    warehouse = FakeWarehouse(
        spark,
        [
            *saturday_sales,
            make_sale(7, 6, invoice_no="2"),
            make_sale(2, 8),
            RETURN_OVERRIDES,
        ],
        days=15,
    )
    expected = [
        (1, MORNING, 1, 1, 8, 4.0),
        (6, MORNING, 2, 3, 12, 4.0),
        (6, AFTERNOON, 1, 2, 6, 2.0),
        (6, NIGHT, 1, 3, 9, 3.0),
    ]
    assert_same_rows(sales.by_weekday_and_day_part(warehouse).collect(), expected)


def test_top_products_are_net_of_returns_and_break_ties_by_stock_code(spark):
    amounts = {1: 50, 2: 20, 3: 20, 4: 30, 9: 99}
    january_sales = [
        make_sale(0, amount, product_key=key) for key, amount in amounts.items()
    ]
    warehouse = FakeWarehouse(
        spark,
        [
            *january_sales,
            RETURN_OVERRIDES | make_sale(30, -45),
            make_sale(31, 2),
            make_sale(0, 3, country_key=2),
        ],
    )
    warehouse.rows[DIM_PRODUCT].append(BAD_DEBT)
    columns = ("country_name", "month", "place", "stock_code", "net_amount")
    assert collect_sorted(sales.top_products(warehouse, places=2), *columns) == [
        (HOME, 1, 1, "P4", 30),
        (HOME, 1, 2, "P2", 20),
        (HOME, 2, 1, "P1", 2),
        (ABROAD, 1, 1, "P1", 3),
    ]


def test_revenue_bridge_counts_bad_debt_once_and_includes_empty_months(spark):
    fee_amounts = {"Shipping": 9, "Discount": -5, "Sample": -2, "Financial Fee": -1}
    fees = [
        make_sale(0, amount, fee_type=fee_type)
        for fee_type, amount in fee_amounts.items()
    ]
    bad_debt = make_sale(3, 30, product_key=9)
    warehouse = FakeWarehouse(
        spark,
        [make_sale(0, 100), RETURN_OVERRIDES | make_sale(30, -20), bad_debt],
        fees,
        [bad_debt],
        days=32,
    )
    warehouse.rows[DIM_PRODUCT].append(BAD_DEBT)
    assert collect_sorted(sales.revenue_bridge(warehouse)) == [
        (2022, 1, 100, -20, 9, -5, -2, -1, 30, 111),
        (2022, 2, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_cross_border_flag_requires_known_customer_country(spark):
    known_customer = {"customer_key": 20}
    foreign_sales = [
        make_sale(0, 4, country_key=2, invoice_no=invoice_no) | known_customer
        for invoice_no in "223"
    ]
    warehouse = FakeWarehouse(
        spark,
        [
            make_sale(0, 5) | known_customer,
            *foreign_sales,
            make_sale(0, 7),
            make_sale(0, 99, customer_key=-1),
        ],
    )
    warehouse.rows[DIM_CUSTOMER].append(
        known_customer | {"customer_id": "20", "country_name": HOME}
    )
    assert collect_sorted(sales.cross_border(warehouse)) == [
        (HOME, HOME, False, 1, 1, 5),
        (HOME, ABROAD, True, 1, 2, 12),
        ("nan", HOME, None, 1, 1, 7),
    ]


def test_cohorts_start_at_first_purchase_and_include_months_without_buyers(spark):
    purchase_values = [
        (1, 0, 10),
        (1, 5, 1),
        (2, 30, 20),
        (1, 60, 5),
        (3, 31, 7),
        (-1, 0, 99),
    ]
    purchases = [
        make_sale(day, amount, customer_key=key) for key, day, amount in purchase_values
    ]
    returns = [
        RETURN_OVERRIDES | {"customer_key": 3},
        RETURN_OVERRIDES | {"customer_key": 2, "date_key": 40},
    ]
    assert collect_sorted(
        customers.cohort_retention(FakeWarehouse(spark, purchases + returns, days=70))
    ) == [
        (date(2022, 1, 1), 0, 2, 2, 1.0, 31),
        (date(2022, 1, 1), 1, 2, 0, 0.0, 0),
        (date(2022, 1, 1), 2, 2, 1, 0.5, 5),
        (date(2022, 2, 1), 0, 1, 1, 1.0, 7),
        (date(2022, 2, 1), 1, 1, 0, 0.0, 0),
    ]


def test_price_history_uses_daily_mode_and_allows_recurring_prices(spark):
    prices_by_day = {0: (5, 5, 4), 3: (5,), 4: (7, 6), 9: (5,)}
    purchases = [
        make_sale(day, unit_price=price)
        for day, prices in prices_by_day.items()
        for price in prices
    ]
    warehouse = FakeWarehouse(
        spark, [*purchases, RETURN_OVERRIDES | {"date_key": 2, "unit_price": 9}]
    )
    assert collect_sorted(products.price_history(warehouse)) == [
        (1, 0, 3, 2, 5, None),
        (1, 4, 4, 1, 6, 5),
        (1, 9, 9, 1, 5, 6),
    ]


def test_stock_movements_reflect_sales_returns_and_adjustments(spark):
    adjustment_values = [(2, -4, "Lost"), (5, 20, "Found")]
    adjustments = [
        DEFAULT_SALE | make_sale(day, 0, quantity=qty, adjustment_type=reason)
        for day, qty, reason in adjustment_values
    ]
    sales_rows = [
        make_sale(0, quantity=10),
        RETURN_OVERRIDES | {"date_key": 2, "quantity": -3},
        make_sale(1, product_key=2),
    ]
    warehouse = FakeWarehouse(
        spark, [*sales_rows, make_sale(0, product_key=9)], adjustments=adjustments
    )
    warehouse.rows[DIM_PRODUCT].append(BAD_DEBT)
    assert collect_sorted(products.stock_movements(warehouse)) == [
        (1, 0, 10, 0, 0, -10, -10),
        (1, 2, 0, 3, -4, -1, -11),
        (1, 5, 0, 0, 20, 20, 9),
        (2, 1, 1, 0, 0, -1, -1),
    ]
