"""A fake warehouse small enough to calculate expected report results by hand."""

from datetime import date, timedelta

from tillhouse.operators.frames import literal_rows
from tillhouse.schema import (
    DIM_COUNTRY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ADJUSTMENTS,
    FACT_FEES,
    FACT_SALES,
    Table,
)

# A Saturday.
FIRST_DAY = date(2022, 1, 1)
HOME, ABROAD = "Tessmark", "Ulvia"
DEFAULT_SALE = {
    "invoice_no": "1",
    "customer_key": 1,
    "product_key": 1,
    "date_key": 0,
    "time_key": 9,
    "country_key": 1,
    "quantity": 1,
    "unit_price": 1,
    "total_amount": 1,
    "is_cancelled": False,
}
RETURN_OVERRIDES = {
    "invoice_no": "C1",
    "quantity": -1,
    "total_amount": -1,
    "is_cancelled": True,
}


class FakeWarehouse:
    """In-memory warehouse. Sales are keyed from 1 in input order; date keys are 0-based day offsets."""

    def __init__(self, spark, sales, fees=(), adjustments=(), days=200):
        self.spark = spark
        self.rows = {
            FACT_SALES: [
                DEFAULT_SALE | {"sales_key": key} | sale
                for key, sale in enumerate(sales, 1)
            ],
            FACT_FEES: fees,
            FACT_ADJUSTMENTS: adjustments,
            DIM_DATE: [_make_date_row(key) for key in range(days)],
            DIM_COUNTRY: [
                {"country_key": 1, "country_name": HOME},
                {"country_key": 2, "country_name": ABROAD},
            ],
            DIM_CUSTOMER: [
                {"customer_key": key, "customer_id": str(key)} for key in range(-1, 9)
            ],
            DIM_PRODUCT: [
                {"product_key": key, "stock_code": f"P{key}", "is_physical": True}
                for key in range(1, 6)
            ],
        }

    def read(self, table: Table):
        return literal_rows(self.spark, table.ddl, self.rows[table])


def _make_date_row(date_key: int) -> dict:
    day = FIRST_DAY + timedelta(date_key)
    return {
        "date_key": date_key,
        "date": day,
        "month": day.month,
        "quarter": (day.month + 2) // 3,
        "year": day.year,
        "day_of_week": day.isoweekday(),
    }
