"""Edge-case test data: ties, boundary values, orphaned keys, hot keys and malformed text.

All data is synthetic, and the corrupted fields are intentional.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schema
from tillhouse.schema import Table
from tillhouse.sources import data_folder
from tillhouse.star.cleaning import RAW_LINES

EDGE_CASE_VALUES = {
    "invoice_no": [
        None,
        "",
        "NA",
        " C7",
        "c7",
        "7 ",
        " ",
        "9" * 50,
        "9" * 51,
        "😀" * 50,
    ],
    "stock_code": [
        None,
        "n/a",
        " ",
        " A1\t",
        "a1",
        "É1",
        "é1",
        "d",
        "X" * 50,
        "X" * 51,
    ],
    "description": [
        None,
        "NULL",
        " ",
        "unknown",
        "\x1fß\u3000",
        'a "b",\r\nc\n',
        "y" * 256,
    ],
    "quantity": [
        None,
        "+7.",
        "6.0",
        "6.5",
        "-.0",
        ".",
        "1e3",
        "٣",
        "2147483647",
        "-2147483648",
    ],
    "invoice_date": [
        None,
        "3/26/2023 1:30",
        "2023-10-29T01:30:59",
        "13/1/2023",
        "2/30/2023 8:00",
        "1/5/2023 24:00",
        "2023-1-05",
        "1/5/2023T9:00",
        " 2023-01-05 9:00\n",
        "12/31/1677",
    ],
    "unit_price": [
        None,
        " ",
        "0.00004",
        "0.00005",
        "-0",
        "£2",
        "99999999.99494",
        "99999999.99495",
    ],
    "customer_id": [
        None,
        "0420.7",
        "-0.5",
        "-1.9",
        "+.5",
        "guest",
        " ",
        "9" * 14,
        "1" + "0" * 14,
    ],
    "country": [
        None,
        "nan",
        "  ",
        "tessmark",
        "Österholt ",
        "～",
        "😀",
        "Z" * 100,
        "Z" * 101,
    ],
}
PRODUCT_CODES = ["A1", "A2", "A3", "A4", "B", "D", "POST", "m", "S", "OLD"]
NOTES = [
    "damaged, lost",
    "foundation",
    "Check",
    "destroyed",
    "wet box",
    "boxes wet",
    "mug",
    "tray",
]
# A 400-day range with two missing dates, spanning a leap day and two year boundaries.
DAYS = [date(2019, 12, 10) + timedelta(n) for n in range(400) if n not in (30, 370)]


def write_table(folder: Path, table: Table, rows: list[dict]) -> None:
    name = data_folder.SNAPSHOT_FILES.get(table, table.name)
    arrow_schema = to_arrow_schema(StructType.fromDDL(table.ddl))
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), folder / f"{name}.parquet")


def _to_date_key(day: date) -> int:
    return int(f"{day:%Y%m%d}")


def _generate_raw_line(rng: random.Random) -> dict:
    day = date(2023, 1, 30) + timedelta(rng.choice([0, 1, 29, 30, 31, 60, 61]))
    line = {
        "invoice_no": rng.choice(["7", "7", "C7", "C8", str(rng.randrange(30, 60))]),
        "stock_code": rng.choice(
            [*PRODUCT_CODES[:-1], "A1", "A1", f"N{rng.randrange(25)}"]
        ),
        "description": rng.choice([*NOTES, f"name {rng.randrange(40)}"]),
        "quantity": str(rng.choice([-9, -2, 0, 1, 3, 12])),
        "invoice_date": f"{day.month}/{day.day}/{day.year} {rng.choice([4, 5, 12, 18])}:00",
        "unit_price": rng.choice(["2.5", "2.50", "1.005", "0.001", "0", "-3.335"]),
        "customer_id": rng.choice(
            [None, "66", "66.0", "99", "100", str(rng.randrange(20))]
        ),
        "country": rng.choice(["Tessmark", "Tessmark", "Valdérie", "Zemblania"]),
    }
    if line["stock_code"].startswith("N"):
        line["description"] = f"article {rng.randrange(60)}"
    for field, values in EDGE_CASE_VALUES.items():
        if rng.random() < 0.08:
            line[field] = rng.choice(values)
    return line


def _generate_fact_rows(rng: random.Random, key_column: str, n_rows: int) -> list[dict]:
    hot_date_keys = [
        _to_date_key(DAYS[n]) for n in (0, 1, 29, 120, 210, 363, -91, -90, -29, -28, -1)
    ]
    rows = []
    for surrogate_key in rng.sample(range(1, 3 * n_rows), n_rows):
        quantity = rng.choice([-20, -3, -1, 0, 1, 1, 2, 5, 8])
        price = Decimal(rng.choice(["0", "0.40", "2.00", "2.00", "2.01", "10.00"]))
        invoice = rng.choice(
            ["1", "1", "C7", "free", *map(str, rng.sample(range(2, 40), 4))]
        )
        rows.append(
            {
                key_column: surrogate_key,
                "invoice_no": invoice,
                "customer_key": rng.choice([1, 2, 2, 2, rng.randrange(3, 12), 77]),
                "product_key": rng.choice(
                    [2, 2, 2, 4, 6, 8, 10, 14, 99, rng.randrange(100, 130)]
                ),
                "date_key": rng.choice(
                    [*hot_date_keys, *map(_to_date_key, rng.sample(DAYS, 6)), 20200109]
                ),
                "time_key": rng.choice([4, 5, 11, 12, 12, 17, 18, 24]),
                "country_key": rng.choice([2, 2, 3, 9, 55]),
                "quantity": quantity,
                "unit_price": price,
                "total_amount": quantity * price * (invoice != "free"),
            }
        )
    max_amount = Decimal("9999999999.99")
    rows[0] |= {
        "quantity": -(2**31),
        "total_amount": -max_amount,
        "invoice_no": "2",
        "product_key": 6,
    }
    rows[1] |= {
        "quantity": 2**31 - 1,
        "total_amount": max_amount,
        "invoice_no": "3",
        "product_key": 6,
    }
    return rows


def _generate_staged_sales(rng: random.Random) -> list[dict]:
    overrides = [{column: None} for column in schema.FACT_SALES.columns] + [
        {"invoice_no": "é" * 50},
        {"invoice_no": "é" * 51},
        {"quantity": 2**31},
        {"unit_price": Decimal("99999999.9949")},
        {"unit_price": Decimal("-99999999.995")},
        {"total_amount": Decimal("9999999999.995")},
        {"total_amount": Decimal("-0.005")},
    ]
    rows = [
        row | {"is_cancelled": False}
        for row in _generate_fact_rows(rng, "sales_key", 120)
    ]
    edge_case_rows = [row | override for row, override in zip(rows[2:], overrides * 2)]
    return rows[:2] + edge_case_rows + rows[2 + len(edge_case_rows) :] + [rows[-1]] * 30
