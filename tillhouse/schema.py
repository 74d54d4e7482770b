"""Star schema definitions: types, constraints, keys and layout of five dimensions and three facts.

Writers, constraint checks and database DDL are all derived from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A column definition. `default` applies only when the column is absent from the input."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = True
    default: object = None
    refers_to: Table | None = None


@dataclass(frozen=True)
class Layout:
    """A storage layout partitioned by the month of `month_of`, a date key or timestamp column.

    Sorting gives each page a narrow min/max range, and Bloom filters cover the unsorted columns,
    so point lookups also skip most of the data within a partition.
    """

    month_of: str
    sorted_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table definition. In star schema tables, the first field is the primary key."""

    name: str
    fields: tuple[Field, ...]
    natural_key: str | None = None
    layout: Layout | None = None

    @classmethod
    def of(
        cls, name: str, types: dict[str, str], layout: Layout | None = None
    ) -> Table:
        """Define a table without constraints from its column names and types."""
        fields = tuple(
            Field(column, type_, required=False) for column, type_ in types.items()
        )
        return cls(name, fields, layout=layout)

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def unique_columns(self) -> list[str]:
        return [self.key, self.natural_key] if self.natural_key else [self.key]

    @property
    def dimensions(self) -> list[Table]:
        """The referenced tables. Each foreign key has the same name as the key it references."""
        return [field.refers_to for field in self.fields if field.refers_to]

    def __repr__(self) -> str:
        return f"Table({self.name})"


class TableSource(Protocol):
    """A source of warehouse tables, such as a published release, a draft or a data folder."""

    def read(self, table: Table) -> DataFrame: ...


PRICE = "decimal(10,2)"
AMOUNT = "decimal(12,2)"

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", "bigint"),
        Field("date", "date"),
        Field("day", "int"),
        Field("month", "int"),
        Field("quarter", "int"),
        Field("year", "int"),
        Field("day_of_week", "int"),
        Field("is_weekend", "boolean"),
    ),
)
DIM_TIME = Table(
    "dim_time",
    (
        Field("time_key", "int"),
        Field("hour", "int"),
        Field("minute", "int"),
        Field("time_of_day", "string", max_length=20),
    ),
)
DIM_COUNTRY = Table(
    "dim_country",
    (Field("country_key", "bigint"), Field("country_name", "string", max_length=100)),
    natural_key="country_name",
)
DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_key", "bigint"),
        Field("customer_id", "string", max_length=50),
        Field("country_name", "string", max_length=100, required=False),
    ),
    natural_key="customer_id",
)
DIM_PRODUCT = Table(
    "dim_product",
    (
        Field("product_key", "bigint"),
        Field("stock_code", "string", max_length=50),
        Field("description", "string", max_length=255),
        Field("is_physical", "boolean", default=True),
    ),
    natural_key="stock_code",
)

_INVOICE = Field("invoice_no", "string", max_length=50)
_CUSTOMER = Field("customer_key", "bigint", refers_to=DIM_CUSTOMER)
_PRODUCT = Field("product_key", "bigint", refers_to=DIM_PRODUCT)
_DATE = Field("date_key", "bigint", refers_to=DIM_DATE)
_TIME = Field("time_key", "int", refers_to=DIM_TIME)
_COUNTRY = Field("country_key", "bigint", refers_to=DIM_COUNTRY)
_QUANTITY = Field("quantity", "int")
_BILLED_LINE_FIELDS = (
    _INVOICE,
    _CUSTOMER,
    _PRODUCT,
    _DATE,
    _TIME,
    _COUNTRY,
    _QUANTITY,
    Field("unit_price", PRICE),
    Field("total_amount", AMOUNT),
)
_BILLED_LAYOUT = Layout(
    "date_key",
    ("date_key", "invoice_no"),
    ("invoice_no", "product_key", "customer_key"),
)

FACT_SALES = Table(
    "fact_sales",
    (
        Field("sales_key", "bigint"),
        *_BILLED_LINE_FIELDS,
        Field("is_cancelled", "boolean", default=False),
    ),
    layout=_BILLED_LAYOUT,
)
FACT_FEES = Table(
    "fact_invoice_fees",
    (
        Field("fee_key", "bigint"),
        *_BILLED_LINE_FIELDS,
        Field("fee_type", "string", max_length=50),
    ),
    layout=_BILLED_LAYOUT,
)
FACT_ADJUSTMENTS = Table(
    "fact_inventory_adjustments",
    (
        Field("adj_key", "bigint"),
        _INVOICE,
        _PRODUCT,
        _DATE,
        _TIME,
        _QUANTITY,
        Field("unit_price", PRICE, default=0),
        Field("total_amount", AMOUNT, default=0),
        Field("adjustment_type", "string", max_length=100),
    ),
    layout=Layout(
        "date_key", ("date_key", "invoice_no"), ("invoice_no", "product_key")
    ),
)

KEYED_DIMENSIONS = (DIM_COUNTRY, DIM_CUSTOMER, DIM_PRODUCT)
DIMENSIONS = (DIM_DATE, DIM_TIME, *KEYED_DIMENSIONS)
FACTS = (FACT_SALES, FACT_FEES, FACT_ADJUSTMENTS)
STAR_TABLES = (*DIMENSIONS, *FACTS)

MAX_LENGTH = {
    field.name: field.max_length
    for table in STAR_TABLES
    for field in table.fields
    if field.max_length
}
