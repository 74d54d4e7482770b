"""Parse and normalize raw invoice lines, and validate them against the warehouse schema.

Each line is validated independently, so this is a shuffle-free projection that also works on
streams. Duplicates are kept. Columns other than the eight raw fields, such as `src_row`, pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.functions.numbers import (
    DECIMAL_18_4,
    overflows,
    parse_decimal,
    parse_truncated_integer,
    parse_exact_integer,
)
from tillhouse.functions.rules import DEFAULT_RULES, BusinessRules
from tillhouse.functions.text import null_if_missing, strip
from tillhouse.functions.timestamps import (
    MONTH_FIRST,
    date_form,
    detect_format_index,
    parse_timestamp,
)
from tillhouse.operators.frames import with_pushdown_barrier
from tillhouse.schema import AMOUNT, MAX_LENGTH, PRICE, Table

MAX_QUANTITY = 2**31 - 1

RAW_FIELDS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)
RAW_TYPES = dict.fromkeys(RAW_FIELDS, "string")
CLEAN_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_ts": "timestamp_ntz",
    "unit_price": DECIMAL_18_4,
    "customer_id": "string",
    "country_name": "string",
}
CLEAN_FIELDS = tuple(CLEAN_TYPES)

RAW_LINES = Table.of("invoice_lines", {"src_row": "bigint"} | RAW_TYPES)
# Lines from CSV files also carry their source position; `record` holds a malformed line's raw text.
QUARANTINE = Table.of(
    "quarantined_lines",
    RAW_LINES.types
    | {
        "reason": "string",
        "source": "string",
        "record_no": "bigint",
        "record": "string",
    },
)


def parse_lines(raw: DataFrame, book: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Return all lines with their cleaned fields, `total_amount` and rejection `reason`.

    `reason` is null for accepted lines. For rejected lines it names the first invalid field, and
    the `raw` array holds the eight original values. A `reason` already set by the source takes
    precedence.
    """
    passthrough_columns = [
        column for column in raw.columns if column not in (*RAW_FIELDS, "reason")
    ]
    upstream_reason = ["reason"] if "reason" in raw.columns else []
    typed_df = _add_typed_columns(
        _trim_fields(raw.withColumn("raw", F.array(*RAW_FIELDS))), book
    )
    validated_df = typed_df.select(
        *passthrough_columns,
        "raw",
        F.coalesce(F.upper("description"), F.lit(rules.UNKNOWN_DESCRIPTION)).alias(
            "description"
        ),
        with_pushdown_barrier(
            invoice_no=F.col("invoice_no"),
            stock_code=F.col("stock_code"),
            quantity=F.col("units").try_cast("int"),
            invoice_ts=F.col("invoice_ts"),
            unit_price=F.col("price"),
            customer_id=F.coalesce(
                F.col("customer_no").cast("string"), F.lit(rules.ANONYMOUS_CUSTOMER)
            ),
            country_name=F.col("country"),
            total_amount=F.col("amount").try_cast(DECIMAL_18_4),
            reason=F.coalesce(*upstream_reason, _rejection_reason(book)),
        ),
    )
    raw_if_rejected = F.when(F.isnotnull("reason"), F.col("raw")).alias("raw")
    return validated_df.select(
        *passthrough_columns, *CLEAN_FIELDS, "total_amount", "reason", raw_if_rejected
    )


def _trim_fields(raw: DataFrame) -> DataFrame:
    """Convert missing values to null and trim every raw field except the invoice number."""
    normalized_df = raw.withColumns(
        {name: null_if_missing(name) for name in RAW_FIELDS}
    )
    # The description is not validated, so it stays outside the pushdown barriers and can be pruned.
    barrier_fields = [
        name for name in RAW_FIELDS if name not in ("invoice_no", "description")
    ]
    return normalized_df.withColumn("description", strip(F.col("description"))).select(
        *(column for column in raw.columns if column not in barrier_fields),
        with_pushdown_barrier(**{name: strip(F.col(name)) for name in barrier_fields}),
    )


def _add_typed_columns(trimmed_df: DataFrame, book: BusinessRules) -> DataFrame:
    """Fill in placeholder values and add typed columns, which are null where parsing fails."""
    typed_columns = {
        "stock_code": F.coalesce("stock_code", F.lit(rules.MISSING_NAME)),
        "country": F.coalesce("country", F.lit(rules.MISSING_NAME)),
        "invoice_ts": parse_timestamp(F.col("invoice_date"), book.date_formats),
        "units": parse_exact_integer(F.col("quantity")),
        "price": parse_decimal(F.col("unit_price")),
        "customer_no": parse_truncated_integer(F.col("customer_id")),
    }
    amount = F.col("units").try_cast("int") * F.col("price")
    return trimmed_df.withColumns(typed_columns).withColumn("amount", amount)


def _rejection_reason(book: BusinessRules) -> Column:
    """Return a line's first failed check, or null. Requires both trimmed and typed columns."""
    needs_price = (
        F.col("unit_price").isNotNull() | rules.is_service(book) | rules.is_bad_debt()
    )
    rejection_conditions = {
        "invoice_no": F.isnull("invoice_no")
        | (F.length("invoice_no") > MAX_LENGTH["invoice_no"]),
        "invoice_date": F.isnull("invoice_ts"),
        "quantity": F.isnull("units") | (F.abs("units") > MAX_QUANTITY),
        "unit_price": (F.isnull("price") & needs_price)
        | overflows(F.col("price"), PRICE),
        "total_amount": overflows(F.col("amount"), AMOUNT),
        "customer_id": F.isnull("customer_no") & F.isnotnull("customer_id"),
        "stock_code": F.length("stock_code") > MAX_LENGTH["stock_code"],
        "country": F.length("country") > MAX_LENGTH["country_name"],
    }
    return F.coalesce(
        *(
            F.when(condition, reason)
            for reason, condition in rejection_conditions.items()
        )
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the cleaned lines that passed validation."""
    return parsed_df.where(F.isnull("reason")).drop("reason", "raw")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw fields and rejection reason."""
    rejected_df = parsed_df.where(F.isnotnull("reason")).drop(
        *CLEAN_FIELDS, "total_amount"
    )
    raw_columns = {name: F.get("raw", index) for index, name in enumerate(RAW_FIELDS)}
    return rejected_df.withColumns(raw_columns).drop("raw")


def clean_lines(raw: DataFrame, book: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Clean a raw export and return only the accepted lines."""
    return filter_accepted(parse_lines(raw, book))


def get_rejected_values(rejected_df: DataFrame) -> DataFrame:
    """Return each rejected line's reason and invalid raw value (null for the derived amount)."""
    raw_value = F.coalesce(
        *(F.when(F.col("reason") == name, F.col(name)) for name in RAW_FIELDS)
    )
    return rejected_df.select("src_row", "reason", raw_value.alias("raw_value"))


def explain_timestamps(raw: DataFrame) -> DataFrame:
    """Report how each timestamp was parsed and whether its day/month order is ambiguous."""
    text = F.col("text")
    invoice_ts = F.col("invoice_ts")
    format_label = (
        F.when(text.isNull(), "missing")
        .when(invoice_ts.isNull(), "unreadable")
        .otherwise(date_form(text))
    )
    is_swappable = (F.dayofmonth(invoice_ts) <= 12) & (
        F.dayofmonth(invoice_ts) != F.month(invoice_ts)
    )
    return (
        raw.select("src_row", null_if_missing("invoice_date").alias("text"))
        .withColumn("text", strip(text))
        .withColumn("invoice_ts", parse_timestamp(text))
        .withColumn("date_form", format_label)
        .withColumn("is_ambiguous", (F.col("date_form") == MONTH_FIRST) & is_swappable)
        .drop("text")
    )


def explain_formats(raw: DataFrame, book: BusinessRules) -> DataFrame:
    """Report which configured date format matches each line and whether the line is accepted."""
    return parse_lines(raw.withColumn("date_text", F.col("invoice_date")), book).select(
        "src_row",
        "date_text",
        detect_format_index(strip(F.col("date_text")), book.date_formats).alias(
            "format_no"
        ),
        "invoice_ts",
        F.isnull("reason").alias("is_accepted"),
    )
