"""Business rules: special stock codes, placeholder values and invoice line classification.

The predicates reference columns of cleaned lines or fact rows by name. Sale, fee and adjustment
are not mutually exclusive: a bad debt with a positive price is a sale and an adjustment, a free
service is a fee and an adjustment, and goods with a negative or null price are none of the three.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders for a missing customer, description, and stock code or country.
ANONYMOUS_CUSTOMER = "-1"
UNKNOWN_DESCRIPTION = "UNKNOWN"
MISSING_NAME = "nan"

# Stock codes for services rather than goods, grouped by fee type.
FEE_CODES = {
    "Shipping": ("POST", "DOT", "C2"),
    "Discount": ("D",),
    "Sample": ("S",),
    "Financial Fee": ("M", "m", "BANK CHARGES", "AMAZONFEE", "CRUK"),
}

# Adjustment type precedence: stock code, first listed keyword in the description, then default.
BAD_DEBT_CODE = "B"
BAD_DEBT_TYPE = "Bad Debt Write-off"
NOTE_KEYWORDS = {
    "DAMAGE": "Damaged",
    "LOST": "Lost",
    "FOUND": "Found",
    "DESTROYED": "Destroyed",
    "CHECK": "Stock Check",
}
OTHER_ADJUSTMENT_TYPE = "Warehouse Adjustment"


@dataclass(frozen=True)
class BusinessRules:
    """Configurable rules: service codes, note keywords in priority order, and custom date formats.

    Custom formats are tried in order when the standard formats fail; see `timestamps`.
    """

    fee_codes: Mapping[str, Sequence[str]] = field(default_factory=FEE_CODES.copy)
    note_keywords: Mapping[str, str] = field(default_factory=NOTE_KEYWORDS.copy)
    date_formats: Sequence[str] = ()

    @property
    def service_codes(self) -> list[str]:
        return [code for codes in self.fee_codes.values() for code in codes]


DEFAULT_RULES = BusinessRules()


def is_service(book: BusinessRules = DEFAULT_RULES) -> Column:
    """Check whether the line has a service code, which makes it a fee regardless of price."""
    return F.col("stock_code").isin(book.service_codes)


def is_bad_debt() -> Column:
    return F.col("stock_code") == BAD_DEBT_CODE


def is_priced() -> Column:
    return F.col("unit_price") > 0


def is_sale(book: BusinessRules = DEFAULT_RULES) -> Column:
    """Check whether the line is a sale or return of goods; may be null if the price is null."""
    return is_priced() & ~is_service(book)


def is_adjustment() -> Column:
    """Check for a zero-price stock movement or debt write-off; may be null if the price is null."""
    return (F.col("unit_price") == 0) | is_bad_debt()


def is_cancellation() -> Column:
    """Check whether the invoice number starts with uppercase 'C', regardless of quantity sign."""
    return F.col("invoice_no").startswith("C")


def is_purchase() -> Column:
    """Check whether a sales row is not cancelled and has a positive quantity."""
    return ~F.col("is_cancelled") & (F.col("quantity") > 0)


def is_return() -> Column:
    """Check whether a sales row is cancelled and has a negative quantity."""
    return F.col("is_cancelled") & (F.col("quantity") < 0)


def is_stocked() -> Column:
    """Check whether a product is an inventory item. Excludes bad debt, despite its physical flag."""
    return F.col("is_physical") & ~is_bad_debt()


def fee_type(book: BusinessRules = DEFAULT_RULES) -> Column:
    """Return the fee type for the line's stock code, or null for goods."""
    stock_code = F.col("stock_code")
    fee_cases = (
        F.when(stock_code.isin(*codes), type_name)
        for type_name, codes in book.fee_codes.items()
    )
    return F.coalesce(*fee_cases, F.lit(None).cast("string"))


def adjustment_type(book: BusinessRules = DEFAULT_RULES) -> Column:
    """Classify an adjustment by the line's stock code and its own uppercased description."""
    description = F.col("description")
    return F.coalesce(
        F.when(is_bad_debt(), BAD_DEBT_TYPE),
        *(
            F.when(description.contains(keyword), type_name)
            for keyword, type_name in book.note_keywords.items()
        ),
        F.lit(OTHER_ADJUSTMENT_TYPE),
    )


def billing_sign(book: BusinessRules = DEFAULT_RULES) -> Column:
    """Return -1 for a discount with a positive quantity, so it reduces the total; otherwise 1."""
    is_discount = F.col("stock_code").isin(*book.fee_codes.get("Discount", ()))
    return F.when(is_discount & (F.col("quantity") > 0), -1).otherwise(1)
