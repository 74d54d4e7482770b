"""Null normalisation and whitespace trimming for raw export fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens written by spreadsheets, databases and C libraries.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace (highest code point U+3000), plus the separators U+001C to U+001F.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def null_if_missing(column_name: str) -> Column:
    """Replace values that exactly match a missing-value token with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return F.expr(f"CASE WHEN {column_name} NOT IN ({tokens}) THEN {column_name} END")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` alone removes only plain spaces."""
    # Skip the slow whitespace search when both ends are visible ASCII characters.
    last_byte = F.substring(text.cast("binary"), -1, 1).cast("string")
    is_trimmed = text.between("!", "~") & last_byte.between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))
