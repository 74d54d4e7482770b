"""Pre-load audits that profile an export and preview how it would be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_units
from tillhouse.functions.text import null_if_missing, strip
from tillhouse.operators.frames import literal_rows, union_all
from tillhouse.operators.joins import lookup, split_by_bloom_filter
from tillhouse.operators.sequences import as_of_join
from tillhouse.schema import DIM_PRODUCT, FACT_SALES, Table, TableSource
from tillhouse.sources.scratch import materialize
from tillhouse.star.cleaning import (
    CLEAN_FIELDS,
    RAW_FIELDS,
    clean_lines,
    explain_timestamps,
    parse_lines,
)
from tillhouse.star.facts import sales_lines

PRECISE_TOTAL_TYPE = "decimal(38,4)"
ROUTES = (
    "sale",
    "fee",
    "adjustment",
    "sale_and_adjustment",
    "fee_and_adjustment",
    "dropped",
    "rejected",
)
ROUTE_AUDIT = Table.of(
    "route_audit",
    {
        "route": "string",
        "line_count": "bigint",
        "quantity_sum": "bigint",
        "amount_sum": PRECISE_TOTAL_TYPE,
        "first_src_row": "bigint",
    },
)


def route_counts(raw: DataFrame) -> DataFrame:
    """Count lines by the fact tables they are routed to; the counts reconcile with the export."""
    target_facts = F.concat_ws(
        "_and_",
        F.when(rules.is_sale(), "sale"),
        F.when(rules.is_service(), "fee"),
        F.when(rules.is_adjustment(), "adjustment"),
    )
    route = F.when(F.isnotnull("reason"), "rejected").otherwise(
        F.coalesce(F.nullif(target_facts, F.lit("")), F.lit("dropped"))
    )
    lines = parse_lines(raw).select(
        route.alias("route"), "src_row", "quantity", "total_amount"
    )
    placeholders = literal_rows(
        raw.sparkSession, "route string", ({"route": name} for name in ROUTES)
    )
    is_accepted = F.col("route") != "rejected"
    amount = F.coalesce(F.sum("total_amount"), F.lit(0)).cast(PRECISE_TOTAL_TYPE)
    return (
        union_all([lines, placeholders])
        .groupBy("route")
        .agg(
            F.count("src_row").alias("line_count"),
            F.when(is_accepted, sum_units("quantity")).alias("quantity_sum"),
            F.when(is_accepted, amount).alias("amount_sum"),
            F.min("src_row").alias("first_src_row"),
        )
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute exact missing, padded and distinct counts, max length and mode per raw column."""
    value, frequency = F.col("value"), F.col("copies")
    value_counts = (
        raw.select(*RAW_FIELDS)
        .unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("copies"))
        .withColumn("value", null_if_missing("value"))
    )
    labels = ({"column_name": name} for name in RAW_FIELDS)
    placeholders = literal_rows(raw.sparkSession, "column_name string", labels)
    is_present = value.isNotNull()
    return (
        union_all([value_counts, placeholders])
        .groupBy("column_name")
        .agg(
            sum_units(frequency, where=~is_present).alias("missing_count"),
            sum_units(frequency, where=is_present).alias("present_count"),
            sum_units(frequency, where=strip(value) != value).alias("padded_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            F.min_by(value, F.when(is_present, F.struct(-frequency, value))).alias(
                "top_value"
            ),
            F.max(F.when(is_present, frequency)).alias("top_count"),
        )
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Find groups of identical cleaned lines and the excess amount that the duplicates add.

    A line with a unique hash has no duplicate, so hashes are counted first. Only lines that may
    share a hash are shuffled and compared field by field.
    """
    hashed = materialize(lines, compact=True).withColumn(
        "hash", F.xxhash64(*CLEAN_FIELDS)
    )
    duplicate_hashes = hashed.groupBy("hash").count().where(F.col("count") > 1)
    candidates, _ = split_by_bloom_filter(hashed, duplicate_hashes, ["hash"])
    groups = candidates.groupBy(*CLEAN_FIELDS).agg(
        F.min("src_row").alias("first_src_row"),
        F.max("src_row").alias("last_src_row"),
        F.count("*").alias("copies"),
        F.max("total_amount").alias("amount"),
    )
    excess_count = (F.col("copies") - 1).cast("decimal(19,0)")
    return groups.where(F.col("copies") > 1).select(
        "first_src_row",
        "last_src_row",
        "invoice_no",
        "stock_code",
        "copies",
        (F.col("amount") * excess_count)
        .cast(PRECISE_TOTAL_TYPE)
        .alias("excess_amount"),
    )


def find_header_conflicts(lines: DataFrame) -> DataFrame:
    """Find invoices whose cleaned lines have conflicting customers, countries or dates."""
    day = F.col("invoice_ts").cast("date").alias("day")
    # Pre-aggregate to about one row per invoice, since multiple distinct counts expand the rows.
    headers = lines.groupBy("invoice_no", "customer_id", "country_name", day).agg(
        F.count("*").alias("line_count"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )
    invoices = headers.groupBy("invoice_no").agg(
        F.sum("line_count").alias("line_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("country_name").alias("countries"),
        F.count_distinct("day").alias("days"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return invoices.where(F.greatest("customers", "countries", "days") > 1)


def find_swapped_dates(raw: DataFrame, tolerance_days: int = 3) -> DataFrame:
    """Find ambiguous dates that were parsed month-first but are probably day-first.

    Exports are roughly chronological, so a line is flagged if swapping its day and month brings
    it within `tolerance_days` of the nearest preceding line with an unambiguous date.
    """
    day = F.col("date_as_read")
    neighbour_date = F.col("neighbour.date_as_read")
    parsed = materialize(
        explain_timestamps(raw).select(
            "src_row",
            "is_ambiguous",
            F.col("invoice_ts").cast("date").alias("date_as_read"),
        )
    )
    ambiguous = parsed.where("is_ambiguous").select("src_row", day)
    unambiguous = parsed.where(~F.col("is_ambiguous") & day.isNotNull()).select(
        "src_row", day
    )
    swapped = F.make_date(F.year(day), F.dayofmonth(day), F.month(day))
    return (
        as_of_join(ambiguous, unambiguous, [], ["src_row"], "neighbour")
        .where(F.abs(F.date_diff(swapped, neighbour_date)) <= tolerance_days)
        .select(
            "src_row",
            day,
            swapped.alias("likely_date"),
            neighbour_date.alias("neighbour_date"),
        )
    )


def diff_resent_invoices(raw: DataFrame, warehouse: TableSource) -> DataFrame:
    """Compare stored and incoming sales per product for the invoices that an export resends."""
    sales = warehouse.read(FACT_SALES)
    # Cleaning does not change invoice numbers, so only lines of stored invoices need parsing.
    resent = materialize(
        _distinct_invoices(raw).join(
            _distinct_invoices(sales), "invoice_no", "left_semi"
        )
    )
    lines = materialize(clean_lines(lookup(raw, resent, "invoice_no", "left_semi")))
    products = warehouse.read(DIM_PRODUCT).select("product_key", "stock_code")
    stored = lookup(sales, _distinct_invoices(lines), "invoice_no", "left_semi")
    old_totals = _product_totals(
        lookup(stored, products, "product_key", "inner", probe=sales), "old"
    )
    new_totals = _product_totals(sales_lines(lines), "new")

    is_unchanged = (F.col("old_quantity") == F.col("new_quantity")) & (
        F.col("old_amount") == F.col("new_amount")
    )
    change_type = (
        F.when(F.isnull("old_quantity"), "added")
        .when(F.isnull("new_quantity"), "removed")
        .when(is_unchanged, "same")
        .otherwise("changed")
    )
    return old_totals.join(new_totals, ["invoice_no", "stock_code"], "full").select(
        "invoice_no",
        "stock_code",
        "old_quantity",
        "new_quantity",
        "old_amount",
        "new_amount",
        change_type.alias("change_type"),
    )


def _distinct_invoices(df: DataFrame) -> DataFrame:
    return df.select("invoice_no").distinct()


def _product_totals(df: DataFrame, prefix: str) -> DataFrame:
    return df.groupBy("invoice_no", "stock_code").agg(
        F.sum("quantity").alias(f"{prefix}_quantity"),
        F.sum("total_amount").cast(MONEY_TOTAL_TYPE).alias(f"{prefix}_amount"),
    )
