"""Individual warehouse load steps that run against a data folder.

Steps that write data publish to the store at `output` (a temporary store by default) and return
the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schema import (
    DIM_COUNTRY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_TIME,
    FACT_ADJUSTMENTS,
    FACT_FEES,
    FACT_SALES,
    Table,
)
from tillhouse.sources.data_folder import DataFolder
from tillhouse.sources.scratch import materialized
from tillhouse.sources.store import Store
from tillhouse.star import cleaning, dimensions, facts, members
from tillhouse.star.appends import plan_appends


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's valid lines, typed and normalised, with their amounts."""
    return cleaning.clean_lines(DataFolder(spark, data_dir).invoice_lines())


def quarantine_invoice_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid lines and return their rejection reasons and offending values."""
    parsed_df = cleaning.parse_lines(DataFolder(spark, data_dir).invoice_lines())
    release = Store.at(spark, output).publish(
        {cleaning.QUARANTINE: cleaning.rejected(parsed_df)}
    )
    return cleaning.get_rejected_values(release.read(cleaning.QUARANTINE))


def parse_invoice_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's parsed timestamp, its source format, and whether that is ambiguous."""
    return cleaning.explain_timestamps(DataFolder(spark, data_dir).invoice_lines())


def build_dim_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the date dimension, covering the export's date range without gaps."""
    return _build_dimension(spark, data_dir, output, DIM_DATE)


def build_dim_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the time dimension and return it with the line count for each hour."""
    hours_df = (
        Store.at(spark, output).publish({DIM_TIME: members.hours(spark)}).read(DIM_TIME)
    )
    lines_df = clean_invoice_lines(spark, data_dir)
    counts_df = lines_df.groupBy(F.hour("invoice_ts").alias("time_key")).agg(
        F.count("*").alias("line_count")
    )
    return hours_df.join(counts_df, "time_key", "left").fillna(0, ["line_count"])


def build_dim_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the country dimension, assigning surrogate keys in order of first appearance."""
    return _build_dimension(spark, data_dir, output, DIM_COUNTRY)


def build_dim_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the customer dimension with first-seen countries, keyed in lexicographic ID order."""
    return _build_dimension(spark, data_dir, output, DIM_CUSTOMER)


def build_dim_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the product dimension with canonical descriptions, keyed in stock code order."""
    return _build_dimension(spark, data_dir, output, DIM_PRODUCT)


def map_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each valid line's keys in the stored dimensions; unknown members get null keys."""
    folder = DataFolder(spark, data_dir)
    lines_df = cleaning.clean_lines(folder.invoice_lines())
    # A sample is enough to detect hot keys and avoids parsing the full export to find them.
    sample_df = cleaning.clean_lines(
        folder.read(cleaning.RAW_LINES).sample(0.05, seed=1)
    )
    return facts.with_surrogate_keys(lines_df, folder, probe=sample_df).select(
        "src_row",
        "country_key",
        "customer_key",
        "product_key",
        "is_physical",
        "date_key",
        "time_key",
    )


def build_fact_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the sales fact table and publish it with the dimensions that supply its keys."""
    return _build_fact(spark, data_dir, output, FACT_SALES)


def build_fact_invoice_fees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the fee fact table and publish it with the dimensions that supply its keys."""
    return _build_fact(spark, data_dir, output, FACT_FEES)


def build_fact_inventory_adjustments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the adjustment fact table and publish it with the product dimension."""
    return _build_fact(spark, data_dir, output, FACT_ADJUSTMENTS)


def merge_dim_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extend the stored date dimension to cover the export's date range."""
    return _merge_dimension(spark, data_dir, output, DIM_DATE)


def merge_dim_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the export's new countries into the stored country dimension."""
    return _merge_dimension(spark, data_dir, output, DIM_COUNTRY)


def merge_dim_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the export's new customers into the stored customer dimension."""
    return _merge_dimension(spark, data_dir, output, DIM_CUSTOMER)


def merge_dim_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the export's new stock codes into the stored product dimension."""
    return _merge_dimension(spark, data_dir, output, DIM_PRODUCT)


def upsert_product_descriptions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the stored products, inserting new codes and overwriting outdated descriptions."""
    draft = DataFolder(spark, data_dir).restore(output, [DIM_PRODUCT]).draft()
    dimensions.upsert_products(draft, clean_invoice_lines(spark, data_dir))
    updated_df = draft.publish().read(DIM_PRODUCT)
    return dimensions.classify_product_changes(draft.base.read(DIM_PRODUCT), updated_df)


def _build_dimension(
    spark: SparkSession, data_dir: str, output: str | None, dimension: Table
) -> DataFrame:
    lines_df = clean_invoice_lines(spark, data_dir)
    draft = Store.at(spark, output).draft()
    draft.clear(dimension)
    dimensions.extend_dimensions(draft, [dimension], lines_df)
    return draft.publish().read(dimension)


def _merge_dimension(
    spark: SparkSession, data_dir: str, output: str | None, dimension: Table
) -> DataFrame:
    lines_df = clean_invoice_lines(spark, data_dir)
    draft = DataFolder(spark, data_dir).restore(output, [dimension]).draft()
    dimensions.extend_dimensions(draft, [dimension], lines_df)
    updated_df = draft.publish().read(dimension)
    return dimensions.flag_new_members(
        draft.base.read(dimension), updated_df, dimension
    )


def _build_fact(
    spark: SparkSession, data_dir: str, output: str | None, fact: Table
) -> DataFrame:
    keyed_dimensions = [
        dimension for dimension in fact.dimensions if dimension.natural_key
    ]
    with materialized(clean_invoice_lines(spark, data_dir), compact=True) as lines_df:
        draft = Store.at(spark, output).draft()
        for table in (*keyed_dimensions, fact):
            draft.clear(table)
        dimensions.extend_dimensions(draft, keyed_dimensions, lines_df)
        plan_appends(lines_df, {fact: facts.route(lines_df, fact)})[fact].write(draft)
    return draft.publish().read(fact)
