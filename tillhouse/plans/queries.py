"""End-to-end warehouse jobs that run on a data folder.

Each publishes to the store at `warehouse` (a temporary store by default) and returns a view of the
published data. Jobs that need an existing warehouse first restore the folder's snapshot there.
"""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.rules import (
    FEE_CODES,
    NOTE_KEYWORDS,
    DEFAULT_RULES,
    BusinessRules,
)
from tillhouse.operators.frames import union_all
from tillhouse.plans import lookups, purge, staged
from tillhouse.plans.replay import replay_quarantine
from tillhouse.plans.retention import anonymise_lapsed
from tillhouse.quality.rule_changes import find_reclassified_lines
from tillhouse.schema import DIMENSIONS, FACT_SALES, FACTS, Table
from tillhouse.sources import scratch
from tillhouse.sources.data_folder import SNAPSHOT_TABLES, STAGED_SALES, DataFolder
from tillhouse.sources.database import SETTINGS_PREFIX, Database, temporary_database
from tillhouse.sources.deliveries import unpack_deliveries
from tillhouse.sources.store import Store
from tillhouse.star import facts
from tillhouse.star.cleaning import RAW_LINES
from tillhouse.star.dimensions import get_max_key

# The default rules with alternative fee code spellings, samples as goods, and extra note keywords.
REVISED_RULES = BusinessRules(
    fee_codes={
        "Shipping": (*FEE_CODES["Shipping"], "post"),
        "Discount": (*FEE_CODES["Discount"], "d"),
        "Financial Fee": (*FEE_CODES["Financial Fee"], "Bank Charges"),
    },
    note_keywords={"FOUNDATION": "Donation"}
    | NOTE_KEYWORDS
    | {"DMGD": "Damaged", "CANNOT LOCATE": "Lost", "RECOUNT": "Stock Check"},
)


def _open_database(
    spark: SparkSession, url: str | None
) -> AbstractContextManager[Database]:
    has_url = url or spark.conf.get(SETTINGS_PREFIX + "url", None)
    return (
        nullcontext(Database.from_session(spark, url))
        if has_url
        else temporary_database(spark)
    )


def load_staged_sales(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append the staged sales that pass all constraints, and return each row's outcome."""
    folder = DataFolder(spark, data_dir)
    staged_df = folder.read(STAGED_SALES)
    store = folder.restore(warehouse, [*DIMENSIONS, FACT_SALES])
    report = staged.append_staged(store, FACT_SALES, staged_df)
    id_cols = ("sales_key", "invoice_no", "product_key")
    loaded_df = report.loaded.select(
        *id_cols,
        F.lit(staged.LOADED).alias("outcome"),
        F.col("unit_price").alias("loaded_price"),
        F.col("total_amount").alias("loaded_amount"),
    )
    return union_all([loaded_df, report.quarantined.select(*id_cols, "outcome")])


def purge_unused_members(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the purged dimensions, and return each member's reference counts and deletion flag."""
    draft = Store.at(spark, warehouse).draft()
    usage = purge.purge_members(draft, DataFolder(spark, data_dir))
    draft.publish()
    return usage


def fact_layout_invoice_lookup(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Cluster the stored fact tables, then fetch the invoices referenced in the raw export."""
    folder = DataFolder(spark, data_dir)
    raw_df = folder.read(RAW_LINES)
    return lookups.fetch_invoices(
        lookups.cluster_facts(Store.at(spark, warehouse), folder), raw_df
    )


def anonymise_lapsed_customers(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Anonymise customers with no activity in the last year, then return all sales and fees."""
    return anonymise_lapsed(DataFolder(spark, data_dir).restore(warehouse))
