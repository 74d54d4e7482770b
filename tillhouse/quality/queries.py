"""Data quality checks and audits on a data folder.

The constraint checks log whether the candidate may be published and return their report. If
`strict`, a failed check raises `ConstraintViolationError` instead, which stops a scheduled job.
Call `tillhouse.quality.constraints` directly to branch on the `CheckResult`.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import ConstraintViolationError
from tillhouse.quality import constraints, export_audit, fact_rules
from tillhouse.quality.constraints import CheckResult
from tillhouse.schema import DIM_PRODUCT, FACT_SALES, FACTS, Table
from tillhouse.sources.data_folder import (
    SNAPSHOT_TABLES,
    STAGED_PRODUCTS,
    STAGED_SALES,
    DataFolder,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store
from tillhouse.star.cleaning import RAW_LINES, clean_lines

log = logging.getLogger(__name__)

_STAGING_TABLES = {FACT_SALES: STAGED_SALES, DIM_PRODUCT: STAGED_PRODUCTS}


class CandidateWarehouse:
    """A view of the stored warehouse with all staged rows appended, without validation."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.folder = DataFolder(spark, data_dir)

    def read(self, table: Table) -> DataFrame:
        stored = self.folder.read(table)
        if table not in _STAGING_TABLES:
            return stored
        return stored.unionByName(self.folder.read(_STAGING_TABLES[table]))

    def tables(
        self, tables: tuple[Table, ...] = SNAPSHOT_TABLES
    ) -> dict[Table, DataFrame]:
        return {table: self.read(table) for table in tables}


def check_not_null(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check the candidate warehouse for nulls in required columns."""
    tables = CandidateWarehouse(spark, data_dir).tables()
    return _report_check_result("nulls", constraints.check_nulls(tables), strict)


def check_unique_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check the candidate warehouse for duplicate primary and natural keys."""
    tables = CandidateWarehouse(spark, data_dir).tables()
    return _report_check_result("keys", constraints.check_uniqueness(tables), strict)


def check_foreign_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check the candidate warehouse for fact rows with no matching dimension row."""
    candidate = CandidateWarehouse(spark, data_dir)
    result = constraints.check_orphans(candidate.tables(FACTS), candidate)
    return _report_check_result("orphans", result, strict)


def check_column_domains(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check staged values against the length and numeric range of their target columns."""
    folder = DataFolder(spark, data_dir)
    tables = {
        replace(target, name=staged.name): folder.read(staged)
        for target, staged in _STAGING_TABLES.items()
    }
    return _report_check_result("domains", constraints.check_domains(tables), strict)


def check_fact_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored fact rows that violate the current routing and pricing rules."""
    return fact_rules.check_rules(DataFolder(spark, data_dir))


def reconcile_line_routes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the export's line counts per route as an audit table in the store at `output`."""
    counts = export_audit.route_counts(DataFolder(spark, data_dir).invoice_lines())
    release = Store.at(spark, output).publish({export_audit.ROUTE_AUDIT: counts})
    return release.read(export_audit.ROUTE_AUDIT)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export's eight raw columns."""
    return export_audit.profile_columns(DataFolder(spark, data_dir).invoice_lines())


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate lines that a load keeps and the amount they add."""
    return export_audit.find_duplicate_lines(
        clean_lines(DataFolder(spark, data_dir).invoice_lines())
    )


def invoice_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoices in the export with conflicting customers, countries or dates."""
    return export_audit.find_header_conflicts(
        clean_lines(DataFolder(spark, data_dir).invoice_lines())
    )


def suspect_date_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report export lines whose day and month were probably swapped during parsing."""
    return export_audit.find_swapped_dates(DataFolder(spark, data_dir).invoice_lines())


def resent_invoice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the export would change invoices that are already in the warehouse."""
    folder = DataFolder(spark, data_dir)
    return export_audit.diff_resent_invoices(folder.read(RAW_LINES), folder)


def _report_check_result(
    check_name: str, result: CheckResult, strict: bool
) -> DataFrame:
    materialized = CheckResult(materialize(result.report))
    if materialized.may_publish:
        log.info("check of %s passed: the candidate may be published", check_name)
    elif strict:
        raise ConstraintViolationError(materialized.findings)
    else:
        columns = [
            f"{row['table_name']}.{row['column_name']}" for row in materialized.findings
        ]
        log.warning(
            "check of %s failed, do not publish: %s", check_name, ", ".join(columns)
        )
    return materialized.report
