"""Jobs that read and audit the CSV deliveries in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.data_folder import DataFolder
from tillhouse.sources.deliveries import audit_deliveries, read_deliveries
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store
from tillhouse.star.cleaning import QUARANTINE, RAW_FIELDS


def read_invoice_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse deliveries into raw invoice lines, quarantining invalid files and overlong records."""
    lines = materialize(read_deliveries(DataFolder(spark, data_dir).invoice_files()))
    malformed = lines.where(F.isnotnull("reason")).withColumnRenamed(
        "file_id", "source"
    )
    Store.at(spark, output).publish({QUARANTINE: malformed})
    return lines.where(F.isnull("reason")).select("file_id", "record_no", *RAW_FIELDS)


def audit_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pre-load audit report with one row per delivered file."""
    return audit_deliveries(DataFolder(spark, data_dir).invoice_files())
