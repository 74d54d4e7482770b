"""Data mining jobs that run on a data folder's warehouse snapshot or raw export."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.mining import associations, centrality, identity, notes
from tillhouse.mining.baskets import Baskets
from tillhouse.reports.inputs import purchases
from tillhouse.sources.data_folder import DataFolder
from tillhouse.star.queries import clean_invoice_lines


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three baskets, with confidence and lift."""
    return associations.pair_affinity(_load_baskets(spark, data_dir))


def frequent_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products bought on the same invoice."""
    return associations.frequent_bundles(_load_baskets(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return centrality.copurchase_rank(_load_baskets(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the export's stock codes by the product they refer to."""
    return identity.identity_groups(clean_invoice_lines(spark, data_dir))


def warehouse_note_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find themes in the export's unclassified warehouse notes to propose new adjustment types."""
    return notes.note_themes(clean_invoice_lines(spark, data_dir))


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets.of(purchases(DataFolder(spark, data_dir)))
