"""Entity resolution for stock codes that refer to the same product."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize


def identity_groups(lines: DataFrame) -> DataFrame:
    """Transitively group sold stock codes that differ only in case or share a description.

    Each code is linked only to the minimum code with the same match key, so a description shared
    by a million codes produces a million edges rather than one for every pair.
    """
    code = F.col("stock_code")
    description = F.col("description")
    sales = lines.where(
        rules.is_sale() & ~code.isin(rules.BAD_DEBT_CODE, rules.MISSING_NAME, "")
    )
    variants = materialize(
        sales.groupBy(code, description).agg(F.count("*").alias("lines"))
    )
    codes = variants.groupBy(code).agg(F.sum("lines").alias("lines"))

    with_description = variants.where(~description.isin(rules.UNKNOWN_DESCRIPTION, ""))
    uppercase_code = F.translate(code, ascii_lowercase, ascii_uppercase)
    edges = _build_edges(with_description.withColumn("trait", description)).unionByName(
        _build_edges(codes.withColumn("trait", uppercase_code))
    )
    components = connected_components(edges).withColumnRenamed("node", "stock_code")
    members = materialize(
        codes.join(components, "stock_code", "left").withColumn(
            "component", F.coalesce("component", code)
        )
    )
    groups = members.groupBy("component").agg(
        F.min(code).alias("group_code"),
        F.count("*").alias("group_size"),
        F.sum("lines").alias("group_lines"),
    )
    return lookup(members, groups, "component").drop("component", "lines")


def _build_edges(match_keys: DataFrame) -> DataFrame:
    min_codes = match_keys.groupBy("trait").agg(F.min("stock_code").alias("b"))
    return lookup(match_keys, min_codes, "trait").select(
        F.col("stock_code").alias("a"), "b"
    )
