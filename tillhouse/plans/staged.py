"""Append staged rows with keys assigned upstream, validating each row against all constraints."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import literal_rows
from tillhouse.operators.joins import lookup
from tillhouse.plans.summary import follow_sales
from tillhouse.quality.constraints import has_required_null, domain_violation_conditions
from tillhouse.schema import Table, TableSource
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, materialized
from tillhouse.sources.store import Release, Store

LOADED = "loaded"
# Stores a checksum of each submitted batch.
STAGED_BATCHES = Table.of("staged_offers", {"offer": "string"})


@dataclass(frozen=True)
class AppendReport:
    """The result of an append: rows added to the fact table and the batch's quarantined rows."""

    release: Release
    loaded: DataFrame
    quarantined: DataFrame


def append_staged(store: Store, fact: Table, staged_df: DataFrame) -> AppendReport:
    """Append the staged rows that pass all constraints, and quarantine the rest.

    Resubmitting a batch adds nothing to the quarantine. It appends only the rows that have since
    become valid, and removes them from the quarantine.
    """
    spark, draft = store.spark, store.draft()
    audit_cols = {"outcome": "string", "offer": "string"}
    quarantine = Table.of(
        f"quarantined_{fact.name}", dict(staged_df.dtypes) | audit_cols
    )
    with materialized(validate_rows(staged_df, fact, draft)) as checked_df:
        checksum = F.sum(
            F.xxhash64(F.to_json(F.struct(*staged_df.columns))).cast("decimal(28,0)")
        )
        batch_id = "{} rows, checksum {}".format(
            *checked_df.agg(F.count("*"), checksum).first()
        )
        is_valid = F.col("outcome") == LOADED
        in_batch = F.col("offer") == batch_id
        valid_df = checked_df.where(is_valid)
        if draft.read(STAGED_BATCHES).where(in_batch).isEmpty():
            rejected_df = checked_df.where(~is_valid).withColumn(
                "offer", F.lit(batch_id)
            )
            batch_record = literal_rows(
                spark, STAGED_BATCHES.ddl, [{"offer": batch_id}]
            )
            outputs = {
                fact: valid_df,
                quarantine: rejected_df,
                STAGED_BATCHES: batch_record,
            }
            writes = {
                table: partial(draft.append, table, df) for table, df in outputs.items()
            }
            loaded_df = run_concurrently(spark, writes)[fact]
        elif not (loaded_df := draft.append(fact, valid_df)).isEmpty():
            loaded_keys = loaded_df.select(fact.key, F.lit(batch_id).alias("offer"))
            remaining_df = draft.read(quarantine).join(
                loaded_keys, loaded_keys.columns, "left_anti"
            )
            draft.replace(quarantine, remaining_df)
    follow_sales(draft, loaded_df)
    return AppendReport(
        draft.publish(), loaded_df, draft.read(quarantine).where(in_batch).drop("offer")
    )


def validate_rows(
    staged_df: DataFrame, fact: Table, warehouse: TableSource
) -> DataFrame:
    """Add an `outcome` column with the first constraint each row violates, or 'loaded' if none.

    A key is a duplicate if it is already stored or on another staged row, even an invalid one.
    """
    flagged_df = lookup(
        staged_df, _find_duplicate_keys(staged_df, fact, warehouse), fact.key
    )
    for dimension in fact.dimensions:
        match_flag = F.lit(True).alias(f"in_{dimension.name}")
        members = warehouse.read(dimension).select(dimension.key, match_flag)
        flagged_df = lookup(flagged_df, members, dimension.key, probe=staged_df)

    violations = {
        "null_value": [has_required_null(fact)],
        "out_of_domain": domain_violation_conditions(fact, staged_df).values(),
        "repeated_key": [F.isnotnull("copies")],
        "orphan": [F.isnull(f"in_{dimension.name}") for dimension in fact.dimensions],
    }
    outcomes = (
        F.when(reduce(or_, conds), outcome) for outcome, conds in violations.items()
    )
    return flagged_df.select(
        *staged_df.columns, F.coalesce(*outcomes, F.lit(LOADED)).alias("outcome")
    )


def _find_duplicate_keys(
    staged_df: DataFrame, fact: Table, warehouse: TableSource
) -> DataFrame:
    min_key, max_key = staged_df.agg(F.min(fact.key), F.max(fact.key)).first()
    # Keys increase over time, so this range filter lets the scan skip most of the fact table.
    existing_df = warehouse.read(fact).where(F.col(fact.key).between(min_key, max_key))
    keys = staged_df.select(fact.key).unionByName(existing_df.select(fact.key))
    key_counts = keys.groupBy(fact.key).agg(F.count("*").alias("copies"))
    return materialize(key_counts.where(F.col("copies") > 1))
