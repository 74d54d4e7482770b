"""Anonymise customers who are past the retention period, preserving all totals."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.rules import ANONYMOUS_CUSTOMER
from tillhouse.operators.frames import literal_rows
from tillhouse.operators.joins import lookup
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    FACT_FEES,
    FACT_SALES,
    Table,
    TableSource,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, materialized
from tillhouse.sources.store import Draft, Store, collect_months
from tillhouse.star.dimensions import get_max_key
from tillhouse.star.facts import build_ledger

RETENTION_DAYS = 365

_BILLED_FACTS = (FACT_SALES, FACT_FEES)
_ROW_KEY = ["fact_table", "fact_key"]


def anonymise_lapsed(store: Store, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Delete known customers with no sale or fee in the date dimension's last `retention_days`.

    Their fact rows are reassigned to the anonymous member, and only affected months are rewritten.
    Superseded files are deleted if this run wrote them; `Store.unlisted_folders` lists the rest.
    Quarantined raw lines are not scanned. Returns all sales and fees, flagging the reassigned rows.
    """
    draft = store.draft()
    with materialized(_lapsed_keys(draft, retention_days)) as lapsed:
        lapsed_rows = lookup(
            _read_billed_rows(draft), lapsed, "customer_key", "left_semi"
        )
        affected_rows = materialize(lapsed_rows.select(*_ROW_KEY, "date_key"))
        if not lapsed.isEmpty():
            reassign = partial(
                _reassign_rows, draft, affected_rows, _anonymous_key(draft)
            )
            run_concurrently(
                store.spark, {fact: partial(reassign, fact) for fact in _BILLED_FACTS}
            )
            retained_customers = draft.read(DIM_CUSTOMER).join(
                lapsed, "customer_key", "left_anti"
            )
            draft.replace(DIM_CUSTOMER, retained_customers)
    release = draft.publish()
    if release is not draft.base:
        store.delete_own_unlisted()

    customers = release.read(DIM_CUSTOMER).select("customer_key", "customer_id")
    flags = affected_rows.select(*_ROW_KEY, F.lit(True).alias("is_anonymised"))
    df = lookup(_read_billed_rows(release), customers, "customer_key").join(
        flags, _ROW_KEY, "left"
    )
    columns = (
        "customer_key",
        "customer_id",
        "date_key",
        "total_amount",
        "is_anonymised",
    )
    return df.select(*_ROW_KEY, *columns).fillna(False)


def _read_billed_rows(warehouse: TableSource) -> DataFrame:
    return build_ledger({fact: warehouse.read(fact) for fact in _BILLED_FACTS})


def _lapsed_keys(warehouse: TableSource, retention_days: int) -> DataFrame:
    is_known = ~F.col("customer_id").eqNullSafe(ANONYMOUS_CUSTOMER)
    known_keys = warehouse.read(DIM_CUSTOMER).where(is_known).select("customer_key")
    latest_date = warehouse.read(DIM_DATE).agg(F.max("date")).first()[0]
    if latest_date is None:
        return known_keys.limit(0)
    cutoff_key = int(f"{latest_date - timedelta(retention_days - 1):%Y%m%d}")
    active_keys = (
        _read_billed_rows(warehouse)
        .where(F.col("date_key") >= cutoff_key)
        .select("customer_key")
    )
    return known_keys.join(active_keys.distinct(), "customer_key", "left_anti")


def _anonymous_key(draft: Draft) -> int:
    anonymous = draft.read(DIM_CUSTOMER).where(
        F.col("customer_id") == ANONYMOUS_CUSTOMER
    )
    key = anonymous.agg(F.min("customer_key")).first()[0]
    if key is None:
        key = get_max_key(draft, DIM_CUSTOMER) + 1
        member = {"customer_key": key, "customer_id": ANONYMOUS_CUSTOMER}
        draft.append(
            DIM_CUSTOMER, literal_rows(draft.spark, DIM_CUSTOMER.ddl, [member])
        )
    return key


def _reassign_rows(draft: Draft, moved: DataFrame, target: int, fact: Table) -> None:
    fact_rows = moved.where(F.col("fact_table") == fact.name)
    if months := collect_months(fact_rows, fact):
        updates = fact_rows.select(
            F.col("fact_key").alias(fact.key), F.lit(target).alias("target")
        )
        df = draft.read(fact, months).join(updates, fact.key, "left")
        df = df.withColumn("customer_key", F.coalesce("target", "customer_key"))
        draft.replace(fact, df, months)
