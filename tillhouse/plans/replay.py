"""Repair quarantined lines and load those that become valid, without re-reading the export."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.functions.numbers import parse_truncated_integer
from tillhouse.functions.rules import DEFAULT_RULES, BusinessRules
from tillhouse.functions.text import strip
from tillhouse.operators.frames import union_all
from tillhouse.operators.running import accumulate, running_sum
from tillhouse.plans.load import append_lines
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ADJUSTMENTS,
    FACT_FEES,
    FACT_SALES,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Release, Store
from tillhouse.star.cleaning import QUARANTINE, filter_accepted, parse_lines
from tillhouse.star.dimensions import get_max_key
from tillhouse.star.facts import with_surrogate_keys

type Mends = Mapping[str, Callable[[Column], Column]]

# Fix pound signs and decimal commas, thousands separators, and non-numeric customer IDs.
COMMON_REPAIRS: Mends = {
    "unit_price": lambda text: F.regexp_replace(
        F.regexp_replace(text, "^£", ""), r",(\d\d)\z", ".$1"
    ),
    "quantity": lambda text: F.regexp_replace(text, r",(?=\d{3}(?!\d))", ""),
    "customer_id": lambda text: F.when(parse_truncated_integer(text).isNotNull(), text),
}


def replay_quarantine(
    store: Store, repairs: Mends = COMMON_REPAIRS, book: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Apply `repairs` to the trimmed raw fields, and append the lines that now pass validation.

    New dimension members, new facts and the updated quarantine are published atomically. Lines that
    are still rejected stay unchanged, so replay is idempotent. Returns each line's original and
    current rejection `reason`, and its assigned keys.
    """
    draft = store.draft()
    trimmed = {name: strip(F.col(name)) for name in repairs}
    repaired = {
        name: F.when(repairs[name](text).eqNullSafe(text), F.col(name)).otherwise(
            repairs[name](text)
        )
        for name, text in trimmed.items()
    }
    # Records that could not be split into fields cannot be repaired, so they keep their reason.
    is_malformed = F.isnotnull("record") | (F.col("record_no") == 0)
    replay_df = draft.read(QUARANTINE).withColumn(
        "original", F.struct(*QUARANTINE.columns)
    )
    replay_df = replay_df.withColumns(
        repaired | {"reason": F.when(is_malformed, F.col("reason"))}
    )
    parsed_df = materialize(parse_lines(replay_df, book))
    valid_df = parsed_df.where(F.isnull("reason"))
    rejected_df = parsed_df.where(F.isnotnull("reason"))
    if not valid_df.isEmpty():
        append_lines(draft, valid_df.drop("original"), book)
        draft.replace(QUARANTINE, rejected_df.select("original.*"))
    loaded_df = _with_fact_keys(
        filter_accepted(parsed_df), draft.base, draft.publish(), book
    )
    return union_all(
        [loaded_df, rejected_df.select("src_row", "original", "reason")]
    ).select(
        "src_row",
        F.col("original.reason").alias("first_reason"),
        "reason",
        *(
            "sales_key",
            "fee_key",
            "adj_key",
            "customer_key",
            "product_key",
            "total_amount",
        ),
    )


def _with_fact_keys(
    lines: DataFrame, base: Release, published: Release, book: BusinessRules
) -> DataFrame:
    """Recompute each line's fact keys in load order, since fact tables do not store `src_row`."""
    fact_filters = {
        FACT_SALES: rules.is_priced() & F.col("is_physical"),
        FACT_FEES: rules.is_service(book),
        FACT_ADJUSTMENTS: rules.is_adjustment(),
    }
    keyed_df = materialize(
        with_surrogate_keys(lines, published, [DIM_CUSTOMER, DIM_PRODUCT])
    )
    counts = {
        fact.key: running_sum(cond.cast("int")) for fact, cond in fact_filters.items()
    }
    fact_keys = {
        fact.key: F.when(cond, F.col(fact.key) + get_max_key(base, fact))
        for fact, cond in fact_filters.items()
    }
    return accumulate(keyed_df, [], ["src_row"], counts).withColumns(fact_keys)
