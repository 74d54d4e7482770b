"""Customer reports: RFM scores, cohort retention, activity, statements and country history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money, sum_units
from tillhouse.operators.frames import union_all
from tillhouse.operators.running import accumulate, running_count, running_sum
from tillhouse.operators.sequences import order_statistics, collapse_runs
from tillhouse.reports import inputs
from tillhouse.schema import DIM_DATE, FACT_FEES, FACT_SALES, TableSource
from tillhouse.sources.scratch import materialize
from tillhouse.star.facts import build_ledger

SCORE_LEVELS = 5
ACTIVE_WINDOWS = (1, 30, 365)
WON_BACK_AFTER_DAYS = 90


def rfm_measures(warehouse: TableSource) -> DataFrame:
    """Compute recency (as of the calendar's end), invoice count and spend per known customer."""
    _, end_date = inputs.calendar_span(warehouse)
    measures = (
        inputs.with_calendar(inputs.purchases(warehouse), warehouse, "date")
        .groupBy("customer_key")
        .agg(
            F.date_diff(F.lit(end_date), F.max("date")).alias("recency_days"),
            F.count_distinct("invoice_no").alias("frequency"),
            sum_money("total_amount").alias("monetary"),
        )
    )
    return inputs.filter_known_customers(measures, warehouse)


def rfm_scores(warehouse: TableSource) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the share of customers who rank strictly lower.

    A customer outranks a whole quintile exactly when they exceed its upper boundary, so four
    exact thresholds per measure determine all scores. Ties get the same score.
    """
    customers = materialize(rfm_measures(warehouse))
    customer_count = customers.count()
    cutoff_ranks = [
        -(-customer_count * level // SCORE_LEVELS) for level in range(1, SCORE_LEVELS)
    ]
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    thresholds = order_statistics(customers, measures, cutoff_ranks)
    return customers.withColumns(
        {
            name: sum(
                ((measure > cutoff).cast("int") for cutoff in thresholds[name]),
                F.lit(1),
            )
            for name, measure in measures.items()
        }
    )


def cohort_retention(warehouse: TableSource) -> DataFrame:
    """Compute monthly retention per first-purchase cohort through the end of the calendar."""
    _, end_date = inputs.calendar_span(warehouse)
    monthly = (
        inputs.with_calendar(inputs.purchases(warehouse), warehouse, "date")
        .groupBy("customer_key", F.trunc("date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("amount"))
    )
    first_month = F.min("month").over(Window.partitionBy("customer_key"))
    activity = (
        inputs.filter_known_customers(monthly, warehouse)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("buyers"), sum_money("amount").alias("amount"))
        .withColumn("sums", F.struct("buyers", "amount"))
    )
    # A cohort's map has at most one entry per calendar month.
    cohorts = activity.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "sums"))).alias("months")
    )
    age = (
        12 * (end_date.year - F.year("cohort_month"))
        + end_date.month
        - F.month("cohort_month")
    )
    grid = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), age)))
    cohort_size = F.try_element_at("months", "cohort_month")["buyers"]
    totals = F.try_element_at("months", F.add_months("cohort_month", "months_since"))
    active_count = F.coalesce(totals["buyers"], F.lit(0))
    return grid.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        active_count.alias("active_customers"),
        (active_count / cohort_size).alias("retention"),
        F.coalesce(totals["amount"], F.lit(0)).cast(MONEY_TOTAL_TYPE).alias("amount"),
    )


def rolling_active(warehouse: TableSource) -> DataFrame:
    """Compute exact counts of active, new and won-back customers for each date in the calendar.

    A customer stays active until the window ends or they buy again, so each purchase day emits a
    +1 delta and a later -1 delta. A running sum then gives the counts without any distinct sets.
    """
    day = F.col("date")
    previous_day = F.col("previous")
    purchases = inputs.with_calendar(inputs.purchases(warehouse), warehouse, "date")
    window_spec = Window.partitionBy("customer_key").orderBy(day)
    purchase_days = inputs.filter_known_customers(
        purchases.select("customer_key", day).distinct(), warehouse
    ).withColumns(
        {
            "previous": F.lag(day).over(window_spec),
            "next": F.lead(day).over(window_spec),
        }
    )

    def make_delta(name: str, date: Column, delta: Column | int) -> Column:
        return F.struct(
            F.lit(name).alias("counter"),
            date.alias("date"),
            F.lit(delta).alias("change"),
        )

    windows = {f"active_{days}": days for days in ACTIVE_WINDOWS}
    events = {
        "new_customers": previous_day.isNull(),
        "won_back": F.date_diff(day, previous_day) > WON_BACK_AFTER_DAYS,
    }
    deltas = [
        *(make_delta(name, day, 1) for name in windows),
        *(
            make_delta(name, F.least("next", day + days), -1)
            for name, days in windows.items()
        ),
        *(
            make_delta(name, day, condition.cast("int"))
            for name, condition in events.items()
        ),
    ]
    calendar = warehouse.read(DIM_DATE).select(day, F.lit(True).alias("is_stored"))
    counters = [*windows, *events]
    daily = (
        union_all([purchase_days.select(F.inline(F.array(*deltas))), calendar])
        .groupBy(day)
        .agg(
            F.bool_or("is_stored").alias("is_stored"),
            *(
                sum_units("change", F.col("counter") == name).alias(name)
                for name in counters
            ),
        )
    )
    running_totals = {name: running_sum(F.col(name)) for name in windows}
    counts = accumulate(materialize(daily), [], [day], running_totals)
    return counts.where("is_stored").select(day, *counters)


def running_statement(warehouse: TableSource) -> DataFrame:
    """Return each customer's sales and fee lines with a chronological running total billed."""
    lines = build_ledger(
        {fact: warehouse.read(fact) for fact in (FACT_SALES, FACT_FEES)}
    )
    is_fee = F.col("fact_table") == FACT_FEES.name
    order_by = ["date_key", "time_key", "invoice_no", is_fee, "fact_key"]
    measures = {
        "line_no": running_count(),
        "billed": running_sum(F.col("total_amount")),
    }
    return accumulate(lines, ["customer_key"], order_by, measures).select(
        "fact_table",
        "fact_key",
        "customer_key",
        "date_key",
        "invoice_no",
        "total_amount",
        "line_no",
        F.col("billed").cast(MONEY_TOTAL_TYPE).alias("running_amount"),
    )


def country_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each known customer's order country from cleaned lines."""
    valid_lines = lines.where(
        (F.col("customer_id") != rules.ANONYMOUS_CUSTOMER)
        & ~F.col("country_name").isin(rules.MISSING_NAME, "")
    )
    return collapse_runs(
        valid_lines, ["customer_id"], ["invoice_ts", "src_row"], "country_name"
    ).select(
        "customer_id",
        F.col("run_no").alias("version_no"),
        "country_name",
        F.col("first.invoice_ts").alias("valid_from"),
        F.col("next.invoice_ts").alias("valid_to"),
        F.isnull("next").alias("is_current"),
        F.col("row_count").alias("line_count"),
    )
