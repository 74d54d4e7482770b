"""Alert on duplicate lines, regardless of how far apart they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup, split_by_bloom_filter
from tillhouse.schema import Table
from tillhouse.session import shuffle_parallelism
from tillhouse.sources.scratch import materialized
from tillhouse.sources.store import Draft
from tillhouse.star.cleaning import CLEAN_FIELDS, CLEAN_TYPES, RAW_LINES, clean_lines
from tillhouse.streaming.job import StreamJob

ALERTS_PER_ROW = 10_000

ALERTS = Table.of("repeated_line_alerts", CLEAN_TYPES | {"copy_no": "bigint"})


def build_lines_and_duplicate_counts(raw: DataFrame) -> DataFrame:
    """Union each batch's cleaned lines with the running counts (`copies`) of duplicated lines.

    State holds only one count per SHA-256 `digest`. Alert fields come from the batch itself.
    """
    payload = F.to_json(
        F.struct(*(F.col(name).cast("string").alias(name) for name in CLEAN_FIELDS))
    )
    lines_df = clean_lines(raw).select(
        *CLEAN_FIELDS, F.unhex(F.sha2(payload, 256)).alias("digest")
    )
    counts_df = lines_df.groupBy("digest").agg(F.count("*").alias("copies"))
    return union_all([lines_df, counts_df.where(F.col("copies") > 1)])


def _append_alerts(draft: Draft, batch: DataFrame) -> None:
    with materialized(batch) as batch_df:
        draft.append(ALERTS, _build_alerts(batch_df))


def _build_alerts(rows: DataFrame) -> DataFrame:
    """Build one alert per duplicate in the batch, with `copy_no` ending at the running count."""
    lines_df = rows.where(F.isnull("copies")).drop("copies")
    counts_df = rows.where(F.isnotnull("copies")).select(
        "digest", F.col("copies").alias("last")
    )
    # Duplicates are rare, so pre-filter to shuffle and sort only candidate lines for the join.
    candidates_df, _ = split_by_bloom_filter(lines_df, counts_df, ["digest"])
    ranges_df = (
        lookup(candidates_df, counts_df, "digest", "inner")
        .groupBy(*CLEAN_FIELDS, "last")
        .agg(F.greatest(F.col("last") - F.count("*") + 1, F.lit(2)).alias("first"))
    )
    # To avoid skew, split large ranges into chunks that are exploded by different tasks.
    start = F.col("start")
    return (
        ranges_df.withColumn(
            "start", F.explode(F.sequence("first", "last", F.lit(ALERTS_PER_ROW)))
        )
        .repartition(shuffle_parallelism(rows.sparkSession), *CLEAN_FIELDS, start)
        .withColumn(
            "copy_no",
            F.explode(F.sequence(start, F.least("last", start + ALERTS_PER_ROW - 1))),
        )
    )


REPEATED_LINE_ALERTS = StreamJob(
    "repeated_line_alerts", RAW_LINES, build_lines_and_duplicate_counts, _append_alerts
)
