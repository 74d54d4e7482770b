"""Read CSV deliveries stored in a table, one row per file with its bytes in `content`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.session import shuffle_parallelism
from tillhouse.sources.csv_records import HEADER_NAMES, fields, raw_lines, split_records
from tillhouse.sources.filesystem import Location
from tillhouse.sources.scratch import materialize

LARGE_DELIVERY_BYTES = 4 << 20


def content_digest() -> Column:
    """Return the hex SHA-256 of `content`, which identifies a delivery regardless of file name."""
    return F.sha2("content", 256)


def extract_delivery_records(deliveries: DataFrame, id_column: str) -> DataFrame:
    """Split deliveries into records, repartitioning those of large files for parallel parsing."""
    files = deliveries.select(id_column, "content")
    is_large = F.length("content") > LARGE_DELIVERY_BYTES
    large_file_records = split_records(files.where(is_large)).repartition(
        shuffle_parallelism(files.sparkSession), id_column, "record_no"
    )
    return split_records(files.where(~is_large)).unionByName(large_file_records)


def read_deliveries(deliveries: DataFrame, id_column: str = "file_id") -> DataFrame:
    """Return raw invoice lines keyed by `id_column` and `record_no`; see `raw_lines`."""
    return raw_lines(extract_delivery_records(deliveries, id_column))


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Report each file's missing header columns, record counts and any earlier file it duplicates."""
    is_data = F.col("record_no") > 0
    missing_columns = [
        F.when(F.min(F.get("positions", index)) == 0, name)
        for index, name in enumerate(HEADER_NAMES)
    ]
    counts = (
        extract_delivery_records(deliveries, "file_id")
        .withColumn("surplus", F.size(fields(F.col("record"))) - F.col("width"))
        .groupBy("file_id")
        .agg(
            F.concat_ws(",", *missing_columns).alias("missing_columns"),
            F.count_if(is_data).alias("records"),
            F.count_if(is_data & (F.col("surplus") < 0)).alias("short_records"),
            F.count_if(is_data & (F.col("surplus") > 0)).alias("long_records"),
        )
    )
    return counts.join(_find_duplicate_files(deliveries), "file_id", "left")


def _find_duplicate_files(deliveries: DataFrame) -> DataFrame:
    digests = materialize(
        deliveries.select("file_id", "received_at", content_digest().alias("digest"))
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min_by("file_id", F.struct("received_at", "file_id")).alias(
                "duplicate_of"
            ),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    duplicates = lookup(digests, originals, "digest", "inner")
    return duplicates.where(F.col("file_id") != F.col("duplicate_of")).select(
        "file_id", "duplicate_of"
    )


def unpack_deliveries(deliveries: DataFrame, folder: Location) -> None:
    """Write each delivery to its own file from the executors, preserving its bytes.

    Original file names may not be unique, so files are named by `file_id`, in an encoding that
    preserves its sort order.
    """
    folder.make_folder()
    target_uri = folder.uri().replace("s3a://", "s3://", 1)

    # Self-contained, so that executors need PyArrow but not this package.
    def write_files(batches):
        import uuid

        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(target_uri)
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                # Readers skip hidden files, so a failed task attempt never exposes partial data.
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{file_id + 2**63:016x}.csv")
            yield batch.select(["file_id"])

    written_ids = deliveries.select("file_id", "content").mapInArrow(
        write_files, "file_id bigint"
    )
    written_ids.write.format("noop").mode("append").save()
