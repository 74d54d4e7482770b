"""Tests for splitting an export into bounded-size partitions for expensive processing."""

from pyspark.sql import functions as F

from tests.support import create_raw_lines, collect_sorted
from tillhouse.sources.data_folder import read_export


def test_partition_count_scales_with_export_size(spark, tmp_path):
    path = str(tmp_path / "export")
    num_partitions = 5 * spark.sparkContext.defaultParallelism
    row_numbers = F.explode(
        F.sequence(F.lit(1).cast("bigint"), F.lit(2_000 * num_partitions))
    )
    create_raw_lines(spark, {}).withColumn("src_row", row_numbers).write.parquet(path)

    lines_df = read_export(spark, path, task_rows=2_000)
    partition_sizes = [
        size for _, size in lines_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == num_partitions and max(partition_sizes) < 5_000
    assert collect_sorted(lines_df, "src_row") == [
        (n + 1,) for n in range(2_000 * num_partitions)
    ]
