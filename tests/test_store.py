"""Tests for atomic multi-table publishing and the shared scratch folder for intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_sorted, override_spark_conf
from tillhouse.errors import ConcurrentPublishError, MissingSettingError
from tillhouse.operators.frames import literal_rows
from tillhouse.schema import Layout, Table
from tillhouse.sources import scratch
from tillhouse.sources.store import Store

PARTITIONED_TABLE = Table.of("days", {"date_key": "bigint"}, Layout("date_key"))
UNPARTITIONED_TABLE = Table.of("plain", {"date_key": "bigint"})


def days(spark, *date_keys):
    return literal_rows(
        spark, PARTITIONED_TABLE.ddl, ({"date_key": key} for key in date_keys)
    )


def test_missing_table_reads_as_empty_with_schema(store):
    df = store.current().read(PARTITIONED_TABLE)
    assert (df.dtypes, df.collect()) == ([("date_key", "bigint")], [])


def test_draft_changes_are_published_atomically(spark, store):
    first_release = store.publish(
        {PARTITIONED_TABLE: days(spark, 20230101), UNPARTITIONED_TABLE: days(spark, 1)}
    )
    draft = store.draft()
    draft.replace(PARTITIONED_TABLE, days(spark, 20230202))
    draft.append(UNPARTITIONED_TABLE, days(spark, 2))
    assert store.current().folders == first_release.folders
    draft.publish()
    assert collect_sorted(store.current().read(PARTITIONED_TABLE)) == [(20230202,)]
    assert collect_sorted(store.current().read(UNPARTITIONED_TABLE)) == [(1,), (2,)]
    assert collect_sorted(store.release(1).read(PARTITIONED_TABLE)) == [(20230101,)]
    assert [Path(path).name for path in store.unlisted_folders(PARTITIONED_TABLE)] == [
        "year_month=202301"
    ]


def test_concurrent_publish_is_rejected(spark, store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.append(UNPARTITIONED_TABLE, days(spark, 1))
    second_draft.append(UNPARTITIONED_TABLE, days(spark, 2))
    first_draft.publish()
    with pytest.raises(ConcurrentPublishError):
        second_draft.publish()
    assert collect_sorted(store.current().read(UNPARTITIONED_TABLE)) == [(1,)]


def test_month_partitions_are_overwritten_and_read_independently(spark, store):
    store.publish({PARTITIONED_TABLE: days(spark, 20230101, 20230201, 20230301)})
    draft = store.draft()
    updated_df = draft.read(PARTITIONED_TABLE, {202302}).select(
        (F.col("date_key") + 1).alias("date_key")
    )
    draft.replace(PARTITIONED_TABLE, updated_df, months={202302, 202303})
    release = draft.publish()
    assert collect_sorted(release.read(PARTITIONED_TABLE)) == [(20230101,), (20230202,)]
    assert (
        release.read(PARTITIONED_TABLE, {202301}).inputFiles()
        == draft.base.read(PARTITIONED_TABLE, {202301}).inputFiles()
    )


def test_views_prune_month_partitions(spark, store):
    store.publish({PARTITIONED_TABLE: days(spark, 20230101, 20230201)}).create_views(
        [PARTITIONED_TABLE]
    )
    february_df = spark.sql("SELECT date_key FROM days WHERE year_month = 202302")
    assert collect_sorted(february_df) == [(20230201,)]
    assert "PartitionFilters: [isnotnull(year_month" in get_physical_plan(february_df)


def test_store_requires_location(spark):
    with pytest.raises(MissingSettingError, match="location"):
        Store.at(spark, "")


def test_materialized_uses_configured_folder_and_deletes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "someone else's").touch()
    with (
        override_spark_conf(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ),
        override_spark_conf(spark, {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}),
        scratch.materialized(days(spark, 1)) as df,
    ):
        assert all(
            Path(urlparse(file).path).is_relative_to(tmp_path)
            for file in df.inputFiles()
        )
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(MissingSettingError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
