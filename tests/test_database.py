"""Tests for relational database loads, using an embedded database."""

import pytest

from tests.support import collect_sorted, override_spark_conf
from tillhouse import cli
from tillhouse.errors import MissingSettingError
from tillhouse.schema import DIM_CUSTOMER, FACT_FEES, STAR_TABLES
from tillhouse.sources.data_folder import DataFolder
from tillhouse.sources.database import SETTINGS_PREFIX, Database, temporary_database


@pytest.fixture
def database(spark):
    with temporary_database(spark) as temp_db:
        yield temp_db


def assert_same_tables(database, warehouse, tables=STAR_TABLES):
    for table in tables:
        assert collect_sorted(database.read(table)) == collect_sorted(
            warehouse.read(table)
        ), table


def test_tables_with_foreign_keys_can_be_reloaded_and_recreated(
    spark, small, database, tmp_path
):
    folder = DataFolder(spark, small)
    folder.restore(str(tmp_path), STAR_TABLES)
    command = ["to-database", str(tmp_path), "--url", database.url]
    for option in ("--constraints", "--keep-tables", "--constraints"):
        assert cli.main([*command, option]) == 0
    assert_same_tables(database, folder)


def test_missing_settings_are_reported_before_connecting(spark):
    with pytest.raises(MissingSettingError, match=SETTINGS_PREFIX + "url"):
        Database.from_session(spark)
    # The URL and user are dummy values.
    user_only_conf = {SETTINGS_PREFIX + "user": "nobody"}
    with override_spark_conf(spark, user_only_conf), pytest.raises(
        MissingSettingError
    ) as exc_info:
        Database.from_session(spark, "jdbc:postgresql://example.invalid/shop")
    assert exc_info.value.names == (SETTINGS_PREFIX + "password",)
