"""Test CSV ingestion from a table and from disk against Python's built-in CSV reader."""

import gzip
import random
from pathlib import Path

import pytest
from tests.odd_data import write_table
from tests.support import collect_sorted, override_spark_conf
from tillhouse.errors import MissingSourceError
from tillhouse.sources import deliveries
from tillhouse.sources.csv_files import read_csv_files
from tillhouse.sources.queries import audit_invoice_files, read_invoice_files
from tillhouse.star.cleaning import QUARANTINE, RAW_FIELDS, RAW_LINES

PARAMETRIZE_READ_MODES = pytest.mark.parametrize(
    "large_file_bytes", [10**9, 0], ids=["whole", "split"]
)


@pytest.fixture(params=["medium", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_fields_in_file_order(spark, path: Path, large_file_bytes: int) -> list[tuple]:
    # Limit input splits to a few records so that boundaries fall inside quoted multiline fields.
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = read_csv_files(spark, str(path), large_file_bytes=large_file_bytes)
        rows = collect_sorted(lines_df.where("reason IS NULL"), "src_row", *RAW_FIELDS)
    assert len({row[0] for row in rows}) == len(rows)
    return [row[1:] for row in rows]


def test_missing_path_or_empty_directory_raises(spark, tmp_path):
    for path in (tmp_path / "absent", tmp_path):
        with pytest.raises(MissingSourceError):
            read_csv_files(spark, str(path))
