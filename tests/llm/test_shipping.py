"""Tests that a file is shipped to executors once, even if multiple operators request it."""

import os
from functools import partial
from pathlib import Path

from pyspark import SparkFiles

from tillhouse.llm.shipping import ship_file
from tillhouse.session import run_concurrently


def test_concurrent_calls_ship_file_once(spark):
    content = os.urandom(1 << 20)
    ship = partial(ship_file, spark, content, ".bin")
    (name,) = set(run_concurrently(spark, dict.fromkeys(range(8), ship)).values())
    assert sum(uri.endswith(name) for uri in spark.sparkContext.listFiles) == 1
    assert Path(SparkFiles.get(name)).read_bytes() == content
