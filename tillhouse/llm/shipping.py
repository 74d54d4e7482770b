"""Distribute code and read-only files to executors, including those that start later."""

from __future__ import annotations

import hashlib
import io
import threading
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillhouse.sources.scratch import create_temp_folder

_PACKAGE_DIR = Path(__file__).parents[1]
# Spark rejects a second file with the same name, so the check and add must be atomic.
_SHIP_LOCK = threading.Lock()


def ship_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute a file to every executor and return its name for `SparkFiles.get`."""
    return _ship(spark, content, suffix, SparkContext.addFile)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors. No-op if it was submitted as an archive."""
    if _PACKAGE_DIR.is_dir():
        _ship(spark, _build_archive(), ".zip", SparkContext.addPyFile)


def _ship(spark: SparkSession, content: bytes, suffix: str, add_file) -> str:
    name = f"{_PACKAGE_DIR.name}-{hashlib.sha256(content).hexdigest()[:24]}{suffix}"
    with _SHIP_LOCK:
        if not any(uri.endswith(name) for uri in spark.sparkContext.listFiles):
            file = create_temp_folder(spark, "file") / name
            file.create(content)
            add_file(spark.sparkContext, file.uri())
    return name


@cache
def _build_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
