"""Helpers for building synthetic documents in the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "doc",
    "digest",
    "row",
    "results",
    "size",
    "hash",
    "score",
    "kept",
    "spans",
    "words",
)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from a DDL schema and rows."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with `CONFLICTING_COLUMNS` added to test collisions."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    return create_df(spark, "doc_id long, text string", rows).withColumns(extra_columns)


def random_text(seed: object, n_words: int) -> str:
    """Generate random words, so that texts with different seeds share no long substrings."""
    rng = random.Random(str(seed))
    letters = "abcdefghijklmnoprstuvwéñ"
    words = (rng.choices(letters, k=rng.randint(3, 11)) for _ in range(n_words))
    return " ".join(map("".join, words))


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new random words."""
    words = text.split()
    for pos in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[pos] = random_text((seed, pos), 1).upper()
    return " ".join(words)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def id_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
