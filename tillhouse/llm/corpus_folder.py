"""Read corpus tables (`<name>.parquet`) from a data directory and locate the default tokenizer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import MissingSettingError

TOKENIZER_FILE = "word_bpe_49k.json"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the default tokenizer's path in `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise MissingSettingError(TOKENIZER_DIR_ENV_VAR)
    return os.path.join(tokenizer_dir, TOKENIZER_FILE)
