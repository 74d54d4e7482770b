"""Reference implementation that parses source files one at a time with Python's `csv` module."""

import csv
import io

import pyarrow.parquet as pq


def list_source_files(data_dir: str) -> list[dict]:
    files = pq.read_table(f"{data_dir}/invoice_files.parquet").to_pylist()
    return sorted(files, key=lambda file: file["file_id"])


def parse_csv(content: bytes) -> tuple[list[str], list[list[str]]]:
    rows = [
        row
        for row in csv.reader(io.StringIO(content.decode("latin-1"), newline=""))
        if row
    ]
    return (rows[0], rows[1:]) if rows else ([], [])
