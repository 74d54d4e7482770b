"""Read Latin-1 CSV exports from a file system, from many small files to a single very large one.

Small files are read whole, without a shuffle. Large files are read line by line in parallel
splits, and the few multiline records are reassembled afterwards. Gzipped files are also read line
by line, but are not splittable. Both paths produce the same records and record numbers.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import MissingSourceError, require_settings
from tillhouse.operators.frames import literal_rows, union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import accumulate, running_max, running_sum
from tillhouse.sources.csv_records import (
    ENCODING,
    QUOTED_TEXT,
    raw_lines,
    read_header,
    runaway,
    split_records,
)
from tillhouse.sources.filesystem import Location
from tillhouse.sources.scratch import Keep, materialize, workspace

LARGE_FILE_BYTES = 16 << 20
MAX_GZIP_RATIO = 1032
HIDDEN_FILE = "hidden_file"

_ENDS_INSIDE_QUOTES = rf'^(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}\z'
_LINE_KEY = ["source", "line_no"]
_LINES_PER_ROW = 10_000


def read_csv_files(
    spark: SparkSession,
    path: str,
    *,
    allow_empty: bool = False,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Read raw invoice lines (see `raw_lines`) from a file, or recursively from a folder.

    `src_row` is a non-contiguous sort key ordered by file path, then by position in the file.
    `source` is the file path. An empty file produces one row for its invalid header. A file that
    Spark treats as hidden (leading `_` or `.`) produces one row with the reason `hidden_file`,
    unless it is a `_SUCCESS` marker. Raises `MissingSourceError` if the path does not exist, or if
    it contains no files and `allow_empty` is false.
    """
    require_settings(source=path)
    location = Location(spark, path)
    if not location.exists() or not ((n_files := location.size()[0]) or allow_empty):
        raise MissingSourceError(f"no CSV files at {path}")
    reader = spark.read.option("recursiveFileLookup", True)
    is_gzipped = F.col("_metadata.file_name").endswith(".gz")
    read_by_line = is_gzipped | (F.col("_metadata.file_size") > large_file_bytes)
    source = F.col("_metadata.file_path").alias("source")
    files = reader.format("binaryFile").load(path)
    # A file has fewer records than bytes, so the total size of preceding files is a safe offset.
    max_records = F.col("length") * F.when(is_gzipped, MAX_GZIP_RATIO).otherwise(1)
    listing = materialize(
        files.select(source, max_records.alias("room"), read_by_line.alias("by_line"))
    )
    n_listed, n_read_by_line = listing.agg(F.count("*"), F.count_if("by_line")).first()

    records = split_records(files.where(~read_by_line).select(source, "content"))
    if n_read_by_line:
        text_df = reader.text(path, lineSep="\n").where(read_by_line)
        line_mode_files = listing.where("by_line").select("source")
        records = records.unionByName(_records_from_lines(text_df, line_mode_files))
    if n_listed < n_files:
        skipped_files = _find_skipped_files(location)
        placeholders = split_records(skipped_files.withColumn("content", F.lit(b"")))
        placeholders = placeholders.drop("fault").withColumnRenamed("why", "fault")
        records = records.unionByName(placeholders)
        listing = union_all(
            [listing, skipped_files.select("source", F.lit(1).alias("room"))]
        )

    end_offsets = accumulate(
        listing, [], ["source"], {"end": running_sum(F.col("room"))}, n_files
    )
    offsets = materialize(
        end_offsets.select("source", (F.col("end") - F.col("room")).alias("offset"))
    )
    lines = lookup(raw_lines(records), offsets, "source", probe=records)
    return lines.withColumn("src_row", F.col("offset") + F.col("record_no")).drop(
        "offset"
    )


def _find_skipped_files(location: Location) -> DataFrame:
    """Return the hidden and empty files that Spark's readers silently skip."""
    skipped_files = []
    for uri, path_parts, size in location.files():
        is_hidden = any(
            part.startswith(("_", ".")) and "=" not in part for part in path_parts
        )
        if (is_hidden or not size) and path_parts[-1] != "_SUCCESS":
            skipped_files.append(
                {"source": uri, "why": HIDDEN_FILE if is_hidden else None}
            )
    return literal_rows(location.spark, "source string, why string", skipped_files)


def _records_from_lines(text_df: DataFrame, files: DataFrame) -> DataFrame:
    """Build the same records as `split_records` without loading a whole file into memory."""
    line, first_no = F.col("line"), F.col("first_no")
    with workspace(text_df.sparkSession) as checkpoint:
        lines = _read_numbered_lines(text_df, checkpoint)
        ends_record = F.coalesce(F.col("line_no") == F.col("last_no"), F.lit(True))
        trimmed = F.when(
            ends_record & line.endswith("\r"), F.left(line, F.length(line) - 1)
        )
        tagged_lines = lookup(
            lines, checkpoint(_find_multiline_fragments(lines, checkpoint)), _LINE_KEY
        )
        tagged_lines = tagged_lines.withColumn("line", trimmed.otherwise(line))
        single_line_df = tagged_lines.where(first_no.isNull() & (line != ""))
        single_line_df = single_line_df.select(
            *_LINE_KEY, line.alias("record"), runaway(F.length(line)).alias("fault")
        )
        raw_records = checkpoint(
            union_all(
                [
                    single_line_df,
                    _reassemble_records(
                        checkpoint(tagged_lines.where(first_no.isNotNull())), checkpoint
                    ),
                ]
            )
        )

        running_count = running_sum(F.when(F.col("continues"), 0).otherwise(1))
        numbered_records = checkpoint(
            accumulate(raw_records, ["source"], ["line_no"], {"so_far": running_count})
        )
        headers = numbered_records.where((F.col("so_far") == 1) & F.isnull("fault"))
        headers = headers.select("source", F.col("record").alias("header"))
        layouts = checkpoint(read_header(files.join(headers, "source", "left")))
        blank_files = files.join(
            numbered_records.where(F.col("so_far") == 1), "source", "left_anti"
        )
        all_records = union_all(
            [numbered_records, blank_files.withColumn("so_far", F.lit(1))]
        )
        records = lookup(all_records, layouts, "source").withColumn(
            "record_no", F.col("so_far") - 1
        )
        return materialize(records.drop("line_no", "continues", "so_far"))


def _read_numbered_lines(text_df: DataFrame, checkpoint: Keep) -> DataFrame:
    """Return the physical lines with their `source` and 1-based `line_no`."""
    # IDs are consecutive within a split. Materializing keeps them stable across later passes.
    lines = checkpoint(
        text_df.select(
            F.col("_metadata.file_path").alias("source"),
            F.col("_metadata.file_size").alias("file_size"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("id"),
            F.decode(F.col("value").cast("binary"), ENCODING).alias("line"),
        )
    )
    splits = checkpoint(
        lines.groupBy("source", "file_size", "split").agg(
            F.max("id").alias("last_id"),
            F.count("*").alias("n"),
            F.sum(F.length("line") + 1).alias("bytes"),
        )
    )
    split_ends = accumulate(
        splits, ["source"], ["split"], {"last_no": running_sum(F.col("n"))}
    )
    id_offset = (F.col("last_no") - F.col("last_id")).alias("shift")
    split_offsets = split_ends.select("source", "split", id_offset).join(
        _detect_stripped_boms(splits), "source", "left"
    )
    line_no = F.col("id") + F.col("shift")
    line = F.concat_ws("", F.when(line_no == 1, F.col("mark")), "line")
    return lookup(lines, checkpoint(split_offsets), ["source", "split"]).select(
        "source", line_no.alias("line_no"), line.alias("line")
    )


def _detect_stripped_boms(splits: DataFrame) -> DataFrame:
    """Return the files whose UTF-8 BOM was stripped by the line reader, with the BOM in `mark`.

    A BOM shows that the file is not Latin-1. An uncompressed file had one if its size exceeds the
    total length of its lines. A gzipped file must be opened to check.
    """
    is_gzipped = F.col("source").endswith(".gz")
    spark = splits.sparkSession
    files = splits.groupBy("source", "file_size").agg(F.sum("bytes").alias("bytes"))
    uncompressed = files.where(
        ~is_gzipped & (F.col("file_size") > F.col("bytes"))
    ).select("source")
    gzipped = [
        {"source": source}
        for (source,) in splits.where(is_gzipped).select("source").collect()
        if Location(spark, unquote(source)).head(len(BOM_UTF8)) == BOM_UTF8
    ]
    files_with_bom = uncompressed.union(literal_rows(spark, "source string", gzipped))
    return files_with_bom.withColumn("mark", F.lit(BOM_UTF8.decode(ENCODING)))


def _find_multiline_fragments(lines: DataFrame, checkpoint: Keep) -> DataFrame:
    """Return the line keys of multiline records, with each record's `first_no` and `last_no`.

    Whether a line ends inside quotes is evaluated for both possible starting states. Most lines
    preserve the quote state. The rest either toggle it or reset it to a known value, so the state
    at any line follows from the last reset and the number of toggles since. A record ends on the
    last line that closes a quote, because an unclosed quote is treated as literal text.
    """
    has_unescaped_quote = F.col("line").contains('"') & ~F.col("line").rlike(
        rf"^{QUOTED_TEXT}\z"
    )
    transitions = lines.where(has_unescaped_quote).select(
        *_LINE_KEY,
        F.col("line").rlike(_ENDS_INSIDE_QUOTES).alias("from_outside"),
        F.concat(F.lit('"'), "line").rlike(_ENDS_INSIDE_QUOTES).alias("from_inside"),
    )
    opens_quote = F.col("from_outside")
    stays_open = F.col("from_inside")
    toggle = (opens_quote & ~stays_open).cast("int")

    def add_running_aggregates(df: DataFrame, **aggregates) -> DataFrame:
        return accumulate(checkpoint(df), ["source"], ["line_no"], aggregates)

    with_toggle_count = add_running_aggregates(transitions, flips=running_sum(toggle))
    reset = F.struct(
        "line_no", (F.col("flips") + opens_quote.cast("int")).alias("shift")
    )
    with_last_reset = add_running_aggregates(
        with_toggle_count,
        fix=running_max(F.when(opens_quote == stays_open, reset), includes_row=False),
    )
    starts_in_quotes = (
        F.col("flips") - toggle + F.coalesce("fix.shift", F.lit(0))
    ) % 2 == 1
    boundaries = with_last_reset.where(starts_in_quotes | opens_quote).select(
        *_LINE_KEY, starts_in_quotes.alias("closes")
    )
    opening_line_no = running_max(F.when(~F.col("closes"), F.col("line_no")))
    closing_lines = add_running_aggregates(boundaries, first_no=opening_line_no).where(
        "closes"
    )
    spans = closing_lines.groupBy("source", "first_no").agg(
        F.max("line_no").alias("last_no")
    )
    chunk_starts = F.sequence("first_no", "last_no", F.lit(_LINES_PER_ROW))
    chunk_end = F.least("last_no", F.col("start") + _LINES_PER_ROW - 1)
    return (
        spans.withColumn("start", F.explode(chunk_starts))
        .repartition("source", "start")
        .withColumn("line_no", F.explode(F.sequence("start", chunk_end)))
        .select(*_LINE_KEY, "first_no", "last_no")
    )


def _reassemble_records(fragments: DataFrame, checkpoint: Keep) -> DataFrame:
    """Concatenate lines into records. Oversized records stay split to keep group sizes bounded."""
    record_key = ["source", "first_no"]
    size_error = runaway(F.sum(F.length("line") + 1) - 1).alias("fault")
    fragments = lookup(
        fragments,
        checkpoint(fragments.groupBy(*record_key).agg(size_error).dropna()),
        record_key,
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    reassembled = (
        fragments.where(F.isnull("fault"))
        .groupBy("source", F.col("first_no").alias("line_no"))
        .agg(F.array_join(sorted_lines, "\n").alias("record"))
    )
    is_continuation = (F.col("line_no") > F.col("first_no")).alias("continues")
    oversized = fragments.where(F.isnotnull("fault")).withColumnRenamed(
        "line", "record"
    )
    return union_all(
        [reassembled, oversized.select(*_LINE_KEY, "record", "fault", is_continuation)]
    )
