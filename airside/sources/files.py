"""Read raw files as one row per file, using the ``landed_files`` columns, or as one row per line."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    endswith,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    split,
    substring,
    substring_index,
    timestamp_add,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from airside.functions.dates import from_epoch_seconds
from airside.operators.joins import broadcast_if_small
from airside.sources.scratch import materialize

_LINE_END = r"\r?\n"


def read_files(spark: SparkSession, location: str, pattern: str = "*") -> DataFrame:
    """Read whole UTF-8 files under a directory or glob, dropping invalid bytes. Newer files get higher IDs."""
    files = _read_binary_files(spark, location, pattern)
    text = col("content").cast("string")
    cleaned_text = replace(make_valid_utf8(text), lit("\N{REPLACEMENT CHARACTER}"))
    body = when(is_valid_utf8(text), text).otherwise(cleaned_text)
    decoded = files.withColumns(
        {"path": col("_metadata.file_path"), "fetched_at": modified_at(), "body": body}
    )
    return decoded.join(_assign_file_ids(files), "path").select(
        "file_id", "fetched_at", "path", "body"
    )


def modified_at() -> Column:
    """Return the modification time of each row's source file, in UTC."""
    epoch_millis = unix_millis("_metadata.file_modification_time")
    return timestamp_add("MILLISECOND", epoch_millis, from_epoch_seconds(lit(0)))


def compute_fingerprint(spark: SparkSession, locations: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of all files under ``locations``. File contents are not read."""
    listing = spark.read.load(
        list(locations), format="binaryFile", recursiveFileLookup=True
    )
    return listing.agg(
        F.hex(zeroifnull(bit_xor(xxhash64("path", "length", "modificationTime"))))
    ).first()[0]


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per ``line`` with a 1-based ``line_no``, keeping the other columns."""
    lines = files.select(
        "*", posexplode(split("body", _LINE_END)).alias("line_no", "line")
    )
    return lines.drop("body").withColumn("line_no", col("line_no") + 1)


def explode_lines_with_header(
    files: DataFrame, parse_header: Callable[[Column], Column]
) -> DataFrame:
    """Return each file's data lines, with ``header`` set to ``parse_header`` applied to its first line."""
    first_line = regexp_replace(substring_index("body", "\n", 1), r"\r\z", "")
    return explode_lines(files.withColumn("header", parse_header(first_line))).filter(
        col("line_no") > 1
    )


def read_lines_with_header(
    spark: SparkSession,
    location: str,
    pattern: str,
    parse_header: Callable[[Column], Column],
) -> DataFrame:
    """Like ``explode_lines_with_header``, but reads files of any size and returns ``line`` as raw bytes.

    Large files are read in splits. Each line number is the position within the split plus the line count of
    the preceding splits, so no file has to be processed by a single task.
    """
    raw_df = spark.read.text(
        location, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    line = col("value").cast("binary")
    without_trailing_cr = when(
        endswith(line, lit(b"\r")), substring(line, 1, length(line) - 1)
    )
    lines = materialize(
        raw_df.select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            without_trailing_cr.otherwise(line).alias("line"),
        ),
        "lines",
    )
    split_stats = lines.groupBy("path", "split").agg(
        count("*").alias("n_lines"), F.min("serial").alias("first")
    )
    n_preceding = F.sum("n_lines").over(
        Window.partitionBy("path").orderBy("split")
    ) - col("n_lines")
    offsets = split_stats.select(
        "path", "split", (n_preceding - col("first") + 1).alias("shift")
    )
    numbered = lines.join(broadcast_if_small(offsets), ["path", "split"]).withColumn(
        "line_no", (col("serial") + col("shift")).cast("int")
    )
    headers = (
        numbered.filter((col("split") == 0) & (col("line_no") == 1))
        .select(
            "path",
            parse_header(make_valid_utf8(col("line").cast("string"))).alias("header"),
        )
        .join(_assign_file_ids(_read_binary_files(spark, location, pattern)), "path")
    )
    records = numbered.filter(col("line_no") > 1).join(
        broadcast_if_small(headers), "path"
    )
    return records.select("file_id", "path", "header", "line_no", "line")


def _read_binary_files(spark: SparkSession, location: str, pattern: str) -> DataFrame:
    return spark.read.load(
        location, format="binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )


def _assign_file_ids(files: DataFrame) -> DataFrame:
    """Assign sequential IDs by modification time and path, without reading file contents.

    The unpartitioned window only covers the file listing, which Spark already holds on the driver.
    """
    listing = files.select(col("_metadata.file_path").alias("path"), "modificationTime")
    file_id = (
        row_number().over(Window.orderBy("modificationTime", "path")).cast("bigint")
    )
    return broadcast_if_small(listing.select("path", file_id.alias("file_id")))
