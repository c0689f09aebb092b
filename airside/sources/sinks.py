"""Writers for the published formats. All writes use overwrite mode, so reruns replace earlier output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# RFC 4180 with a header. Readers and writers share these options so that quotes, backslashes, line
# breaks and leading or trailing whitespace round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FORMAT_OPTIONS = {
    "csv": CSV_OPTIONS,
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
}


def write(
    rows: DataFrame,
    location: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Overwrite all of ``location`` with ``rows``, passing ``options`` such as ``compression`` to Spark's writer."""
    _save(rows, location, file_format, partition_by, "static", **options)


def replace_partitions(
    rows: DataFrame, location: str, file_format: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _save(rows, location, file_format, partition_by, "dynamic")


def write_parquet(
    rows: DataFrame, location: str, spark: SparkSession | None = None
) -> DataFrame:
    """Overwrite ``location`` with ``rows`` as Parquet and read the result back.

    If given, ``spark`` is used for the read. This detaches a micro-batch from its streaming session, where
    adaptive query execution may be disabled.
    """
    write(rows, location, "parquet")
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(location)


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add a rebalance hint to coalesce small partitions and split large ones based on their runtime size."""
    return rows.hint("rebalance", *partition_by)


def _save(
    rows: DataFrame,
    location: str,
    file_format: str,
    partition_by: Sequence[str],
    mode: str,
    **options: str,
) -> None:
    options = FORMAT_OPTIONS[file_format] | options
    writer = rows.write.format(file_format).options(
        **options, partitionOverwriteMode=mode
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.mode("overwrite").save(location)
