"""Readers for input tables delivered as JSON or CSV instead of Parquet.

Fields are matched by name, and missing fields are null. Records without a sequence number are assigned one
based on their source file and position within it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    struct,
    when,
)

from airside.functions.dates import from_epoch_seconds
from airside.functions.numbers import to_numeric
from airside.operators.flights import LEGACY_ENCODING, nullify_missing_field
from airside.operators.joins import broadcast_if_small
from airside.schemas import Schema, to_ddl
from airside.sources.files import modified_at

# Source metadata column for JSON records: the file's timestamp and path, and the record's position in the file.
DELIVERY = "delivery"

# Alternative column names used by forum and review exports. Dates may also arrive as epoch seconds.
_COLUMN_ALIASES = {
    "comment_count": ("commentCount", "num_comments"),
    "content": ("selftext", "body"),
    "published_date": ("publishedDate",),
    "username": ("author",),
}
_EPOCH_DATE_COLUMN = "created_utc"
_SEQUENCE_COLUMNS = ("arrival_no", "line_no")


def parse_deliveries(files: DataFrame, schema: Schema) -> DataFrame:
    """Parse JSON files, given as ``path``, ``fetched_at`` and ``body``, into records with ``DELIVERY`` metadata.

    A file may contain a JSON array, a single object, or JSON Lines. A malformed file fails the job
    instead of being treated as empty.
    """
    fields = {
        alias: schema[name]
        for name in schema
        for alias in _candidate_column_names(name)
    } | {_EPOCH_DATE_COLUMN: "double"}
    # JSON strings cannot contain unescaped newlines, so this pattern only matches between records.
    as_array = concat(
        lit("["), regexp_replace("body", r"\}[ \t\r]*\n\s*\{", "},{"), lit("]")
    )
    document = when(col("body").rlike(r"\A\s*\["), col("body")).otherwise(as_array)
    records = from_json(
        document, f"array<struct<{to_ddl(fields)}>>", {"mode": "FAILFAST"}
    )
    exploded = files.select(
        "fetched_at", "path", posexplode(records).alias("place", "record")
    )
    source_metadata = struct(struct("fetched_at", "path").alias("file"), "place")
    return exploded.select(
        *_table_columns(exploded, schema, lit(None)), source_metadata.alias(DELIVERY)
    )


def assign_sequence_numbers(records: DataFrame, start: int = 1) -> DataFrame:
    """Fill null sequence numbers in the output of ``parse_deliveries``, counting from ``start``.

    Records are ordered by file timestamp, path and position. Each position is offset by the record count of
    all preceding files, so ``records`` is scanned twice.
    """
    if not (
        sequence_columns := [
            name for name in _SEQUENCE_COLUMNS if name in records.columns
        ]
    ):
        return records.drop(DELIVERY)
    file = col(DELIVERY)["file"]
    position = col(DELIVERY)["place"]
    record_counts = records.groupBy(file.alias("file")).agg(
        (F.max(position) + 1).alias("n_records")
    )
    n_preceding = F.sum("n_records").over(Window.orderBy("file")) - col("n_records")
    offsets = broadcast_if_small(
        record_counts.select("file.path", (start + n_preceding).alias("shift")).toDF(
            "file_path", "shift"
        )
    )
    with_offsets = records.join(offsets, file["path"] == col("file_path"), "left")
    numbered = with_offsets.withColumns(
        {name: coalesce(name, col("shift") + position) for name in sequence_columns}
    )
    return numbered.drop(DELIVERY, *offsets.columns)


def read_csv_table(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read a CSV file with a header. Quoted fields may span lines, and arrays are JSON-encoded."""
    raw_df = spark.read.csv(location, header=True, multiLine=True, escape='"')
    records = raw_df.select(
        modified_at().alias("fetched_at"), struct("*").alias("record")
    )
    return records.select(
        *_table_columns(records, schema, monotonically_increasing_id())
    )


def read_flight_csv_table(
    spark: SparkSession, location: str, schema: Schema
) -> DataFrame:
    """Read flight CSVs of one schema version using the rules for landed files. Large files are read in splits."""
    encoding = "UTF-8" if "fl_date" in schema else LEGACY_ENCODING
    raw_df = spark.read.csv(
        location, header=True, escape='"', encoding=encoding, enforceSchema=False
    )
    source_columns = {name.lower() for name in raw_df.columns}

    def cast_column(name: str, data_type: str) -> Column:
        text = (
            nullify_missing_field(col(name), name)
            if name in source_columns
            else lit(None).cast("string")
        )
        return to_numeric(text, "string", data_type).alias(name)

    return raw_df.select(
        *[cast_column(name, data_type) for name, data_type in schema.items()]
    )


def _candidate_column_names(column: str) -> tuple[str, ...]:
    return (column, *_COLUMN_ALIASES.get(column, ()))


def _table_columns(
    records: DataFrame, schema: Schema, default_sequence_no: Column
) -> list[Column]:
    source_types = {
        field.name.lower(): field.dataType.typeName()
        for field in records.schema["record"].dataType
    }

    def extract_field(name: str, data_type: str) -> Column:
        if name.lower() not in source_types:
            return lit(None).cast(data_type)
        is_json_text = source_types[name.lower()] == "string" and data_type.startswith(
            ("array", "struct")
        )
        value = col("record")[name]
        return (
            from_json(value, data_type) if is_json_text else value.try_cast(data_type)
        )

    fallbacks = dict.fromkeys(_SEQUENCE_COLUMNS, default_sequence_no) | {
        "pulled_at": col("fetched_at"),
        "date": from_epoch_seconds(
            extract_field(_EPOCH_DATE_COLUMN, "double").try_cast("bigint")
        ).cast("string"),
    }
    return [
        coalesce(
            *[
                extract_field(alias, data_type)
                for alias in _candidate_column_names(name)
            ],
            fallbacks.get(name, lit(None)),
        ).alias(name)
        for name, data_type in schema.items()
    ]
