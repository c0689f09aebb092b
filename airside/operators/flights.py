"""Schema unification across all versions of the on-time flight records, and flight disruption predicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    decode,
    get,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from airside.functions.arrays import bind_once
from airside.functions.dates import try_make_date, parse_day
from airside.functions.numbers import to_numeric
from airside.schemas import DELAY_CAUSES, FLIGHTS

# Column names in later schema versions that differ from the legacy names by more than case and underscores.
_COLUMN_ALIASES = {
    "fldate": "date",
    "opcarrier": "uniquecarrier",
    "airlinecode": "uniquecarrier",
    "opcarrierflnum": "flightnum",
    "flnumber": "flightnum",
}
_DATE_PARTS = ("year", "month", "dayofmonth")
_CSV_COLUMNS = (*FLIGHTS, *_DATE_PARTS)

LEGACY_ENCODING = "ISO-8859-1"
DELAY_THRESHOLD_MINUTES = 15
WEATHER_CANCELLATION_CODE = "B"


def unify_schema(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Conform any schema version to the unified schema, with ``passthrough_columns`` first. No rows are dropped."""
    renamed = df.toDF(
        *[
            name if name in passthrough_columns else _unify_column_name(name)
            for name in df.columns
        ]
    )
    types = dict(renamed.dtypes)

    def cast_column(name: str, data_type: str) -> Column:
        return (
            to_numeric(renamed[name], types[name], data_type)
            if name in types
            else lit(None).cast(data_type)
        )

    date_candidates = (
        [parse_day(renamed["date"].cast("string"))] if "date" in types else []
    )
    if not date_candidates or "year" in types:
        date_candidates.append(
            try_make_date(*[cast_column(part, "bigint") for part in _DATE_PARTS])
        )
    casts = {
        name: cast_column(name, dtype)
        for name, dtype in FLIGHTS.items()
        if name != "date" and types.get(name) != dtype
    }
    return renamed.withColumns(casts | {"date": coalesce(*date_candidates)}).selectExpr(
        *passthrough_columns, *FLIGHTS
    )


def filter_from_year(df: DataFrame, year: int) -> DataFrame:
    """Keep flights from ``year`` onwards. Filtering on the source columns lets predicate pushdown skip whole files."""
    return df.filter(
        col("year") >= year if "year" in df.columns else col("fl_date") >= f"{year:04d}"
    )


def _unify_column_name(name: str) -> str:
    normalized = name.lower().replace("_", "")
    return _COLUMN_ALIASES.get(normalized, normalized)


def describe_csv_header(header: Column) -> Column:
    """Return a struct of the header's field count and the 1-based position of each flight column (0 if absent)."""
    aliases = create_map(
        *[lit(name) for pair in _COLUMN_ALIASES.items() for name in pair]
    )
    normalized = split(replace(lower(header), lit("_")), ",")
    names = transform(
        normalized, lambda name: coalesce(try_element_at(aliases, name), name)
    )

    def describe(bound_names: Column) -> Column:
        positions = transform(
            lit(list(_CSV_COLUMNS)),
            lambda name: array_position(bound_names, name).cast("int"),
        )
        return struct(size(bound_names).alias("width"), positions.alias("places"))

    return bind_once(names, describe)


def decode_csv_line(line: Column, header: Column) -> Column:
    """Decode a raw line as ISO-8859-1 for the legacy schema (no date column), and as UTF-8 otherwise."""
    is_legacy = header["places"][_CSV_COLUMNS.index("date")] == 0
    return when(is_legacy, decode(line, LEGACY_ENCODING)).otherwise(
        make_valid_utf8(line.cast("string"))
    )


def nullify_missing_field(field: Column, name: str) -> Column:
    """Convert empty fields and ``NA`` to null. ``NA`` is kept in the carrier column, where it is a valid code."""
    null_markers = [""] if _unify_column_name(name) == "uniquecarrier" else ["", "NA"]
    return when(~field.isin(null_markers), field)


def parse_csv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse lines with header metadata, returning unified flights and lines rejected for a wrong field count."""
    n_fields = octet_length("line") - octet_length(replace("line", lit(","))) + 1
    has_valid_field_count = n_fields == col("header.width")
    lines = lines.filter(col("line") != "")

    def extract_field(index: int, name: str) -> Column:
        text = get("fields", col("header.places")[index] - 1)
        return (
            nullify_missing_field(text, name) if FLIGHTS.get(name) == "string" else text
        ).alias(name)

    split_lines = lines.filter(has_valid_field_count).withColumn(
        "fields", split("line", ",")
    )
    raw_flights = split_lines.select(
        "file_id",
        "line_no",
        *[extract_field(index, name) for index, name in enumerate(_CSV_COLUMNS)],
    )
    return unify_schema(raw_flights, "file_id", "line_no"), lines.filter(
        ~has_valid_field_count
    ).select("file_id", "path", "line_no", "line")


def is_delayed() -> Column:
    """Check whether any delay cause has a positive number of minutes, ignoring null causes."""
    return greatest(*DELAY_CAUSES) > 0


def is_cancelled() -> Column:
    return col("cancelled") == 1


def is_diverted() -> Column:
    return col("diverted") == 1


def is_weather_delayed() -> Column:
    return col("weatherdelay") > DELAY_THRESHOLD_MINUTES


def is_weather_cancelled() -> Column:
    return col("cancellationcode") == WEATHER_CANCELLATION_CODE


def disruption_counts() -> list[Column]:
    """Return aggregate expressions that count total, delayed, cancelled and diverted flights."""
    return [
        count("*").alias("n_flights"),
        count_if(is_delayed()).alias("n_delayed"),
        count_if(is_cancelled()).alias("n_cancelled"),
        count_if(is_diverted()).alias("n_diverted"),
    ]
