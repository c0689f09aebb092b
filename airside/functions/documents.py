"""Strict parsing of complete JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    try_variant_get,
    when,
)

from airside.functions.arrays import bind_once
from airside.functions.numbers import finite_or_null

# Duplicate keys are valid JSON, and the last value is used. Spark only accepts them with this setting.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_END_SENTINEL = "airside: end of document"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_elements(text: Column) -> Column:
    """Parse JSON into an array of variants, wrapping a non-array document as a single element.

    Returns null unless the entire text is valid JSON. Spark's parser stops after the first value and ignores
    trailing content, so a sentinel is appended to verify that the parser reached the end.
    """
    is_json_array = text.rlike(r"\A\s*\[")
    array_json = when(is_json_array, text).otherwise(concat(lit("["), text, lit("]")))
    parsed = from_json(
        concat(lit("["), array_json, lit(f',["{_END_SENTINEL}"]]')),
        "array<array<variant>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_elements(pair: Column) -> Column:
        elements = get(pair, 0)
        reached_end = (size(pair) == 2) & (
            get(get(pair, 1), 0).try_cast("string") == _END_SENTINEL
        )
        return when(reached_end & (is_json_array | (size(elements) == 1)), elements)

    return bind_once(parsed, extract_elements)


def is_object(value: Column) -> Column:
    return value.try_cast("struct<any_field: variant>").isNotNull()


def is_array(value: Column) -> Column:
    return value.try_cast("array<variant>").isNotNull()


def json_value(value: Column, path: str, data_type: str) -> Column:
    """Extract the value at ``path``. Numeric types accept only finite JSON numbers, not numeric strings or booleans."""
    extracted = try_variant_get(value, path, data_type)
    if data_type == "string":
        return extracted
    json_type = schema_of_variant(try_variant_get(value, path, "variant"))
    if data_type == "double":
        return when(~json_type.isin("STRING", "BOOLEAN"), finite_or_null(extracted))
    return when(json_type == "BIGINT", extracted)
