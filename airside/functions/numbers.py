"""Strict number parsing. Invalid input returns null, with or without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nanvl,
    substring_index,
    try_divide,
    when,
)

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"
_FLOAT_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def finite_or_null(value: Column) -> Column:
    """Replace infinities and NaN with null. Both are detected because multiplying them by zero gives NaN."""
    return nanvl(value * 0 + value, lit(None))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse digits with an optional sign and fractional part. Integer types truncate toward zero."""
    if data_type == "double":
        return when(
            text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
        )
    return when(
        text.rlike(_DECIMAL_PATTERN), substring_index(text, ".", 1).try_cast(data_type)
    )


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type`` without coercion: ``1.5`` is not a valid integer."""
    if data_type == "string":
        return text
    if data_type == "double":
        return when(text.rlike(_FLOAT_PATTERN), finite_or_null(text.try_cast("double")))
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def to_numeric(value: Column, from_type: str, to_type: str) -> Column:
    """Cast a string or number to the numeric type ``to_type``. Invalid or out-of-range values become null."""
    if from_type == to_type:
        return value
    if from_type == "string":
        return parse_decimal(value, to_type)
    if (from_type, to_type) == ("double", "bigint"):
        # The cast alone would clamp 2**63 to the maximum bigint.
        return when(value < float(2**63), value.try_cast(to_type))
    return value.try_cast(to_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)
