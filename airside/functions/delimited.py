"""Parse CSV text into arrays of records and fields.

Spark's CSV reader assumes one schema for all files and does not report a record's field count. Use these
expressions when headers differ between files, or when records must be numbered and validated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

# Possessive quantifiers never backtrack, so a field of any length is matched in constant stack space.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+{_UNQUOTED_CONTENT_PATTERN}'


def records(text: Column) -> Column:
    """Split CSV text into records, preserving line breaks inside quotes and skipping blank lines."""
    matches = regexp_extract_all(
        text, lit(rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"), 1
    )
    return array_remove(matches, "")


def fields(record: Column) -> Column:
    """Split a record into unquoted fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        content = replace(
            regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1"),
            lit('""'),
            lit('"'),
        )
        return (
            when(field.isin("", '"', '""'), None)
            .when(field.startswith('"'), content)
            .otherwise(field)
        )

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1),
        unquote,
    )
