"""Select HTML elements and extract their text."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_size,
    arrow_udf,
    concat,
    get,
    lit,
    regexp_replace,
    regexp_substr,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType

from airside.functions.arrays import bind_once, indices_where
from airside.functions.text import strip

_ATTRIBUTE_PATTERN = (
    r"""[\s/]*+[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)
_TAG_TAIL_PATTERN = rf"(?:{_ATTRIBUTE_PATTERN})*+[\s/]*+>"
_TAG_PATTERN = rf"</?[A-Za-z][^\s/>]*+{_TAG_TAIL_PATTERN}"
_NON_RENDERED_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)[\s>].*?(?:</\1\s*>|\z)"


@dataclass(frozen=True)
class Selector:
    """Matches ``tag`` elements whose ``attribute`` contains the token ``value``, or equals it if ``exact``."""

    tag: str
    value: str | None = None
    attribute: str = "class"
    exact: bool = False

    @property
    def opening(self) -> str:
        """Regex for the start of a matching element's opening tag."""
        tag_pattern = rf"<(?i:{self.tag})(?=[\s/>])"
        if self.value is None:
            return tag_pattern
        escaped = re.escape(self.value)
        quoted_patterns = [
            (
                f"{quote}{escaped}{quote}"
                if self.exact
                else rf"{quote}(?:[^{quote}]*\s)?{escaped}[\s{quote}]"
            )
            for quote in "\"'"
        ]
        value_pattern = "|".join([*quoted_patterns, rf"{escaped}[\s>]"])
        return rf"{tag_pattern}(?=(?:{_ATTRIBUTE_PATTERN})*?\s*+(?i:{self.attribute})\s*=\s*(?:{value_pattern}))"


def strip_non_rendered(page: Column) -> Column:
    """Remove comments, scripts and styles, whose content could be mistaken for markup."""
    return regexp_replace(page, _NON_RENDERED_PATTERN, "")


def find(markup: Column, selector: Selector) -> Column:
    """Return the inner HTML of the first matching element, or null if there is none."""

    def make_state(depth: Column, n_consumed: Column) -> Column:
        return struct(depth.alias("depth"), n_consumed.alias("taken"))

    def update_state(acc: Column, piece: Column) -> Column:
        depth = acc["depth"] + when(_is_closing_tag(piece), -1).otherwise(1)
        return when(acc["depth"] == 0, acc).otherwise(
            make_state(depth, acc["taken"] + (depth > 0).cast("int"))
        )

    def extract_element(pieces: Column) -> Column:
        state = aggregate(
            F.slice(pieces, 2, array_size(pieces)),
            make_state(lit(1), lit(1)),
            update_state,
        )
        return _inner_html(pieces, lit(0), state["taken"])

    remaining_html = regexp_substr(markup, lit(f"(?s){selector.opening}.*"))
    return bind_once(_split_before_tags(remaining_html, selector.tag), extract_element)


def find_all(markup: Column, selector: Selector) -> Column:
    """Return the inner HTML of every matching element, including nested ones, in document order."""

    def extract_elements(pieces: Column, tags: Column) -> Column:
        def match_span(tag: Column, i: Column) -> Column:
            next_tag = get(tags, i + 1)
            end = when(next_tag["level"] == tag["level"], next_tag["place"]).otherwise(
                size(pieces)
            )
            is_match = get(pieces, tag["place"]).rlike(rf"\A{selector.opening}")
            return when(is_match, struct(tag["place"].alias("start"), end.alias("end")))

        spans = sort_array(array_compact(transform(tags, match_span)))
        return transform(
            spans, lambda span: _inner_html(pieces, span["start"], span["end"])
        )

    split_html = _split_before_tags(markup, selector.tag)
    return bind_once(
        split_html,
        lambda pieces: bind_once(
            _sort_tags_by_level(pieces), lambda tags: extract_elements(pieces, tags)
        ),
    )


def extract_text(markup: Column) -> Column:
    """Convert HTML to plain text by removing tags, decoding entities and trimming whitespace."""

    def decode_entities(texts: pa.Array) -> pa.Array:
        has_entity = pc.match_substring(texts, "&").fill_null(False)
        decoded = pa.array(
            map(html.unescape, texts.filter(has_entity).to_pylist()), texts.type
        )
        return pc.replace_with_mask(texts, has_entity, decoded)

    return strip(
        arrow_udf(decode_entities, StringType())(
            regexp_replace(markup, _TAG_PATTERN, "")
        )
    )


def _split_before_tags(markup: Column, tag: str) -> Column:
    return split(markup, rf"(?i)(?=</?{tag}[\s/>])")


def _is_closing_tag(piece: Column) -> Column:
    return piece.startswith("</")


def _sort_tags_by_level(pieces: Column) -> Column:
    """Sort tags by nesting ``level`` and index (``place``), so that each closing tag follows its opening tag.

    A tag's level is the number of preceding opening tags minus the number of closing tags.
    """

    def make_tag(level: Column, index: Column) -> Column:
        return struct(level.alias("level"), index.alias("place"))

    opening = transform(
        indices_where(pieces, lambda piece, _: ~_is_closing_tag(piece)),
        lambda i, n: make_tag(2 * n - i, i),
    )
    closing = transform(
        indices_where(pieces, lambda piece, _: _is_closing_tag(piece)),
        lambda i, n: make_tag(i - 2 * n - 1, i),
    )
    return sort_array(concat(opening, closing))


def _inner_html(pieces: Column, start: Column, end: Column) -> Column:
    return regexp_replace(
        array_join(F.slice(pieces, start + 1, end - start), ""),
        rf"\A{_TAG_PATTERN}",
        "",
    )
