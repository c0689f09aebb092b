"""Helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    explode,
    get,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, and for every element when it is used inside a lambda.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def select_and_filter(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Select ``value`` and drop the rows where it does not satisfy ``condition``.

    Use this for expensive expressions. A regular filter is pushed below the projection and evaluates them again.
    """
    return explode(F.filter(array(value), condition))


def indices_where(
    items: Column, condition: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indices where ``condition(item, index)`` is true."""
    return array_compact(
        transform(items, lambda item, index: when(condition(item, index), index))
    )


def value_counts(items: Column) -> Column:
    """Return a ``struct(item, count)`` for each distinct item, in ascending order. Items must not be null."""

    def run_length_encode(sorted_items: Column) -> Column:
        starts = indices_where(
            sorted_items,
            lambda item, index: ~item.eqNullSafe(get(sorted_items, index - 1)),
        )

        def encode_run(start: Column, next_start: Column) -> Column:
            length = coalesce(next_start, size(sorted_items)) - start
            return struct(get(sorted_items, start).alias("item"), length.alias("count"))

        return bind_once(
            starts,
            lambda bound: transform(
                bound, lambda start, i: encode_run(start, get(bound, i + 1))
            ),
        )

    return bind_once(sort_array(items), run_length_encode)
