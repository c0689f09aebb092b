"""Helpers for testing column functions on batches of strings."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from airside.sources.tables import create_local_table


def random_texts(alphabet: Sequence[str], length_limit: int) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
        for _ in range(1500)
    ]


def evaluate(
    spark: SparkSession,
    texts: Iterable[str | None],
    column_fn: Callable[[Column], Column],
) -> list:
    df = create_local_table(spark, [(text,) for text in texts], "text string")
    return df.select(column_fn(col("text"))).toArrow().column(0).to_pylist()
