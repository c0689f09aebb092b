"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, format_string, lit, size, sort_array

from airside.sources.tables import create_local_table

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "1234 5678 !!!",
    "  two  spaces \n\n and\ttabs \r\n at the end  ",
    "it's I'LL we've 's ''d",
    "no break   em  space　 next\u0085 line \x1c\x1f\x00 controls",
    "naïve café 東京タワー Привет 🙂🙂 é ½ ٣",
    "<|endoftext|>",
]

# Column names that the operators use internally or that require quoting.
CLASHING_NAMES = [
    "doc",
    "stamp",
    "others",
    "found",
    "row",
    "id",
    "node",
    "count",
    "draw",
    "start",
    "label",
    "a.b",
]

_SYLLABLES = {
    "en": ["the", "ing", "wh", "and", "ly", "sh", "ould", "ight"],
    "de": ["sch", "ung", "ein", "keit", "zu", "ä", "ge", "lich"],
    "fr": ["eau", "é", "oi", "que", "ment", "ç", "eux", "ai"],
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_texts_df(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    return create_local_table(
        spark, zip(ids or range(len(texts)), texts), "doc_id bigint, text string"
    ).repartition(3)


def find_hash_collision_texts(spark: SparkSession) -> list[str]:
    """Return two three-word texts that share no words but collide under Spark's 32-bit hash."""
    texts = spark.range(400_000).select(
        format_string("a%1$d b%1$d c%1$d", "id").alias("text")
    )
    groups = texts.groupBy(F.hash("text")).agg(
        sort_array(collect_list("text")).alias("texts")
    )
    return groups.filter(size("texts") == 2).agg(F.min("texts")).first()[0]


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*", *[lit(name).alias(name) for name in [*CLASHING_NAMES, *extra_names]]
    )


def keeps_clashing_columns(df: DataFrame) -> bool:
    return all(row[name] == name for row in df.collect() for name in CLASHING_NAMES)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
