"""Lexicon-based text normalisation, sentiment scoring and language detection."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    element_at,
    flatten,
    get,
    lit,
    size,
    sqrt,
    transform,
    when,
)

from airside.functions import porter
from airside.functions.arrays import (
    bind_once,
    select_and_filter,
    indices_where,
    value_counts,
)
from airside.functions.text import stems, words
from airside.operators.dictionary import MAX_INLINE_ENTRIES, LookupTable

# VADER constants from Hutto and Gilbert (2014): the weight of a booster one, two and three words away,
# the negation multiplier, and the constant that normalises a sum of scores to (-1, 1).
_BOOST_BY_DISTANCE = [1.0, 0.95, 0.9]
_NEGATION_FACTOR = -0.74
_NORMALISATION_ALPHA = 15


class Lexicon:
    """Text operators over a table of ``word``, ``is_stop``, ``langs``, ``valence``, ``boost``, ``is_negator``."""

    def __init__(self, table: DataFrame, max_inline: int = MAX_INLINE_ENTRIES):
        self._table = table
        self._max_inline = max_inline

    @property
    def stop_words(self) -> DataFrame:
        return self._table.filter("is_stop").select("word")

    @cached_property
    def grammar_stems(self) -> frozenset[str]:
        """Stems of negators, boosters and function words: closed-class words with no topical meaning."""
        is_closed_class = (
            col("is_negator") | col("boost").isNotNull() | (array_size("langs") > 0)
        )
        return frozenset(
            porter.stem(row.word)
            for row in self._table.filter(is_closed_class).select("word").collect()
        )

    def normalise(self, df: DataFrame, text: str, output_col: str) -> DataFrame:
        """Tokenise the text, remove stop words and write the space-separated stems to ``output_col``."""
        tokens_df = self._stops.look_up(
            df, words(col(text)), lambda word, stop: when(stop.isNull(), word), "kept"
        )
        return tokens_df.withColumn(
            output_col, array_join(stems(col("kept")), " ")
        ).drop("kept")

    def with_sentiment(
        self, df: DataFrame, tokens: Column, output_col: str = "sentiment"
    ) -> DataFrame:
        """Add a sentiment score from -1 to 1 and ``n_scored``, the number of tokens with a valence."""
        lookup_df = self._polarities.look_up(
            df, tokens, lambda _, entry: entry, "polarities"
        )
        scored_df = lookup_df.withColumn(
            "scores", bind_once(col("polarities"), _score_words)
        )
        polarity = aggregate(
            "scores",
            lit(0.0),
            lambda acc, x: acc + x,
            lambda total: total / sqrt(total * total + _NORMALISATION_ALPHA),
        )
        new_cols = {
            "n_scored": array_size("scores").cast("bigint"),
            output_col: F.round(polarity, 4),
        }
        return scored_df.withColumns(new_cols).drop("polarities", "scores")

    def with_language(self, df: DataFrame, text: str) -> DataFrame:
        """Add ``lang`` (the language with the most function-word matches, null on a tie), ``hits`` and ``is_english``."""
        lookup_df = self._languages.look_up(
            df, words(col(text)), lambda _, entry: entry["langs"], "votes"
        )
        votes_df = lookup_df.withColumn(
            "votes", value_counts(flatten(array_compact("votes")))
        )
        max_hits = coalesce(array_max("votes.count"), lit(0))
        top_langs = F.filter("votes", lambda language: language["count"] == max_hits)[
            "item"
        ]
        lang = when(size(top_langs) == 1, get(top_langs, 0))
        new_cols = {
            "lang": lang,
            "hits": max_hits.cast("bigint"),
            "is_english": lang.eqNullSafe("en"),
        }
        return votes_df.withColumns(new_cols).drop("votes")

    def english_only(self, df: DataFrame, text: str) -> DataFrame:
        """Return the rows whose text is detected as English."""
        english_filter = select_and_filter(
            col("is_english"), lambda is_english: is_english
        )
        return (
            self.with_language(df, text)
            .select(*df.columns, english_filter)
            .select(*df.columns)
        )

    @cached_property
    def _stops(self) -> LookupTable:
        return LookupTable(
            self._table.filter("is_stop").select("word", "is_stop"),
            "word",
            self._max_inline,
        )

    @cached_property
    def _polarities(self) -> LookupTable:
        affects_sentiment = (
            col("valence").isNotNull() | col("boost").isNotNull() | col("is_negator")
        )
        entries = self._table.filter(affects_sentiment).select(
            "word", "valence", "boost", "is_negator"
        )
        return LookupTable(entries, "word", self._max_inline)

    @cached_property
    def _languages(self) -> LookupTable:
        entries = self._table.select(
            "word", array_distinct(array_compact("langs")).alias("langs")
        )
        return LookupTable(entries.filter(size("langs") > 0), "word", self._max_inline)


def _score_words(entries: Column) -> Column:
    """Return each scored token's valence, adjusted for the unscored boosters and negators just before it."""

    def score_token(index: Column) -> Column:
        def apply_modifier(acc: Column, distance: Column) -> Column:
            preceding = get(entries, index - distance)
            boost = coalesce(preceding["boost"], lit(0.0)) * element_at(
                lit(_BOOST_BY_DISTANCE), distance
            )
            boosted = when(acc < 0, acc - boost).otherwise(acc + boost)
            adjusted = when(
                preceding["is_negator"], boosted * _NEGATION_FACTOR
            ).otherwise(boosted)
            return when(
                preceding.isNull() | preceding["valence"].isNotNull(), acc
            ).otherwise(adjusted)

        distances = lit(list(range(1, len(_BOOST_BY_DISTANCE) + 1)))
        return aggregate(distances, get(entries, index)["valence"], apply_modifier)

    return transform(
        indices_where(entries, lambda entry, _: entry["valence"].isNotNull()),
        score_token,
    )
