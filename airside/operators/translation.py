"""Translate non-English texts, either word by word with a glossary or chunk by chunk with a translation service.

Both methods read ``text``, ``lang`` and ``is_english``, and add ``english``, ``share_translated`` (the fraction of
words translated), ``error`` and one of these ``status`` values:

- ``translated``, ``partly_translated`` or ``untranslated``: all, some or none of the words were replaced.
- ``already_english``, or ``no_words`` for a text without letters or a placeholder such as ``[deleted]``.
- ``unknown_language``: the glossary does not cover the text's language, or none was detected.
- ``failed``: the service raised an exception, which is recorded in ``error``.

Untranslated text is passed through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    transform,
    try_divide,
    when,
    zip_with,
)

from airside.functions.text import chunk_text
from airside.operators.dictionary import LookupTable
from airside.schemas import to_ddl
from airside.sources.tables import create_local_table

# Takes a text chunk and its language (None if unknown), and returns the English translation or raises an exception.
Translator = Callable[[str, str | None], str]

MAX_CHUNK_LENGTH = 5000
GLOSSARY_SCHEMA = {"lang": "string", "word": "string", "english": "string"}

# Common Spanish, French and German travel vocabulary, with English translations.
_TRAVEL_WORDS = {
    "es": """
        asiento=seat avión=plane bueno=good café=coffee cambiaron=changed cancelado=cancelled
        cómodo=comfortable con=with de=of el=the en=in equipaje=luggage es=is espera=wait estaba=was fue=was
        la=the lento=slow lo=it los=the malo=bad mi=my mí=me muy=very no=not para=for pequeño=small pero=but
        pésimo=terrible reembolso=refund retraso=delay una=a vuelo=flight y=and
    """,
    "fr": """
        à=at abîmé=damaged agréable=pleasant annulé=cancelled attendu=waited avec=with avons=have
        bagage=luggage billet=ticket dans=in de=of départ=departure est=is et=and était=was étroit=narrow je=I
        la=the le=the lent=slow les=the mais=but mon=my nous=we pas=not repas=meal retard=delay reviens=return
        siège=seat sur=on très=very un=a vol=flight
    """,
    "de": """
        aber=but anschluss=connection auf=on bequem=comfortable das=the dem=the den=the der=the die=the
        eng=cramped fliege=fly flug=flight für=for fußraum=legroom großzügig=generous günstig=cheap ich=I
        imbiss=snack ist=is koffer=suitcase mein=my mit=with nach=to nicht=not sehr=very sitz=seat spät=late
        und=and verspätung=delay war=was warteten=waited weg=way wir=we zu=too
    """,
}

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*+"
_PLACEHOLDERS = ("[deleted]", "[removed]")


def travel_glossary(spark: SparkSession) -> DataFrame:
    """Return a small sample glossary. It is not intended for production use."""
    entries = [
        (lang, *pair.split("="))
        for lang, pairs in _TRAVEL_WORDS.items()
        for pair in pairs.split()
    ]
    return create_local_table(spark, entries, to_ddl(GLOSSARY_SCHEMA))


def translate_with_glossary(texts: DataFrame, glossary: DataFrame) -> DataFrame:
    """Translate each word with a case-insensitive ``glossary`` lookup for the text's language.

    If a word has several translations, the first in sort order is used. The output is meant for bag-of-words
    analysis, not for reading. Words are translated independently, so texts are not chunked.
    """
    valid_glossary = glossary.dropna(subset=list(GLOSSARY_SCHEMA))
    languages = [row.lang for row in valid_glossary.select("lang").distinct().collect()]
    entries = valid_glossary.groupBy(_glossary_key(col("word")).alias("key")).agg(
        F.min("english").alias("english")
    )
    is_translatable = _needs_translation() & col("lang").isin(languages)
    tokens = regexp_extract_all("text", lit(rf"{_WORD_PATTERN}|\P{{L}}++"), 0)
    tokenized = texts.withColumn("parts", when(is_translatable, tokens))
    translated = LookupTable(entries, "key").look_up(
        tokenized, transform("parts", _glossary_key), lambda _, entry: entry, "glosses"
    )
    translations = col("glosses")["english"]
    english = array_join(
        zip_with(
            translations,
            "parts",
            lambda translation, token: coalesce(translation, token),
        ),
        "",
    )
    share_translated = try_divide(
        array_size(array_compact(translations)),
        regexp_count("text", lit(_WORD_PATTERN)),
    )
    return translated.select(
        *texts.columns,
        *_result_columns(english, share_translated, lit(None).cast("string")),
    )


def translate(
    texts: DataFrame, translator: Translator, chunk_length: int = MAX_CHUNK_LENGTH
) -> DataFrame:
    """Translate texts with ``translator``, in chunks of at most ``chunk_length`` characters.

    If any chunk fails, the whole text is left unchanged. English texts are never sent from the JVM to Python workers.
    """

    def translate_text(chunks: list[str] | None, lang: str | None) -> dict[str, str]:
        try:
            return (
                {}
                if chunks is None
                else {
                    "english": " ".join(
                        translator(chunk, lang) for chunk in chunks if chunk
                    )
                }
            )
        except Exception as error:
            return {"error": f"{type(error).__name__}: {error}"}

    def translate_batch(chunks: pa.Array, langs: pa.Array) -> pa.Array:
        results = map(translate_text, chunks.to_pylist(), langs.to_pylist())
        return pa.array(
            results, pa.struct({"english": pa.string(), "error": pa.string()})
        )

    # Service responses can vary between calls, so Spark must not re-evaluate the UDF for a filter on its result.
    translate_udf = arrow_udf(
        translate_batch, "english string, error string"
    ).asNondeterministic()
    translated = texts.withColumn(
        "answer",
        translate_udf(
            when(_needs_translation(), chunk_text(col("text"), chunk_length)), "lang"
        ),
    )
    english = col("answer.english")
    return translated.select(
        *texts.columns,
        *_result_columns(english, when(english.isNotNull(), 1.0), col("answer.error")),
    )


def _glossary_key(word: Column) -> Column:
    return concat_ws("\t", "lang", lower(word))


def _needs_translation() -> Column:
    return (
        ~col("is_english")
        & col("text").rlike(r"\p{L}")
        & ~col("text").isin(*_PLACEHOLDERS)
    )


def _result_columns(
    english: Column, share_translated: Column, error: Column
) -> list[Column]:
    status = (
        when(col("is_english"), "already_english")
        .when(share_translated == 1, "translated")
        .when(share_translated > 0, "partly_translated")
        .when(share_translated == 0, "untranslated")
        .when(error.isNotNull(), "failed")
        .when(_needs_translation(), "unknown_language")
        .otherwise("no_words")
    )
    columns = {
        "english": coalesce(english, "text"),
        "status": status,
        "share_translated": share_translated,
        "error": error,
    }
    return [value.alias(name) for name, value in columns.items()]
