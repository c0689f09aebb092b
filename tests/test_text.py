"""Tests for tokenisation, stemming, chunking, lookups, translation and frequent terms."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, split

from airside.functions import porter, text
from airside.operators.frequent import find_frequent_items
from airside.operators.lexicon import Lexicon
from airside.operators.tfidf import TfidfVectoriser, fit_vocabulary
from airside.operators.translation import translate
from airside.plans import language, voice
from airside.sources.scratch import materialize
from airside.sources.tables import create_local_table, read_table
from airside.statements import load_statement
from tests import brute_force, odd_rows
from tests.columns import evaluate, random_texts
from tests.compare import assert_same_rows, records, run_sql
from tests.tables import read_rows

# Examples from Porter's paper, with the expected stem after all steps of the algorithm.
STEMS = """
    caresses=caress ponies=poni ties=ti cats=cat feed=feed agreed=agre plastered=plaster bled=bled motoring=motor
    sing=sing conflated=conflat troubled=troubl sized=size hopping=hop falling=fall hissing=hiss fizzed=fizz
    failing=fail filing=file happy=happi sky=sky relational=relat conditional=condit rational=ration
    digitizer=digit conformabli=conform vietnamization=vietnam hopefulness=hope sensibiliti=sensibl
    triplicate=triplic formative=form electrical=electr revival=reviv replacement=replac adoption=adopt
    communism=commun probate=probat rate=rate cease=ceas controll=control roll=roll generalizations=gener
    oscillators=oscil
"""


def test_stemmer_matches_published_examples():
    expected = dict(pair.split("=") for pair in STEMS.split())
    assert {word: porter.stem(word) for word in expected} == expected


def test_stemmer_excludes_later_algorithm_revisions():
    assert [
        porter.stem(word) for word in ("delays", "possibly", "analogy", "is", "cafés")
    ] == [
        "delai",
        "possibli",
        "analogi",
        "is",
        "café",
    ]


def test_stemmer_matches_sql_on_random_words(spark, tables):
    rng = random.Random(3)
    suffixes = """
        s ss ies eed ed ing y ll e ion ational tional izer abli eli ization ator aliti biliti icate ative alize
        ful ness ement ous
    """.split()
    words = [
        stem + "".join(rng.choices(suffixes, k=rng.randrange(3)))
        for stem in random_texts("aeyyltsbwé", 7) * 4
    ]
    data_dir = tables(
        forum_comments=[
            odd_rows.make_comment("c", content=" ".join(words), arrival_no=1)
        ]
    )
    assert_same_rows(
        language.stem_vocabulary(spark, data_dir),
        run_sql(data_dir, load_statement("stem_vocabulary")),
    )


def test_tokenisation_follows_unicode_rules(spark):
    texts = random_texts("aÉİß座_9١½Ⅷ'’-😤\u0301\u200b \t\n\xa0\u2003\x85", 25)
    assert evaluate(spark, texts, text.words) == [
        brute_force.words(value) for value in texts
    ]


def test_stemming_preserves_null_and_empty_arrays(spark):
    stemmed = evaluate(
        spark,
        ["delays cancelled", None, "", "seats"],
        lambda value: text.stems(text.words(value)),
    )
    assert stemmed == [["delai", "cancel"], None, [], ["seat"]]


@pytest.mark.parametrize("limit", [1, 2, 7])
def test_chunking_matches_reference_on_random_texts(spark, limit):
    texts = random_texts("abc😤  \n\xa0", 40)
    expected = [brute_force.split_into_chunks(value, limit) for value in texts]
    assert (
        evaluate(spark, texts, lambda value: text.chunk_text(value, limit)) == expected
    )


def test_chunking_handles_long_text_with_mixed_width_characters(spark):
    long_text = "a😤" * 200_000
    assert evaluate(spark, [long_text], lambda value: text.chunk_text(value, 5000)) == [
        brute_force.split_into_chunks(long_text, 5000)
    ]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_chunking_matches_reference_on_all_source_texts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        {
            "kind": kind,
            "arrival_no": row["arrival_no"],
            "chunk_no": chunk_no,
            "chunk": chunk,
        }
        for kind, table in voice.TEXT_TABLES.items()
        for row in read_rows(data_dir, table)
        if (body := row.get("content", row.get("review"))) is not None
        for chunk_no, chunk in enumerate(
            brute_force.split_into_chunks(body, 5000), start=1
        )
    ]
    assert_same_rows(language.text_chunks(spark, data_dir), expected)


def test_sentiment_matches_hand_calculated_scores(spark, odd_dir):
    raw_scores = {
        "seat": 0,
        "good": 1.9,
        "good bad": 1.9 - 2.5,
        "super good": 1.9 + 0.293,
        "super bad": -2.5 - 0.293,
        "bare seat good": 1.9 - 0.95 * 0.293,
        "super seat seat good": 1.9 + 0.9 * 0.293,
        "super seat seat seat good": 1.9,
        "not super good": (1.9 + 0.293) * -0.74,
        "super not good": 1.9 * -0.74 - 0.95 * 0.293,
        "never good": (1.9 + 0.1) * -0.74,
    }
    texts_df = create_local_table(spark, zip(raw_scores), "text string")
    scored_df = Lexicon(read_table(spark, odd_dir, "lexicon")).with_sentiment(
        texts_df, split("text", " ")
    )
    actual = dict(scored_df.select("text", "sentiment").collect())
    assert actual == {
        phrase: round(score / math.sqrt(score**2 + 15), 4)
        for phrase, score in raw_scores.items()
    }
    assert actual["good"] == 0.4404


def test_lexicon_join_fallback_matches_inline_lookup(spark, odd_dir):
    def apply_lexicon(lexicon: Lexicon):
        posts_df = read_table(spark, odd_dir, "forum_posts").select(
            "pulled_at", "content"
        )
        yield lexicon.normalise(posts_df, "content", "content")
        yield lexicon.with_sentiment(posts_df, text.words(col("content")))
        yield lexicon.with_language(posts_df, "content")

    lexicon_df = read_table(spark, odd_dir, "lexicon")
    for joined_df, inlined_df in zip(
        apply_lexicon(Lexicon(lexicon_df, max_inline=0)),
        apply_lexicon(Lexicon(lexicon_df)),
    ):
        assert_same_rows(joined_df, inlined_df)


def test_vocabulary_join_fallback_matches_inline_lookup(spark, odd_dir):
    documents_df = materialize(voice.voice_documents(spark, odd_dir), "documents")
    vocabulary_df = materialize(fit_vocabulary(documents_df), "vocabulary")
    assert_same_rows(
        TfidfVectoriser(vocabulary_df, max_inline=0).weights(documents_df),
        TfidfVectoriser(vocabulary_df).weights(documents_df),
    )


def test_translation_runs_in_chunks_and_keeps_original_on_failure(spark):
    def fake_translate(chunk: str, lang: str | None) -> str:
        if "roto" in chunk or len(chunk) > 10:
            raise ConnectionError("service is down")
        return chunk.upper()

    input_rows = [
        ("el vuelo fue muy lento", "es", False),
        ("el asiento roto", "es", False),
        ("fine", "en", True),
        (None, None, False),
    ]
    texts_df = create_local_table(
        spark, input_rows, "text string, lang string, is_english boolean"
    )
    translated_df = translate(
        materialize(texts_df.coalesce(1), "texts"), fake_translate, 10
    )
    assert [
        row.text for row in translated_df.filter("status = 'translated'").collect()
    ] == ["el vuelo fue muy lento"]
    assert [
        tuple(row)
        for row in translated_df.select("english", "status", "error").collect()
    ] == [
        ("EL VUELO FUE MUY LENTO", "translated", None),
        ("el asiento roto", "failed", "ConnectionError: service is down"),
        ("fine", "already_english", None),
        (None, "no_words", None),
    ]


def test_default_translation_translates_foreign_texts_and_preserves_all_rows(
    spark, odd_dir
):
    rows = records(language.text_translation(spark, odd_dir))
    n_posts, n_comments, n_reviews = (
        len(odd_rows.TABLES[table]) for table in voice.TEXT_TABLES.values()
    )
    field_counts = Counter(row["field"] for row in rows)
    assert field_counts == {
        "title": n_posts + n_reviews,
        "body": n_posts + n_comments + n_reviews,
    }
    assert {row["original"]: row["english"] for row in rows}[
        "el vuelo muy malo"
    ] == "the flight very bad"
    assert all(
        row["english"] == row["original"] for row in rows if not row["share_translated"]
    )
    assert "failed" not in {row["status"] for row in rows}


def test_custom_glossary_translates_titles_and_reports_coverage(
    spark, tables, tmp_path
):
    (tmp_path / "glossary.csv").write_text(
        "lang,word,english\nes,el,the\nes,Vuelo,flight\nfr,maleta,wrong\nes,mi,\n"
    )
    posts = [
        odd_rows.post("p1", title="¡VUELO!", content="El vuelo:\nmi maleta, 2"),
        odd_rows.post("p2", title="Ok"),
    ]
    comments = [
        odd_rows.make_comment("c", content=content)
        for content in ("[deleted]", "same here.", "très", None)
    ]
    data_dir = tables(
        forum_posts=posts, forum_comments=comments, lexicon=odd_rows.TABLES["lexicon"]
    )
    translated_df = language.text_translation(
        spark, data_dir, f"{tmp_path}/glossary.csv"
    )
    assert Counter(
        map(
            tuple,
            translated_df.select("english", "status", "share_translated").collect(),
        )
    ) == Counter(
        [
            ("¡flight!", "translated", 1.0),
            ("the flight:\nmi maleta, 2", "partly_translated", 0.5),
            ("Ok", "already_english", None),
            (posts[1]["content"], "already_english", None),
            ("[deleted]", "no_words", None),
            ("same here.", "unknown_language", None),
            ("très", "untranslated", 0.0),
            (None, "no_words", None),
        ]
    )
    assert [
        row.field for row in translated_df.filter("status = 'translated'").collect()
    ] == ["title"]


def assert_frequent(
    estimates: list[tuple], exact_counts: Counter, min_share: float, max_error: float
) -> None:
    group_totals = Counter()
    for (group, _), count in exact_counts.items():
        group_totals[group] += count
    assert {
        key
        for key, count in exact_counts.items()
        if count >= min_share * group_totals[key[0]]
    } <= {row[:2] for row in estimates}
    for group, item, estimate, total in estimates:
        assert total == group_totals[group]
        assert (
            exact_counts[group, item]
            <= estimate
            <= exact_counts[group, item] + max_error * total
        )
        assert exact_counts[group, item] >= (min_share - max_error) * total


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
def test_frequent_term_estimates_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    documents = records(voice.voice_documents(spark, data_dir))
    exact_counts = Counter(
        (row["code"], term)
        for row in documents
        for term in brute_force.terms(row["content"])
    )
    assert_frequent(
        voice.frequent_terms_approx(spark, data_dir).collect(),
        exact_counts,
        0.002,
        0.00025,
    )


def test_finds_frequent_items_in_long_tailed_data_with_few_counters(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice("aab"),
            [str(int(rng.paretovariate(0.4))) for _ in range(rng.randrange(20))],
        )
        for _ in range(3000)
    ] + [("a", ["latecomer"] * 1500)]
    exact_counts = Counter((group, item) for group, items in rows for item in items)
    estimates = find_frequent_items(
        create_local_table(spark, rows, "group string, items array<string>"), 0.05, 40
    ).collect()
    assert_frequent(estimates, exact_counts, 0.05, 1 / 40)
    assert any(
        estimate > exact_counts[group, item] for group, item, estimate, _ in estimates
    )
