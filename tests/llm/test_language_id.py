import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import language_id, queries
from skyledger.llm.language_id import identify_language, learn_profiles
from tests.llm.corpus import make_documents_df, generate_text

ALPHABETS = {"greek": "αβγδεζηθ", "latin": "abcdefgh", "mixed": "abcdwxyz"}


def create_labelled_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(2)
    rows = [
        (lang, generate_text(rng, 3_000, letters))
        for lang, letters in ALPHABETS.items()
    ]
    return learn_profiles(
        create_labelled_df(
            spark, [*rows, (None, "qqq"), ("none", "12"), ("none", None)]
        )
    )


def predict_languages(spark, texts: list, profiles) -> list[tuple]:
    predictions_df = identify_language(
        make_documents_df(spark, list(enumerate(texts))), profiles
    ).orderBy("doc_id")
    return [(row.lang_pred, row.score) for row in predictions_df.collect()]


def test_profile_contains_distinct_ngrams_of_padded_words(spark):
    text = "Abc, abc de-f 12 ÉÉ " + generate_text(random.Random(0), 45_000, "ab")
    padded = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
    ngrams = {
        w[i : i + n] for w in padded for n in range(1, 5) for i in range(len(w) - n + 1)
    }
    assert len(
        learn_profiles(create_labelled_df(spark, [("x", text)])).grams["x"]
    ) == len(ngrams - {" "})


def test_score_matches_out_of_place_distance(spark, profiles):
    text = generate_text(random.Random(5), 200, "abcdefz")
    doc_ngrams = learn_profiles(
        create_labelled_df(spark, [("own", text)]), size=300
    ).grams["own"]
    scores = {}
    for lang, ngrams in profiles.grams.items():
        ranks = {ngram: rank for rank, ngram in enumerate(ngrams)}
        distances = [
            abs(ranks[g] - i) if g in ranks else profiles.size
            for i, g in enumerate(doc_ngrams)
        ]
        scores[lang] = 1 - np.mean(distances) / profiles.size
    best_lang = max(scores, key=scores.get)
    assert predict_languages(spark, [text], profiles) == [
        (best_lang, pytest.approx(scores[best_lang]))
    ]


def test_texts_without_letters_are_undetermined_and_ties_break_by_name(spark, profiles):
    assert list(profiles.grams) == list(ALPHABETS)
    texts = [None, "", " \n", "12 + 34 = 46 🙂", "漢字"]
    assert predict_languages(spark, texts, profiles) == [("und", 0.0)] * 4 + [
        ("greek", 0.0)
    ]


def test_long_text_is_scored_without_truncation(spark, profiles):
    rng = random.Random(4)
    text = f"{generate_text(rng, 45_000, ALPHABETS['greek'])} {generate_text(rng, 200_000, ALPHABETS['latin'])}"
    assert [
        lang
        for lang, _ in predict_languages(spark, [text, text[:500].upper()], profiles)
    ] == [
        "latin",
        "greek",
    ]


def test_language_is_undetermined_without_labels(spark):
    assert predict_languages(
        spark, ["abc"], learn_profiles(create_labelled_df(spark, []))
    ) == [("und", 0.0)]


def test_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 1)
    with pytest.raises(ValueError, match="distinct values"):
        learn_profiles(create_labelled_df(spark, [("a", "a"), ("b", "b")]))


def test_held_out_accuracy(spark, sample_dir):
    labelled_df = queries.read_corpus_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.language_id(spark, sample_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    accuracy_expr = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    count, accuracy = held_out_df.agg(F.count("*"), accuracy_expr).first()
    assert count > labelled_df.count() / 4
    assert accuracy > 0.97
