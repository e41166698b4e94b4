"""Tests for language identification, evaluated on held-out texts."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, count, expr

from hourloom.llm import language
from hourloom.llm.language import (
    FtrlConfig,
    count_grams,
    fit_languages,
    fit_temperature,
)
from hourloom.llm.queries import document_languages, read_corpus_table
from tests.llm.corpus import SYLLABLES, documents, generate_text
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(60, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (1, "", "bb"),
        (2, generate_text(9, 1), None),
        *rows[:1] * 40,
    ]
    return fit_languages(documents(spark, rows + edge_case_rows))


def predict_languages(spark, model, texts: list) -> list[tuple[str, float]]:
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.predict("text").alias("found")
    )
    return [
        row[1:]
        for row in collect_tuples(predictions_df, "doc_id", "found.lang", "found.score")
    ]


def test_predicts_language_of_unseen_texts(spark, model):
    cases = [(n_words, lang) for lang in SYLLABLES for n_words in (3, 10, 500)]
    predictions = predict_languages(
        spark, model, [generate_text(n_words, 99, lang) for n_words, lang in cases]
    )
    assert [lang for lang, _ in predictions] == [lang for _, lang in cases]
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_non_alphabetic_texts_are_undetermined_and_unknown_scripts_have_low_confidence(
    spark, model
):
    *non_alphabetic, (lang, score) = predict_languages(
        spark, model, [None, "", " \n", "12 € ½ …", "漢字"]
    )
    assert non_alphabetic == [("und", 0)] * 4
    assert lang in SYLLABLES and score < 0.5


def test_long_text_is_classified_without_truncation(spark, model):
    text = f"{generate_text(300, 1, 'aa')} {generate_text(150_000, 2, 'bb')}"
    assert predict_languages(spark, model, [text])[0][0] == "bb"


def test_chunking_preserves_ngram_counts(monkeypatch):
    expected = count_grams(text := generate_text(300, 1, "cc"))
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 50)
    np.testing.assert_array_equal(count_grams(text), expected)


def test_language_ties_are_broken_alphabetically(spark):
    rows = [(1, "abc", "yy"), (2, "def", "xx")]
    zero_weight_model = fit_languages(documents(spark, rows), ftrl=FtrlConfig(l1=100))
    assert not zero_weight_model.weights.any()
    assert predict_languages(spark, zero_weight_model, ["abc"]) == [("xx", 0.5)]


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    untrained_model = fit_languages(documents(spark, []))
    assert predict_languages(spark, untrained_model, ["word"]) == [("und", 0)]
    assert predict_languages(spark, untrained_model, []) == []


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_document_languages_query_is_accurate_and_calibrated_on_held_out_split(
    spark, sample_dir
):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    held_out_df = (
        document_languages(spark, sample_dir).filter("held_out").join(docs_df, "doc_id")
    )
    n_rows, accuracy, confidence = held_out_df.agg(
        count("*"), expr("avg(int(lang_pred = lang))"), avg("score")
    ).first()
    assert 150 < n_rows < 250 and accuracy > 0.97 and abs(accuracy - confidence) < 0.03
