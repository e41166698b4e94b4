"""Tests for boosted trees, lasso regression and the rule ensemble, evaluated on held-out rows."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import avg

from hourloom.llm.boosting import fit_forest, sigmoid
from hourloom.llm.quality import (
    RuleEnsemble,
    TextStatistics,
    fit_quality,
    fit_lasso_logistic,
    measure,
)
from hourloom.llm.queries import document_quality, read_corpus_table
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import make_df, get_physical_plan, collect_tuples


def graded(seed: int) -> tuple[str, int]:
    """Generate a text and its quality label; half of the seeds produce corrupted text."""
    text = generate_text(20 + seed % 200, seed)
    corrupted_texts = [
        text.upper(),
        text.replace(" ", " ### "),
        "buy " * (9 + seed % 50),
    ]
    return (corrupted_texts[seed % 6], 0) if seed % 6 < 3 else (text, 1)


def labels(spark, rows):
    return with_clashing_columns(make_df(spark, "doc_id long, quality int", rows))


def scores(spark, model, texts) -> list[float]:
    scores_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score("text").alias("score")
    )
    return [score for _, score in collect_tuples(scores_df)]


def test_computes_statistics_for_short_text():
    char_ratios = [count / 30 for count in (2, 1, 1, 3)]
    word_ratios = [count / 9 for count in (5, 3, 5, 7, 0)]
    expected = TextStatistics(9, 21 / 9, 3, *char_ratios, *word_ratios, 2 / 3, 1)
    assert measure("Go go go!\n\n#1 go go.\nGo go go!") == pytest.approx(expected)


def test_forest_learns_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (30_000, 4))
    targets = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    forest = fit_forest(
        features[:25_000], targets[:25_000], n_trees=30, depth=3, rate=0.5
    )
    assert ((forest.log_odds(features[25_000:]) > 0) == targets[25_000:]).mean() > 0.97


def test_lasso_satisfies_optimality_conditions_and_drops_noise_features():
    rng = np.random.default_rng(0)
    features = np.column_stack([np.ones(4000), rng.random((4000, 12)) < 0.4])
    targets = rng.random(4000) < sigmoid(3 * features[:, 1] - 2 * features[:, 2])
    weights = fit_lasso_logistic(features, targets, 0.02)
    gradient = (sigmoid(features @ weights) - targets) @ features / len(features)
    assert not weights[3:].any() and (np.abs(gradient[3:]) <= 0.02).all()
    np.testing.assert_allclose(gradient[:3], [0, -0.02, 0.02], atol=1e-3)


def test_rules_compile_to_expression_with_strict_greater_than(spark):
    model = RuleEnsemble(0.0, {((0, True, 2.0), (1, False, 1.0)): math.log(3)})
    assert str(model).splitlines()[1] == "+1.099 if n_words > 2 and word_length <= 1"
    assert scores(spark, model, ["a b", "a b c", "a b cd"]) == pytest.approx(
        [0.5, 0.75, 0.5]
    )
    filtered_df = documents(spark, [(1, "a")]).filter(model.score("text") > 0.5)
    assert get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1


def test_sparse_rule_ensemble_classifies_unseen_texts_of_varying_length(spark):
    examples = [graded(seed) for seed in range(600)]
    docs = [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    label_rows = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    model = fit_quality(
        documents(spark, [*docs, *docs[:5], (None, "x"), (700, None)]),
        labels(
            spark,
            [
                *label_rows,
                *label_rows[:9],
                (0, 1),
                (None, 0),
                (3, None),
                (4, 7),
                (800, 1),
            ],
        ),
        max_examples=400,
    )
    long_text = generate_text(200_000, 1)
    texts, expected_labels = zip(
        *map(graded, range(1000, 1100)), (long_text[:5000] + long_text.upper(), 0)
    )
    *text_scores, null_score, empty_score, blank_score = scores(
        spark, model, [*texts, None, "", " \n"]
    )
    assert [round(score) for score in text_scores] == list(expected_labels)
    assert (
        0 <= null_score == empty_score == blank_score <= 1
        and 0 < len(model.weights) < 20
    )


@pytest.mark.parametrize("marks, share", [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, marks, share
):
    docs_df = documents(spark, [(doc_id, "a") for doc_id, _ in marks])
    model = fit_quality(docs_df, labels(spark, marks))
    assert scores(spark, model, ["a", None]) == pytest.approx([share] * 2)
    assert scores(spark, model, []) == []


def test_document_quality_query_is_accurate_on_held_out_split(spark, sample_dir):
    held_out_df = document_quality(spark, sample_dir).filter("held_out")
    labelled_df = held_out_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rates = collect_tuples(
        labelled_df.groupBy("quality").agg(avg("predicted"))
    )
    assert positive_rates == [
        (0, pytest.approx(0, abs=0.1)),
        (1, pytest.approx(1, abs=0.02)),
    ]
