"""Multi-model jobs reuse shared computation and produce the same models as independent fits."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col

from pagemill.ml import forest, selection
from pagemill.ml.classifier import DocumentClassifier
from pagemill.ml.vectorizer import Vectorizer
from pagemill.operators import terms
from tests.builders import PAGES, SMALL_FOREST

N_PAGES = 120
STOP_WORDS = ["word0"]


@pytest.fixture(scope="module")
def pages(frame):
    """Build pages of random words, so any vocabulary or tree change affects the probabilities."""
    rng = random.Random(1)
    words = [f"word{i}" for i in range(400)]
    rows = [(str(i), i % 4, " ".join(rng.choices(words, k=12))) for i in range(N_PAGES)]
    return frame(PAGES, rows)


@pytest.fixture
def counted(monkeypatch) -> list[int]:
    """Record the number of pages passed to each `term_totals` call."""
    page_counts = []
    original_term_totals = terms.term_totals

    def spy_term_totals(pages, stop_words):
        page_counts.append(pages.count())
        return original_term_totals(pages, stop_words)

    for module in (terms, selection):
        monkeypatch.setattr(module, "term_totals", spy_term_totals, raising=False)
    return page_counts


def test_cross_validation_aggregates_each_page_once_without_leakage(pages, counted):
    actual = selection.out_of_fold_predictions(pages, STOP_WORDS, SMALL_FOREST, k=3)
    assert sum(counted) == N_PAGES
    folds_df = selection.assign_folds(pages, k=3)
    is_held_out = col("fold") == 2
    baseline = DocumentClassifier.train(
        folds_df.filter(~is_held_out), STOP_WORDS, SMALL_FOREST
    )
    expected = baseline.predict(folds_df.filter(is_held_out)).select(
        "image_path", array_max("probs")
    )
    actual = actual.filter(is_held_out).select("image_path", "p_predicted")
    assert sorted(actual.collect()) == sorted(expected.collect())


def test_learning_curve_aggregates_each_page_once_without_leakage(
    pages, counted, monkeypatch
):
    vectorizers = []
    original_predict = DocumentClassifier.predict

    def spy_predict(classifier, pages):
        vectorizers.append(classifier.vectorizer)
        return original_predict(classifier, pages)

    monkeypatch.setattr(DocumentClassifier, "predict", spy_predict)
    curve = selection.learning_curve(
        pages, pages, STOP_WORDS, (100, 10, 50), SMALL_FOREST
    )
    assert sum(counted) == N_PAGES
    assert [row[:2] for row in curve.collect()] == [(100, 120), (10, 12), (50, 60)]
    shuffled = selection.add_shuffle_index(pages)
    expected = [
        Vectorizer.fit(shuffled.filter(col("draw") < n), STOP_WORDS)
        for n in (12, 60, 120)
    ]
    assert sorted(vectorizers, key=lambda vectorizer: sum(vectorizer.df)) == expected


def test_tuning_builds_shared_nodes_once_and_matches_independent_fits(
    pages, monkeypatch
):
    threshold_calls = []
    candidates = []
    original_thresholds = forest._thresholds

    def collect_nodes(model):
        table = model.packed.treeTable(model.spark._jsparkSession)
        return sorted(DataFrame(table, model.spark).collect())

    def spy_thresholds(*args):
        threshold_calls.append(args)
        return original_thresholds(*args)

    def spy_predict_labels(vectors, model, labels):
        candidates.append(collect_nodes(model))
        return forest.predict_labels(vectors, model, labels)

    monkeypatch.setattr(forest, "_thresholds", spy_thresholds)
    monkeypatch.setattr(selection, "predict_labels", spy_predict_labels)
    _, best_model = selection.tune_forest(
        pages, pages, pages, STOP_WORDS, (2, 5), (0, 3, 8)
    )
    assert len(threshold_calls) == 1
    vectors = best_model.vectorizer.labelled_vectors(pages)
    grid = [
        forest.ForestSettings(n_trees, depth)
        for n_trees in (2, 5)
        for depth in (0, 3, 8)
    ]
    assert sorted(candidates) == sorted(
        collect_nodes(forest.fit_forest(vectors, params)) for params in grid
    )
