"""Tests for per-fold fitting steps: TF-IDF weighting of packed counts and per-node term counting."""

import random

import pytest
from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors

from pagemill.ml.forest import ForestSettings, fit_forest, predict_labels
from pagemill.ml.vectorizer import Vectorizer
from tests.builders import PAGES


@pytest.fixture(scope="module")
def pages(frame):
    """Return pages of Zipf-distributed random words, including some empty and some long pages."""
    rng = random.Random(1)
    words = [f"word{i}" for i in range(1500)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    lengths = [0, 600, *range(2, 40)] * 20
    texts = (" ".join(rng.choices(words, weights, k=length)) for length in lengths)
    return frame(
        PAGES, [(str(i), rng.randrange(5), text) for i, text in enumerate(texts)]
    )


def test_single_step_tfidf_weighting_matches_mllib(pages):
    vectorizer = Vectorizer.fit(pages, [])
    weights = Vectors.dense(vectorizer.idf)
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="scaled"
    )
    normalizer = Normalizer(inputCol="scaled", outputCol="expected")
    expected_df = normalizer.transform(scaler.transform(vectorizer.transform(pages)))
    vectors_df = vectorizer.labelled_vectors(pages)
    actual = dict(vectors_df.select("image_path", "features").collect())
    assert actual == dict(expected_df.select("image_path", "expected").collect())
    assert (
        "count_vector("
        not in vectors_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_forest_is_independent_of_per_task_term_frequencies(pages, monkeypatch):
    vectors_df = Vectorizer.fit(pages, []).labelled_vectors(pages)
    settings = ForestSettings(8)
    baseline_predictions = predict_labels(
        vectors_df, fit_forest(vectors_df, settings)
    ).collect()
    monkeypatch.setattr("pagemill.ml.forest.MIN_PAGES_PER_TASK", 1)
    assert (
        predict_labels(vectors_df, fit_forest(vectors_df, settings)).collect()
        == baseline_predictions
    )
