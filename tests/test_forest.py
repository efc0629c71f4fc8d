"""Tests for random forest training on sparse vectors and compact model storage."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from pagemill.ml.forest import Forest, ForestSettings, fit_forest, predict_labels
from pagemill.ml.selection import score
from pagemill.ml.vectorizer import Vectorizer
from tests.builders import PAGES, make_labelled_pages


@pytest.fixture(scope="module")
def noise(classifier, frame):
    pages = frame(PAGES, make_labelled_pages(900)).withColumn(
        "label", pmod(F.hash("image_path"), 16)
    )
    return classifier.vectorizer.labelled_vectors(pages)


def probabilities(vectors, forest):
    return dict(predict_labels(vectors, forest).select("image_path", "probs").collect())


def test_reloaded_forest_uses_under_eight_bytes_per_node(frame, tmp_path):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(60)]
    pages = frame(
        PAGES, [(str(i), i % 16, " ".join(rng.sample(words, 20))) for i in range(600)]
    )
    vectors = Vectorizer.fit(pages, []).labelled_vectors(pages)
    fit_forest(vectors, ForestSettings(5, 15)).save(str(tmp_path / "forest"))
    forest = Forest.load(str(tmp_path / "forest"))
    assert forest.totalNumNodes == forest.to_mllib().totalNumNodes > 1000
    assert forest.n_bytes < 8 * forest.totalNumNodes


def test_training_is_independent_of_partitioning_and_tree_batching(noise, monkeypatch):
    baseline_forest = fit_forest(noise, ForestSettings(6, 10))
    monkeypatch.setattr("pagemill.ml.forest.MIN_PAGES_PER_TASK", 1)
    monkeypatch.setattr("pagemill.ml.forest.GROVE_SAMPLES", 0)
    monkeypatch.setattr("pagemill.ml.forest.GROVE_TREES", 4)
    partitioned_forest = fit_forest(noise, ForestSettings(6, 10))
    assert probabilities(noise, partitioned_forest) == probabilities(
        noise, baseline_forest
    )


def test_split_threshold_minimises_gini_impurity(spark):
    labels_by_weight = {
        0.0: [0, 0, 0, 1],
        0.2: [0, 0, 0, 0],
        0.5: [1, 1, 1, 0],
        0.9: [1, 1, 2, 1],
    }
    rows = [
        (f"{weight}/{i}", label, Vectors.sparse(1, {0: weight} if weight else {}))
        for weight, labels in labels_by_weight.items()
        for i, label in enumerate(labels * 250)
    ]
    vectors = spark.createDataFrame(rows, ["image_path", "label", "features"])
    forest = fit_forest(vectors, ForestSettings(20, 1), labels=[0, 1, 2])
    assert all("feature 0 <= 0.35)" in tree.toDebugString for tree in forest.trees)
    probs_by_path = probabilities(vectors, forest)
    assert np.allclose(probs_by_path["0.0/0"], [7 / 8, 1 / 8, 0], atol=0.01)
    assert np.allclose(probs_by_path["0.9/0"], [1 / 8, 6 / 8, 1 / 8], atol=0.01)
    assert score(predict_labels(vectors, forest)).accuracy == 13 / 16


def test_loads_mllib_model_with_matching_scores(noise, tmp_path):
    model = RandomForestClassifier(numTrees=3, maxDepth=5, seed=1).fit(noise)
    model.save(str(tmp_path / "forest"))
    forest = Forest.load(str(tmp_path / "forest"))
    scored = model.transform(noise).collect()
    assert probabilities(noise, forest) == {
        r.image_path: list(r.probability) for r in scored
    }
    assert np.allclose(
        forest.featureImportances.toArray(), model.featureImportances.toArray()
    )


def test_large_training_set_is_not_downsampled_by_default(spark, classifier):
    pages = spark.range(250_000).select(
        col("id").cast("string").alias("image_path"),
        lit(0).alias("label"),
        lit("dear").alias("ocr_text"),
    )
    vectors = classifier.vectorizer.labelled_vectors(pages)
    settings = ForestSettings(n_trees=1)
    (tree,) = fit_forest(vectors, settings).trees
    assert settings.n_trained(250_000) == 250_000
    assert tree.predictRaw(vectors.first().features)[0] == pytest.approx(
        250_000, rel=0.01
    )
