"""Tests for fold assignment, model selection and training jobs, using separable classes."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from pagemill import schemas
from pagemill.jobs import training as jobs
from pagemill.ml import selection
from pagemill.ml.forest import ForestSettings
from pagemill.ml.registry import ModelRegistry
from pagemill.ml.vectorizer import Vectorizer
from pagemill.plans import training
from pagemill.plans.warehouse import Warehouse
from pagemill.sources.tables import read_report
from tests.builders import (
    CLASS_WORDS,
    PAGES,
    SMALL_FOREST,
    STOP_WORDS,
    make_labelled_pages,
    write_tables,
)

# Usable pages per split in the edge-case tables (odd_dir).
N_TRAIN, N_TEST, N_VALIDATION = 48, 17, 15


def test_folds_are_balanced_shuffled_and_independent_of_partitioning(
    frame, many_partitions
):
    pages_df = frame(PAGES, make_labelled_pages(102))

    def collect_folds(df, seed=42):
        assigned_df = selection.assign_folds(df, seed=seed).orderBy("image_path")
        return [row.fold for row in assigned_df.collect()]

    baseline = collect_folds(pages_df)
    assert Counter(baseline) == {1: 21, 2: 21, 3: 20, 4: 20, 5: 20}
    assert len(set(zip(baseline, baseline[1:]))) > 20
    assert collect_folds(pages_df.orderBy("ocr_text").repartition(3)) == baseline
    assert collect_folds(pages_df, seed=43) != baseline


def test_held_out_pages_do_not_leak_into_training(frame):
    rng = random.Random(2)
    pages_df = frame(
        PAGES, [(str(i), rng.choice([0, 2, 5, 11]), f"only{i}") for i in range(40)]
    )
    settings = ForestSettings(n_trees=10, max_depth=12)
    vectors_df = Vectorizer.fit(pages_df, []).labelled_vectors(pages_df)
    assert (
        selection.cross_validate(vectors_df, settings, k=2).first().mean_accuracy < 0.5
    )
    predictions_df = selection.out_of_fold_predictions(pages_df, [], settings, k=2)
    assert selection.score(predictions_df).accuracy < 0.5


def test_cross_validation(spark, odd_dir):
    folds = training.cross_validate_forest(spark, odd_dir).orderBy("fold").collect()
    assert [row.n_held_out for row in folds] == [10, 10, 10, 9, 9]
    for row in folds:
        assert row.n_trained == N_TRAIN - row.n_held_out
        assert row.accuracy == row.n_correct / row.n_held_out
        assert row.mean_accuracy == pytest.approx(
            sum(fold.accuracy for fold in folds) / 5
        )
    assert folds[0].mean_accuracy > 0.85


def test_out_of_fold_predictions_match_fold_assignments(spark, odd_dir):
    rows = training.out_of_fold_predictions(spark, odd_dir).collect()
    folds = training.assign_folds(spark, odd_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(folds)
    correct = [row for row in rows if row.prediction == row.label]
    assert all(0 <= row.p_label <= row.p_predicted <= 1 for row in rows)
    assert (
        all(row.p_label == row.p_predicted for row in correct)
        and len(correct) > 0.85 * N_TRAIN
    )


def test_tuning_breaks_ties_by_smallest_forest(spark, odd_dir):
    trials = sorted(training.tune_forest(spark, odd_dir).collect())
    assert [row[:4] for row in trials] == [
        (n_trees, depth, N_VALIDATION, 1.0)
        for n_trees in (20, 100)
        for depth in (5, 15, 30)
    ]
    assert trials[0].chosen and trials[0].test_accuracy > 0.85
    assert [row[4:] for row in trials[1:]] == [(False, None)] * 5


def test_learning_curve(spark, odd_dir):
    curve = sorted(training.learning_curve(spark, odd_dir).collect())
    assert [row[:2] for row in curve] == [(10, 5), (25, 12), (50, 24), (100, N_TRAIN)]
    assert {row.n_test for row in curve} == {N_TEST} and curve[-1].accuracy > 0.85


def test_saved_model_reproduces_scores_for_all_readable_validation_pages(
    spark, odd_dir
):
    rows = training.score_with_saved_model(spark, odd_dir).collect()
    assert len(rows) == N_VALIDATION + 2 and all(row.same_as_before for row in rows)
    categories = {row.label: row.category for row in rows}
    assert categories == {
        0: "letter",
        2: "email",
        11: "invoice",
        16: "invoice",
        None: "letter",
    }


def test_training_job_writes_reports_and_promotes_model(spark, odd_dir, tmp_path):
    gold_df = Warehouse(spark, odd_dir).gold()
    model_path = str(tmp_path / "model")
    result = jobs.train_classifier(
        gold_df, STOP_WORDS, model_path, str(tmp_path), SMALL_FOREST, folds=2
    )

    def collect_report(name):
        return read_report(spark, str(tmp_path / name)).collect()

    assert (result.n_trained, result.test.n_pages) == (N_TRAIN, N_TEST)
    assert result.test.accuracy > 0.85 and collect_report("accuracy") == [
        ("forest", *result.test)
    ]
    assert collect_report("cleaning") == [(89, 84, 5, 1, 4)]
    assert sum(row.n_pages for row in collect_report("confusion_matrix")) == N_TEST
    expected_counts = {
        "cross_validation": 2,
        "classification_report": 7,
        "spot_check": 5,
    }
    assert {
        name: len(collect_report(name)) for name in expected_counts
    } == expected_counts
    assert ModelRegistry(spark, model_path).serving_version() == result.version


@pytest.mark.parametrize(("forgotten", "winner"), [(2, "retrained"), (9, "current")])
def test_new_model_is_promoted_only_if_strictly_better(
    spark, frame, tmp_path, forgotten, winner
):
    rows = [
        (path, "", label, "validation" if i >= 45 else "train", text)
        for i, (path, label, text) in enumerate(make_labelled_pages(60))
    ]
    merged_df = frame(schemas.GOLD, rows)
    registry = ModelRegistry(spark, str(tmp_path))
    candidates = (
        jobs.train_candidate(gold_df, STOP_WORDS, SMALL_FOREST)
        for gold_df in (merged_df.filter(col("label") != forgotten), merged_df)
    )
    result_df = jobs.promote_if_better(*candidates, merged_df, registry)
    for version, row in enumerate(result_df.orderBy("candidate").collect(), start=1):
        assert (
            row.serving
            is (row.candidate == winner)
            is (registry.serving_version() == version)
        )
        assert row.n_validation == 15
        assert registry.scores(version)["validation_accuracy"] == row.accuracy


def test_retraining_uses_merged_pages(spark, odd_dir):
    candidates = sorted(training.retrain_and_promote(spark, odd_dir).collect())
    assert [row[:3] for row in candidates] == [
        ("current", N_TRAIN, N_VALIDATION + 1),
        ("retrained", N_TRAIN + 2, N_VALIDATION + 1),
    ]
    assert sum(row.serving for row in candidates) == 1


def test_classifier_returns_probabilities_for_all_usable_test_pages(spark, odd_dir):
    pages = training.train_document_classifier(spark, odd_dir).collect()
    assert len(pages) == N_TEST
    assert all(page.prediction == page.probs.index(max(page.probs)) for page in pages)
    assert [page.probs[1] for page in pages if page.label == 1] == [0.0]


def test_workflow_cross_validates_by_default(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "work_folder", lambda *_: str(tmp_path))
    assert training.run_messages_to_model(spark, odd_dir).tail(1) == [
        ("tested", 6, 1.0)
    ]
    assert read_report(spark, f"{tmp_path}/reports/cross_validation").count() == 5


def test_class_words_have_highest_feature_importance(spark, odd_dir):
    ranking = (
        training.forest_term_importance(spark, odd_dir).orderBy("position").collect()
    )
    assert {row.term for row in ranking[:6]} <= set().union(*CLASS_WORDS.values())
    assert sum(row.importance for row in ranking) == pytest.approx(1)


def test_linear_baseline_scores_every_test_page(spark, odd_dir):
    metrics = selection.score(training.softmax_baseline(spark, odd_dir))
    assert metrics.n_pages == N_TEST and metrics.accuracy > 0.85


def test_class_labels_and_names_can_be_inferred_from_data(spark, tmp_path, monkeypatch):
    labels = {0: -7, 2: 16, 11: 2**31 - 1}
    names = {0: "b", 2: "", 11: "Zoll"}
    rows = [
        (path, names[label], labels[label], "test" if i >= 45 else "train", text)
        for i, (path, label, text) in enumerate(make_labelled_pages(60))
    ]
    rows += [
        ("rare", "b", 99, "train", "zebra"),
        ("ties its name", "B", 99, None, "zebra"),
        ("untaught", "new", 5, "test", "dear regards"),
        ("unlabelled", "", None, "train", "dear"),
        ("blank", "never", 4, "train", " "),
    ]
    monkeypatch.setattr(training, "work_folder", lambda *_: f"{tmp_path}/job")
    result_df = training.train_with_discovered_classes(
        spark, write_tables(tmp_path, gold_pages=rows)
    )
    pages = {page.image_path: page for page in result_df.collect()}
    rare_class_page = pages.pop("rare")
    unseen_class_page = pages.pop("untaught")
    assert rare_class_page.label_name == "B" and rare_class_page.p_label > 0
    assert (*unseen_class_page[3:6], unseen_class_page.p_label) == ("new", -7, "b", 0)
    assert len(pages) == 60 and all(page[2:4] == page[4:6] for page in pages.values())
    assert read_report(spark, f"{tmp_path}/job/reports/selection").first() == (
        65,
        63,
        2,
        1,
        1,
        0,
    )
