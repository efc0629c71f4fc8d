"""Plans store their training pages as packed counts, and never as vectors of weights."""

import pytest

from pagemill.jobs.training import train_candidate
from pagemill.plans import serving, training
from tests.builders import SMALL_FOREST, STOP_WORDS

PLANS = [
    serving.analyze_uploads,
    serving.backfill_page_scores,
    serving.classify_and_archive_stream,
    serving.classify_from_folder_tree,
    serving.classify_stored_images,
    serving.resume_archive_agent,
    training.cross_validate_forest,
    training.forest_term_importance,
    training.learning_curve,
    training.out_of_fold_predictions,
    training.retrain_and_promote,
    training.run_messages_to_model,
    training.score_with_saved_model,
    training.train_with_discovered_classes,
    training.tune_forest,
]


class ReadyToGrow(Exception):
    """Ends a plan once its pages are prepared."""


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_a_plan_stores_counts_and_no_weights(spark, odd_dir, monkeypatch, plan):
    frame_type, stored = type(spark.range(0)), set()
    checkpoint = frame_type.checkpoint

    def record(rows):
        stored.update(rows.columns)
        return checkpoint(rows)

    def stop(*args):
        raise ReadyToGrow

    monkeypatch.setattr(frame_type, "checkpoint", record)
    monkeypatch.setattr("pagemill.ml.forest._thresholds", stop)
    with pytest.raises(ReadyToGrow):
        plan(spark, odd_dir)
    assert "packed" in stored and "features" not in stored


def test_a_candidate_is_trained_without_a_stored_copy_of_its_texts(
    training_pages, monkeypatch
):
    stored = set()
    checkpoint = type(training_pages).checkpoint

    def record(rows):
        stored.update(rows.columns)
        return checkpoint(rows)

    monkeypatch.setattr(type(training_pages), "checkpoint", record)
    gold = training_pages.selectExpr("*", "'train' AS split")
    assert (
        train_candidate(gold, STOP_WORDS, SMALL_FOREST).n_trained
        == training_pages.count()
    )
    assert stored == {"image_path", "label", "packed"}
