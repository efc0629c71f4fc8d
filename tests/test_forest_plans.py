"""No plan may go through MLlib's forest, whose pages are dense and whose nodes fill the driver."""

import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from pagemill.plans import serving, training

PLANS = [
    serving.analyze_uploads,
    serving.backfill_page_scores,
    serving.classify_and_archive_stream,
    serving.classify_from_folder_tree,
    serving.classify_stored_images,
    serving.resume_archive_agent,
    serving.run_uploads_to_archive,
    training.cross_validate_forest,
    training.forest_term_importance,
    training.learning_curve,
    training.out_of_fold_predictions,
    training.retrain_and_promote,
    training.run_messages_to_model,
    training.score_with_saved_model,
    training.train_document_classifier,
    training.train_with_discovered_classes,
    training.tune_forest,
]


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_a_plan_keeps_its_pages_sparse_and_its_forest_packed(
    spark, odd_dir, monkeypatch, plan
):
    def refuse(self, *args, **kwargs):
        raise AssertionError(f"{plan.__name__} made a {type(self).__name__}")

    monkeypatch.setattr(RandomForestClassifier, "__init__", refuse)
    monkeypatch.setattr(RandomForestClassificationModel, "__init__", refuse)
    assert plan(spark, odd_dir).collect()
