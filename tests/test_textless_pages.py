"""Pages without text are assigned an outcome without being scored."""

from dataclasses import replace

import pytest

from pagemill.jobs import scores
from pagemill.ml.forest import Forest
from pagemill.plans.warehouse import STORE_URI, Warehouse
from pagemill.sources.tables import write_report


@pytest.fixture
def treeless(spark, classifier):
    """Return a classifier with an empty forest, so any attempt to score a page fails."""
    return replace(classifier, forest=Forest(spark, classifier.forest.packed.first(0)))


def test_broken_and_blank_images_skip_scoring(frame, treeless):
    outcomes_df = treeless.classify(
        frame("ocr_text string", zip([None, "", " \f"]))
    ).drop("ocr_text")
    assert outcomes_df.collect() == [
        ("broken", None, None),
        *[("unreadable", "Unreadable", 0.0)] * 2,
    ]


def test_backfill_skips_scoring_for_missing_files(
    spark, odd_dir, empty_dir, engine, treeless, tmp_path, monkeypatch
):
    monkeypatch.setattr(scores, "load_model", lambda *_: treeless)
    score_log_path = str(tmp_path)
    raw_zone = Warehouse(spark, empty_dir).raw_zone()
    write_report(Warehouse(spark, odd_dir).scores(), score_log_path)
    pages_df = scores.backfill_scores(
        spark, score_log_path, raw_zone, engine, "model", "new", STORE_URI
    )
    outcomes_df = pages_df.select("outcome", "prediction", "probs").distinct()
    assert outcomes_df.collect() == [("missing", None, None)]
