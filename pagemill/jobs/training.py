"""Jobs that train, evaluate and save the classifier."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pagemill.ml.classifier import DocumentClassifier
from pagemill.ml.forest import ForestSettings, fit_forest, run_fits_concurrently
from pagemill.ml.registry import ModelRegistry, save_model
from pagemill.ml.selection import N_FOLDS, Score, cross_validate, score, tune_forest
from pagemill.ml.vectorizer import Vectorizer
from pagemill.operators import metrics
from pagemill.operators.pages import (
    cleaning_report,
    discover_categories,
    selection_report,
    usable_pages,
)
from pagemill.operators.predictions import spot_check
from pagemill.runtime import checkpoint, create_small_dataframe
from pagemill.sources.tables import write_report
from pagemill.taxonomy import CATEGORIES, Categories

log = logging.getLogger(__name__)

MODEL_NAME = "forest"


@dataclass(frozen=True)
class TrainingResult:
    """Result of a training run. `predictions` holds the test split predictions."""

    version: int
    n_trained: int
    test: Score
    predictions: DataFrame


def train_classifier(
    gold: DataFrame,
    stop_words: Collection[str],
    model_path: str,
    reports_dir: str,
    settings: ForestSettings = ForestSettings(),
    folds: int = N_FOLDS,
    categories: Categories | None = CATEGORIES,
) -> TrainingResult:
    """Fit on the train split, evaluate on the test split, and save to `model_path` for serving.

    If `categories` is None, the classes are inferred from the readable gold pages. Writes the
    cleaning, selection, cross_validation, predictions, accuracy, classification_report,
    confusion_matrix and spot_check tables under `reports_dir`. `folds=0` skips cross-validation.
    """
    spark = gold.sparkSession
    if categories is None:
        categories = discover_categories(gold)
    labels = sorted(categories)
    write_report(cleaning_report(gold), f"{reports_dir}/cleaning")
    selection = write_report(
        selection_report(gold, labels), f"{reports_dir}/selection"
    ).first()
    log.info(
        "%(loaded)d pages loaded, %(kept)d kept, %(removed)d removed",
        selection.asDict(),
    )
    training = usable_pages(gold, "train", labels)
    vectorizer = Vectorizer.fit(training, stop_words)
    term_counts = vectorizer.labelled_counts(training)
    vectors = vectorizer.weigh(term_counts)

    def run_cross_validation() -> None:
        cv_results = cross_validate(
            term_counts, settings, folds, labels, vectorizer.weigh
        )
        rows = sorted(
            write_report(cv_results, f"{reports_dir}/cross_validation").collect()
        )
        log.info(
            "fold accuracies %s, mean %.4f",
            [r.accuracy for r in rows],
            rows[0].mean_accuracy,
        )

    def fit_and_evaluate() -> TrainingResult:
        forest = fit_forest(vectors, settings, labels)
        n_pages = vectors.count()
        classifier = DocumentClassifier(vectorizer, forest, categories)
        predictions = _evaluate(
            classifier, usable_pages(gold, "test", labels), reports_dir
        )
        test_score = score(predictions)
        n_trained = settings.n_trained(n_pages)
        log.info("the forest learned from %d of %d training pages", n_trained, n_pages)
        log.info(
            "test accuracy %s on %d pages", test_score.accuracy, test_score.n_pages
        )
        stats = {
            "n_pages": n_pages,
            "n_trained": n_trained,
            "test_accuracy": test_score.accuracy,
        }
        version = save_model(spark, classifier, model_path, stats)
        return TrainingResult(version, n_trained, test_score, predictions)

    steps = [fit_and_evaluate, run_cross_validation] if folds else [fit_and_evaluate]
    return run_fits_concurrently(vectors, lambda step: step(), steps)[0]


def _evaluate(
    classifier: DocumentClassifier, pages: DataFrame, reports_dir: str
) -> DataFrame:
    """Score the pages once and compute all evaluation reports from the saved predictions."""
    scored = classifier.predict(pages).select(
        "image_path", "label", "prediction", "probs"
    )
    predictions = write_report(scored, f"{reports_dir}/predictions")
    model_predictions = predictions.withColumn("model_name", lit(MODEL_NAME))
    reports = {
        "accuracy": metrics.accuracy(model_predictions),
        "classification_report": metrics.classification_report(model_predictions),
        "confusion_matrix": metrics.confusion_matrix(model_predictions),
        "spot_check": spot_check(model_predictions, classifier.categories),
    }
    for name, report in reports.items():
        write_report(report, f"{reports_dir}/{name}")
    return predictions


def tune_classifier(
    gold: DataFrame, stop_words: Collection[str], model_path: str
) -> DataFrame:
    """Tune tree count and depth on the validation split.

    Saves the best model to `model_path` for serving. Returns a row per hyperparameter combination.
    """
    splits = (usable_pages(gold, split) for split in ("train", "validation", "test"))
    trials, classifier = tune_forest(*splits, stop_words)
    best = trials.filter("chosen").first()
    stats = {"validation_accuracy": best.accuracy, "test_accuracy": best.test_accuracy}
    save_model(gold.sparkSession, classifier, model_path, stats)
    return trials


class Candidate(NamedTuple):
    """A classifier considered for promotion, with its training set size if known."""

    classifier: DocumentClassifier
    n_trained: int | None


def train_candidate(
    gold: DataFrame,
    stop_words: Collection[str],
    settings: ForestSettings = ForestSettings(),
    categories: Categories = CATEGORIES,
) -> Candidate:
    """Fit a candidate classifier on the train split."""
    training = usable_pages(gold, "train", categories)
    classifier = DocumentClassifier.train(training, stop_words, settings, categories)
    return Candidate(classifier, settings.n_trained(training.count()))


def load_serving_candidate(registry: ModelRegistry) -> Candidate:
    """Load the current serving model as a candidate."""
    version = registry.serving_version()
    return Candidate(registry.load(version), registry.scores(version).get("n_trained"))


def promote_if_better(
    current: Candidate, retrained: Candidate, gold: DataFrame, registry: ModelRegistry
) -> DataFrame:
    """Register both candidates with their validation accuracy and promote the better one.

    Ties go to `current`. Returns a row per candidate.
    """
    labels = {*current.classifier.categories, *retrained.classifier.categories}
    validation = checkpoint(
        usable_pages(gold, "validation", labels).select("label", "ocr_text")
    )
    candidates = {"current": current, "retrained": retrained}
    scores = {
        name: score(c.classifier.predict(validation)) for name, c in candidates.items()
    }
    best_name = max(candidates, key=lambda name: scores[name].n_correct)
    rows = []
    for name, (classifier, n_trained) in candidates.items():
        n_validation, _, accuracy = scores[name]
        stats = {"n_trained": n_trained, "validation_accuracy": accuracy}
        version = registry.add(classifier, stats)
        if name == best_name:
            registry.promote(version)
        rows.append((name, n_trained, n_validation, accuracy, name == best_name))
    return create_small_dataframe(
        registry.spark,
        rows,
        "candidate string, n_trained bigint, n_validation bigint, accuracy double, serving boolean",
    )
