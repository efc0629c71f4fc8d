"""Model evaluation and selection for random forests using held-out pages.

Functions expect usable pages with `image_path, label, ocr_text` columns.
"""

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, get, lit, xxhash64

from pagemill.ml.classifier import DocumentClassifier
from pagemill.ml.forest import (
    ForestSettings,
    fit_forests,
    fit_forest_batch,
    predict_labels,
    max_concurrent_fits,
    run_fits_concurrently,
)
from pagemill.ml.vectorizer import Vectorizer
from pagemill.operators.metrics import accuracy
from pagemill.operators.ordering import with_position
from pagemill.operators.relational import measure_keys, with_join_hint
from pagemill.operators.terms import term_totals
from pagemill.runtime import checkpoint, run_concurrently, create_small_dataframe
from pagemill.taxonomy import CATEGORIES, LABELS, SEED, Categories

N_FOLDS = 5
TREE_COUNTS = (20, 100)
DEPTHS = (5, 15, 30)
CURVE_PERCENTS = (10, 25, 50, 100)


class Score(NamedTuple):
    """Prediction counts and accuracy. `accuracy` is None when there are no predictions."""

    n_pages: int
    n_correct: int
    accuracy: float | None


def score(predictions: DataFrame) -> Score:
    """Compute the accuracy of `prediction` against `label`."""
    return Score(*accuracy(predictions, by=()).first())


def add_shuffle_index(pages: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `draw`, a zero-based index in a pseudorandom order determined only by seed and path.

    Only the paths are sorted. The other columns avoid a shuffle if the paths can be broadcast.
    """
    paths = pages.select("image_path")
    sort_keys = [xxhash64(lit(seed), "image_path"), "image_path"]
    indexed = with_join_hint(
        with_position(paths, [], sort_keys, "draw"), measure_keys(paths)[1]
    )
    return pages.join(indexed, "image_path")


def assign_folds(pages: DataFrame, k: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Add `fold` (1 to `k`) round-robin in random order. Fold sizes differ by at most one."""
    if k < 2:
        raise ValueError("cross-validation needs at least two folds")
    fold = (col("draw") % k + 1).cast("int")
    return add_shuffle_index(pages, seed).withColumn("fold", fold).drop("draw")


def cross_validate(
    vectors: DataFrame,
    settings: ForestSettings = ForestSettings(),
    k: int = N_FOLDS,
    labels: Sequence[int] = LABELS,
    weigh: Callable[[DataFrame], DataFrame] = lambda vectors: vectors,
) -> DataFrame:
    """Run k-fold cross-validation and return per-fold accuracy with its unweighted mean.

    `vectors` share one vocabulary fitted on all folds, which causes data leakage. Use
    `out_of_fold_predictions` for leakage-free predictions. When passing a vectorizer's `weigh`,
    pass its `labelled_counts` as `vectors`; packed counts are much smaller to shuffle and store.
    """
    spark = vectors.sparkSession
    folds_df = weigh(checkpoint(assign_folds(vectors, k, settings.seed)))

    def evaluate_folds(folds: range) -> list[Score]:
        train_dfs = [folds_df.filter(col("fold") != fold) for fold in folds]
        predictions = [
            predict_labels(folds_df.filter(col("fold") == fold), forest, labels)
            for fold, forest in zip(
                folds, fit_forest_batch(train_dfs, settings, labels)
            )
        ]
        return run_concurrently(spark, score, predictions, len(folds))

    folds = range(1, k + 1)
    batch_size = max_concurrent_fits(folds_df)
    scores = [
        s
        for i in range(0, k, batch_size)
        for s in evaluate_folds(folds[i : i + batch_size])
    ]
    n_pages = sum(fold_score.n_pages for fold_score in scores)
    mean_accuracy = fmean(
        fold_score.accuracy for fold_score in scores if fold_score.n_pages
    )
    return create_small_dataframe(
        spark,
        [
            (
                fold,
                settings.n_trained(n_pages - fold_score.n_pages),
                *fold_score,
                mean_accuracy,
            )
            for fold, fold_score in enumerate(scores, start=1)
        ],
        "fold int, n_trained bigint, n_held_out bigint, n_correct bigint, accuracy double, "
        "mean_accuracy double",
    )


def out_of_fold_predictions(
    pages: DataFrame,
    stop_words: Collection[str],
    settings: ForestSettings = ForestSettings(),
    k: int = N_FOLDS,
) -> DataFrame:
    """Predict each page's label using a vocabulary and forest fitted only on the other folds."""
    folds_df = checkpoint(
        assign_folds(_select_training_columns(pages), k, settings.seed)
    )
    totals = _materialize_term_totals(
        folds_df, [col("fold") == fold for fold in range(1, k + 1)], stop_words
    )

    def predict_fold(fold: int) -> DataFrame:
        train_df = folds_df.filter(col("fold") != fold)
        vectorizer = Vectorizer.fit_totals(
            totals[: fold - 1] + totals[fold:], stop_words
        )
        classifier = DocumentClassifier.train_with(vectorizer, train_df, settings)
        predictions = classifier.predict(folds_df.filter(col("fold") == fold)).select(
            "image_path",
            "label",
            "fold",
            "prediction",
            array_max("probs").alias("p_predicted"),
            get("probs", col("label")).alias("p_label"),
        )
        return checkpoint(predictions)

    return reduce(
        DataFrame.union, run_fits_concurrently(folds_df, predict_fold, range(1, k + 1))
    )


def tune_forest(
    train_df: DataFrame,
    val_df: DataFrame,
    test_df: DataFrame,
    stop_words: Collection[str],
    tree_counts: Sequence[int] = TREE_COUNTS,
    depths: Sequence[int] = DEPTHS,
    categories: Categories = CATEGORIES,
) -> tuple[DataFrame, DocumentClassifier]:
    """Grid-search tree count and depth, and return the trial results and the best model.

    Models are ranked by validation accuracy, with ties broken by fewer trees, then lower depth.
    Only the best model is evaluated on the test set.
    """
    spark = train_df.sparkSession
    vectorizer = Vectorizer.fit(train_df, stop_words)
    train_vectors, val_vectors = (
        vectorizer.labelled_vectors(df) for df in (train_df, val_df)
    )
    forests = fit_forests(train_vectors, tree_counts, depths, sorted(categories))
    param_grid = sorted(forests)

    def evaluate_params(params: tuple[int, int]) -> Score:
        return score(predict_labels(val_vectors, forests[params], sorted(categories)))

    trials = dict(
        zip(param_grid, run_fits_concurrently(val_vectors, evaluate_params, param_grid))
    )
    best = max(param_grid, key=lambda params: trials[params].n_correct)
    classifier = DocumentClassifier(vectorizer, forests[best], categories)
    test_accuracies = {best: score(classifier.predict(test_df)).accuracy}
    report = create_small_dataframe(
        spark,
        [
            (
                *params,
                result.n_pages,
                result.accuracy,
                params == best,
                test_accuracies.get(params),
            )
            for params, result in trials.items()
        ],
        "n_trees int, max_depth int, n_validation bigint, accuracy double, chosen boolean, "
        "test_accuracy double",
    )
    return report, classifier


def learning_curve(
    train_df: DataFrame,
    test_df: DataFrame,
    stop_words: Collection[str],
    percents: Sequence[int] = CURVE_PERCENTS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute test accuracy for models trained on nested random samples of increasing size."""
    spark = train_df.sparkSession
    shuffled = checkpoint(
        add_shuffle_index(_select_training_columns(train_df), settings.seed)
    )
    n_pages = shuffled.count()
    sample_sizes = {percent: (n_pages * percent + 99) // 100 for percent in percents}
    ends = sorted(set(sample_sizes.values()))
    range_filters = [
        col("draw").between(start, end - 1) for start, end in zip([0, *ends], ends)
    ]
    totals = _materialize_term_totals(shuffled, range_filters, stop_words)

    def train_and_evaluate(percent: int) -> tuple:
        sample_size = sample_sizes[percent]
        sample_df = shuffled.filter(col("draw") < sample_size)
        vectorizer = Vectorizer.fit_totals(
            totals[: ends.index(sample_size) + 1], stop_words
        )
        classifier = DocumentClassifier.train_with(vectorizer, sample_df, settings)
        return (
            percent,
            settings.n_trained(sample_size),
            *score(classifier.predict(test_df)),
        )

    return create_small_dataframe(
        spark,
        run_fits_concurrently(shuffled, train_and_evaluate, percents),
        "percent int, n_trained bigint, n_test bigint, n_correct bigint, accuracy double",
    )


def _select_training_columns(pages: DataFrame) -> DataFrame:
    return pages.select("image_path", "label", "ocr_text")


def _materialize_term_totals(
    pages: DataFrame, conditions: Sequence[Column], stop_words: Collection[str]
) -> list[DataFrame]:
    """Checkpoint `term_totals` for each filtered subset so that vocabulary fits can reuse them."""
    return run_fits_concurrently(
        pages,
        lambda cond: checkpoint(term_totals(pages.filter(cond), stop_words)),
        conditions,
    )
