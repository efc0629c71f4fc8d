"""Random forest training and inference on pages with `image_path, label, features` columns."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, unwrap_udt, when, xxhash64

from pagemill import java
from pagemill.errors import MissingInputError
from pagemill.functions.scores import label_index, likeliest_label
from pagemill.ml.forest_model import Forest
from pagemill.operators.relational import (
    draw,
    measure_keys,
    with_join_hint,
    with_column_once,
)
from pagemill.runtime import Item, Result, checkpoint, run_concurrently
from pagemill.taxonomy import LABELS, SEED

# The minimum amortizes task overhead. The maximum bounds the pages a task holds in memory.
MIN_PAGES_PER_TASK = 4_000
MAX_PAGES_PER_TASK = 60_000

# Trees are trained in batches ("groves") that track one sample per (page, tree) pair. Each batch
# is sized to about `GROVE_SAMPLES` samples, with a minimum of `GROVE_TREES` trees.
GROVE_TREES = 25
GROVE_SAMPLES = 80_000_000

# Cores are idle between tree levels, so concurrent fits may oversubscribe them.
TASKS_PER_CORE = 3

# A weight's quantization level is stored in one byte.
MAX_WEIGHT_LEVELS = 256

# Cache scorers so each forest is broadcast once and reused across jobs and micro-batches.
_scorer_cache = WeakKeyDictionary()


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Trees use bootstrap samples, Gini impurity and sqrt(n_terms) candidate features per node. Each
    term has `weight_levels` split thresholds: one between absent and present, and the rest between
    quantiles of its non-zero weights. The minimum leaf size is one page.

    Training uses all pages unless `max_training_pages` is set to limit training cost and model
    size. Larger inputs are downsampled to that limit using a hash of `seed` and the image path.
    """

    n_trees: int = 100
    max_depth: int = 30
    weight_levels: int = 3
    max_training_pages: int | None = None
    seed: int = SEED

    def n_trained(self, n_pages: int) -> int:
        """Return the training set size: `n_pages`, capped at `max_training_pages` if set."""
        return (
            n_pages
            if self.max_training_pages is None
            else min(n_pages, self.max_training_pages)
        )


def fit_forest(
    vectors: DataFrame,
    settings: ForestSettings = ForestSettings(),
    labels: Sequence[int] = LABELS,
) -> Forest:
    """Train a forest with one class per label, including labels with no training pages.

    `labels` must be in ascending order. The result is independent of row order and partitioning.
    Vectors stay sparse and distributed, whereas MLlib's trainer would store each page densely as
    one integer per vocabulary term.
    """
    return _grow_forests(
        [_prepare_fit_input(vectors, settings, labels, n_fits=1)], settings, labels
    )[0]


def fit_forest_batch(
    datasets: Sequence[DataFrame],
    settings: ForestSettings = ForestSettings(),
    labels: Sequence[int] = LABELS,
) -> list[Forest]:
    """Train one forest per dataset, with results identical to calling `fit_forest` on each.

    The datasets must share a vocabulary. All fits share one Spark job per tree level. Use
    `max_concurrent_fits` to choose the batch size.
    """
    prepare = partial(
        _prepare_fit_input, settings=settings, labels=labels, n_fits=len(datasets)
    )
    fits = run_concurrently(datasets[0].sparkSession, prepare, datasets, len(datasets))
    return _grow_forests(fits, settings, labels)


def max_concurrent_fits(pages: DataFrame) -> int:
    """Return how many forests can train at once on subsets of `pages` within executor memory."""
    max_tasks = TASKS_PER_CORE * pages.sparkSession.sparkContext.defaultParallelism
    return max(1, max_tasks // max(1, math.ceil(pages.count() / MAX_PAGES_PER_TASK)))


def fit_forests(
    vectors: DataFrame,
    tree_counts: Sequence[int],
    depths: Sequence[int],
    labels: Sequence[int] = LABELS,
) -> dict[tuple[int, int], Forest]:
    """Return a forest for each (tree count, depth) pair, identical to the `fit_forest` result.

    Random sampling at a node is independent of both parameters, so the largest forest is trained
    once and the others are derived by pruning it and taking its first trees.
    """
    _validate_forest_params(min(tree_counts), min(depths))
    spark = vectors.sparkSession
    settings = ForestSettings(max(tree_counts), max(depths))
    trees, forests = fit_forest(vectors, settings, labels).packed, {}
    for depth in sorted(depths, reverse=True):
        if depth < settings.max_depth:
            trees = trees.pruned(spark._jsparkSession, depth)
        forests |= {
            (count, depth): Forest(spark, trees.first(count)) for count in tree_counts
        }
    return forests


def run_fits_concurrently(
    pages: DataFrame, fit: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call `fit`, which trains a forest on a subset of `pages`, for each item.

    Fits run concurrently if a single fit would leave cores idle, and sequentially otherwise.
    """
    spark = pages.sparkSession
    max_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return run_concurrently(
        spark, fit, items, max(1, max_tasks // _task_count(spark, pages.count()))
    )


def predict_labels(
    vectors: DataFrame,
    forest: Forest,
    labels: Sequence[int] = LABELS,
    condition: Column | None = None,
) -> DataFrame:
    """Add `probs` (one probability per label) and `prediction` (the most probable label).

    Rows that do not satisfy `condition` skip scoring and get null in both columns.
    """
    probs = _predict_probabilities(vectors.sparkSession, forest, col("features"))
    scored = with_column_once(
        vectors, "probs", probs if condition is None else when(condition, probs)
    )
    prediction = get(lit(list(labels)), likeliest_label(col("probs")))
    return scored.select(*vectors.columns, "probs", prediction.alias("prediction"))


class _FitInput(NamedTuple):
    """Training input for one forest. `pages` holds (row hash, class index, feature vector) rows."""

    pages: DataFrame
    n_pages: int
    tasks: int
    thresholds: np.ndarray


def _prepare_fit_input(
    vectors: DataFrame, settings: ForestSettings, labels: Sequence[int], n_fits: int
) -> _FitInput:
    _validate_forest_params(settings.n_trees, settings.max_depth)
    if not 1 <= settings.weight_levels <= MAX_WEIGHT_LEVELS:
        raise ValueError(f"weight_levels must be from 1 to {MAX_WEIGHT_LEVELS}")
    spark = vectors.sparkSession
    n_pages = vectors.count()
    if not n_pages:
        raise MissingInputError("there are no training pages")
    if n_pages > settings.n_trained(n_pages):
        vectors = _sample_pages(vectors, n_pages, settings)
        n_pages = settings.max_training_pages
    n_terms = vectors.first().features.size
    n_tasks = _task_count(spark, n_pages, n_fits)
    # Coalesce because each task builds a histogram for every term, regardless of partition size.
    vectors = vectors.coalesce(n_tasks)
    pages = vectors.select(
        xxhash64("image_path", "label", unwrap_udt(col("features"))),
        label_index(col("label"), labels).cast("int"),
        "features",
    )
    return _FitInput(
        pages, n_pages, n_tasks, _thresholds(vectors, n_terms, settings.weight_levels)
    )


def _grow_forests(
    fits: Sequence[_FitInput], settings: ForestSettings, labels: Sequence[int]
) -> list[Forest]:
    spark = fits[0].pages.sparkSession
    n_terms = len(fits[0].thresholds)
    if any(len(fit.thresholds) != n_terms for fit in fits):
        raise ValueError("forests that grow together need vectors of one size")
    trainer = java.new_instance(spark, "ForestGrower").configure(
        n_terms, settings.weight_levels, len(labels), settings.max_depth, settings.seed
    )
    for fit in fits:
        trainer.add(fit.pages._jdf, fit.thresholds.astype(">f8").tobytes(), fit.tasks)
    trees_per_batch = max(
        GROVE_TREES, GROVE_SAMPLES // sum(fit.n_pages for fit in fits)
    )
    return [
        Forest(spark, packed)
        for packed in trainer.grow(settings.n_trees, trees_per_batch)
    ]


def _validate_forest_params(n_trees: int, max_depth: int) -> None:
    if n_trees < 1 or max_depth < 0:
        raise ValueError(
            "a forest needs at least one tree, and a depth that is not negative"
        )


def _predict_probabilities(
    spark: SparkSession, forest: Forest, features: Column
) -> Column:
    java.add_jar(spark)
    if forest not in _scorer_cache:
        scorer = java.new_instance(spark, "ForestScorer")
        _scorer_cache[forest] = scorer.share(spark.sparkContext._jsc, forest.packed)
    return Column(_scorer_cache[forest].probabilities(features._jc))


def _sample_pages(
    vectors: DataFrame, n_pages: int, settings: ForestSettings
) -> DataFrame:
    paths = vectors.select("image_path")
    sampled_paths = checkpoint(
        draw(paths, n_pages, settings.max_training_pages, settings.seed)
    )
    sampled_paths = with_join_hint(sampled_paths, measure_keys(sampled_paths)[1])
    return checkpoint(vectors.join(sampled_paths, "image_path", "left_semi"))


def _thresholds(vectors: DataFrame, n_terms: int, n_levels: int) -> np.ndarray:
    """Return each term's split thresholds: midpoints between its weight levels, starting at 0."""
    levels = np.pad(_weight_quantiles(vectors, n_terms, n_levels), ((0, 0), (1, 0)))
    return (levels[:, :-1] + levels[:, 1:]) / 2


def _weight_quantiles(vectors: DataFrame, n_terms: int, n_levels: int) -> np.ndarray:
    """Return one row per term with the minimum and evenly spaced quantiles of its non-zero weights.

    Quantiles are exact on weights rounded up to three decimals, which have at most 1,000 distinct
    values. Pre-aggregating counts by value avoids sorting every entry of every vector.
    """
    quantile_finder = java.new_instance(vectors.sparkSession, "WeightLevels")
    quantile_bytes = quantile_finder.find(
        vectors.select("features")._jdf, n_terms, n_levels
    )
    return np.frombuffer(quantile_bytes, ">f8").reshape(n_terms, n_levels)


def _task_count(spark: SparkSession, n_pages: int, n_fits: int = 1) -> int:
    """Return the number of tasks for one fit.

    Each tree level waits for its slowest task, so aim for a multiple of the fit's share of cores.
    """
    cores_per_fit = math.ceil(spark.sparkContext.defaultParallelism / n_fits)
    n_waves = math.ceil(n_pages / (cores_per_fit * MAX_PAGES_PER_TASK))
    return max(1, min(n_waves * cores_per_fit, n_pages // MIN_PAGES_PER_TASK))
