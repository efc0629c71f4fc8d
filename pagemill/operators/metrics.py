"""Classification metrics per model.

Unless noted, functions take one row per model and page with `model_name, label, prediction`.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from pagemill.functions.common import ratio_or_zero
from pagemill.functions.scores import lookup_by_label
from pagemill.operators.ordering import running_totals
from pagemill.taxonomy import SEED, Categories

BOOTSTRAP_RESAMPLES = 20_000

_MEASURES = ("precision", "recall", "f1")


def is_correct() -> Column:
    """Return whether a row's prediction matches its label."""
    return col("label") == col("prediction")


def accuracy(predictions: DataFrame, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """Compute `n_pages, n_correct, accuracy` per `by` group. Accuracy is null for zero pages."""
    counts = predictions.groupBy(*by).agg(
        F.count("*").alias("n_pages"), count_if(is_correct()).alias("n_correct")
    )
    return counts.withColumn("accuracy", try_divide("n_correct", "n_pages"))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count pages per true and predicted class, zero-filled over each model's observed classes."""
    cell = struct("label", "prediction")
    classes = array_union(collect_set("label"), collect_set("prediction"))
    matrices = (
        _confusion_counts(predictions)
        .groupBy("model_name")
        .agg(
            classes.alias("classes"),
            map_from_entries(collect_list(struct(cell, "count"))).alias("cells"),
        )
    )
    n_pages = zeroifnull(try_element_at(col("cells"), cell)).alias("n_pages")
    return (
        matrices.withColumn("label", explode("classes"))
        .withColumn("prediction", explode("classes"))
        .select("model_name", "label", "prediction", n_pages)
    )


def confusion_grid(predictions: DataFrame, categories: Categories) -> DataFrame:
    """Return a pivoted confusion matrix: true categories as rows, predicted ones as columns."""
    count_cols = (
        count_if(col("prediction") == label).alias(name)
        for label, name in categories.items()
    )
    grid = predictions.groupBy("model_name", "label").agg(*count_cols)
    actual = lookup_by_label(col("label"), categories).alias("actual")
    return grid.select("model_name", "label", actual, *categories.values())


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per class, followed by summary rows.

    The summary rows are 'accuracy', 'macro avg' and 'weighted avg'. A model's classes are those
    that occur as a label or prediction. Undefined ratios (0/0) are reported as 0.
    """
    count, row_class = col("count"), col("class")

    def count_pages_if(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    true_positives = count_pages_if(is_correct())
    support = count_pages_if(col("label") == row_class)
    n_predicted = count_pages_if(col("prediction") == row_class)
    per_class = (
        _confusion_counts(predictions)
        .withColumn("class", explode(array_distinct(array("label", "prediction"))))
        .groupBy("model_name", "class")
        .agg(
            true_positives.alias("hits"),
            ratio_or_zero(true_positives, n_predicted).alias("precision"),
            ratio_or_zero(true_positives, support).alias("recall"),
            ratio_or_zero(2 * true_positives, support + n_predicted).alias("f1"),
            support.alias("support"),
        )
    )

    def build_row(name: Column, values: Sequence[Column], n_pages: Column) -> Column:
        fields = (
            value.alias(metric) for value, metric in zip(values, _MEASURES, strict=True)
        )
        return struct(name.alias("row_name"), *fields, n_pages.alias("support"))

    metrics = [col(metric) for metric in _MEASURES]
    total = F.sum("support")
    weighted_avgs = [F.sum(metric * col("support")) / total for metric in metrics]
    report_rows = concat(
        collect_list(build_row(row_class.cast("string"), metrics, col("support"))),
        array(
            build_row(lit("accuracy"), [F.sum("hits") / total] * len(metrics), total),
            build_row(lit("macro avg"), [avg(metric) for metric in metrics], total),
            build_row(lit("weighted avg"), weighted_avgs, total),
        ),
    )
    reports = per_class.groupBy("model_name").agg(report_rows.alias("lines"))
    return reports.select("model_name", inline("lines"))


def class_roc_auc(scores: DataFrame) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per class from `model_name, label, probs`.

    To avoid a pairwise join, the positives at each distinct score are weighted by the number of
    lower-scoring negatives plus half the number of tied negatives.
    """
    is_positive = col("label") == col("class")
    counts = (
        scores.select(
            "model_name", "label", posexplode("probs").alias("class", "score")
        )
        .groupBy("model_name", "class", "score")
        .agg(
            count_if(is_positive).alias("positive"),
            count_if(~is_positive).alias("negative"),
        )
    )
    cumulative = running_totals(
        counts, ["model_name", "class"], ["score"], up_to=col("negative")
    )
    u_statistic = F.sum(col("positive") * (col("up_to") - col("negative") / 2))
    n_positive = F.sum("positive")
    n_negative = F.sum("negative")
    return cumulative.groupBy("model_name", col("class").alias("label")).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        try_divide(u_statistic, n_positive.cast("double") * n_negative).alias("auc"),
    )


def compare_models(predictions: DataFrame) -> DataFrame:
    """Compute agreement, wins, losses and McNemar's statistic per model pair on shared pages.

    Pages with identical results from each model are aggregated first, so models are compared once
    per distinct combination of results instead of once per page.
    """
    model_result = struct("model_name", "prediction", is_correct().alias("correct"))
    result_counts = (
        predictions.groupBy("image_path")
        .agg(sort_array(collect_set(model_result)).alias("verdicts"))
        .groupBy("verdicts")
        .count()
    )
    remaining_results = F.slice("verdicts", col("at") + 2, size("verdicts"))
    pairs = result_counts.select(
        "*", posexplode("verdicts").alias("at", "a")
    ).withColumn("b", explode(remaining_results))

    def count_pages_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    a, b = col("a"), col("b")
    counts = pairs.groupBy(
        a.model_name.alias("model_a"), b.model_name.alias("model_b")
    ).agg(
        F.sum("count").alias("n_pages"),
        count_pages_if(a.prediction == b.prediction).alias("n_agree"),
        count_pages_if(a.correct & ~b.correct).alias("only_a"),
        count_pages_if(b.correct & ~a.correct).alias("only_b"),
    )
    only_a, only_b = col("only_a"), col("only_b")
    return counts.withColumn(
        "mcnemar", ratio_or_zero(F.pow(only_a - only_b, 2), only_a + only_b)
    )


def accuracy_interval(
    predictions: DataFrame,
    confidence_level: float = 0.95,
    n_resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute each model's accuracy and percentile bootstrap confidence interval (`low`, `high`).

    When n pages are resampled with replacement, the number of correct predictions is binomial.
    Pages are therefore counted once, and each resample is a single binomial draw.
    """
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    def compute_interval(n_pages: int, p_correct: float) -> np.ndarray:
        n_correct = np.random.default_rng(seed).binomial(
            n_pages, p_correct, n_resamples
        )
        return np.quantile(n_correct, quantiles, method="inverted_cdf") / n_pages

    @pandas_udf("array<double>")
    def compute_intervals(n_pages: pd.Series, p_correct: pd.Series) -> pd.Series:
        return pd.Series(
            [compute_interval(*row) for row in zip(n_pages, p_correct)], dtype=object
        )

    bounds = compute_intervals("n_pages", "accuracy")
    return accuracy(predictions).select(
        "model_name",
        "n_pages",
        "accuracy",
        bounds[0].alias("low"),
        bounds[1].alias("high"),
    )


def _confusion_counts(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("model_name", "label", "prediction").count()
