"""Baseline classifiers for comparison with the random forest, using the same vocabulary."""

import math
from collections.abc import Collection

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    explode_outer,
    get,
    lit,
    log,
    try_element_at,
    zeroifnull,
)

from pagemill.errors import MissingInputError, NotConvergedError
from pagemill.functions.scores import label_index, likeliest_label
from pagemill.functions.text import tokenize
from pagemill.ml.vectorizer import Vectorizer
from pagemill.operators.terms import VOCABULARY_SIZE, vocabulary_by_label

# Coefficient of the sum of squared weights in the softmax loss.
L2_PENALTY = 0.00005
SOFTMAX_TOLERANCE = 1e-7
SOFTMAX_MAX_ITERATIONS = 2000

# Each task sends a full gradient per iteration, so it needs enough pages to amortize that cost.
SOFTMAX_PAGES_PER_TASK = 10_000


def naive_bayes(
    training: DataFrame,
    test: DataFrame,
    stop_words: Collection[str],
    vocab_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Fit multinomial naive Bayes and return each test page's predicted label and log score.

    Likelihoods use add-one smoothing, but priors are unsmoothed class frequencies. MLlib smooths
    both, so this works directly from the term counts already computed during vocabulary selection.
    """
    vocabulary, class_counts = vocabulary_by_label(training, stop_words, vocab_size)
    if not class_counts:
        raise MissingInputError("there are no training pages")
    labels = list(class_counts)

    def smoothed_count(label: int) -> Column:
        return zeroifnull(try_element_at("classes", lit(label))["occurrences"]) + 1

    totals = vocabulary.agg(*(F.sum(smoothed_count(label)) for label in labels)).first()
    likelihoods = vocabulary.select(
        "term",
        *(
            log(smoothed_count(label) / total).alias(f"log_likelihood_{label}")
            for label, total in zip(labels, totals)
        ),
    )
    n_pages = sum(class_counts.values())
    log_scores = (
        math.log(class_counts[label] / n_pages)
        + zeroifnull(F.sum(f"log_likelihood_{label}"))
        for label in labels
    )
    scored = (
        test.withColumn("term", explode_outer(tokenize(col("ocr_text"))))
        .join(broadcast(likelihoods), "term", "left")
        .groupBy("image_path", "label")
        .agg(array(*log_scores).alias("scores"))
    )
    return scored.select(
        "image_path",
        "label",
        get(lit(labels), likeliest_label(col("scores"))).alias("prediction"),
        array_max("scores").alias("log_score"),
    )


def softmax_regression(
    training: DataFrame,
    test: DataFrame,
    stop_words: Collection[str],
    penalty: float = L2_PENALTY,
) -> DataFrame:
    """Fit softmax regression on TF-IDF and return each test page's `p_label` and `prediction`."""
    vectorizer = Vectorizer.fit(training, stop_words)
    vectors = vectorizer.labelled_vectors(training)
    class_counts = dict(sorted(vectors.groupBy("label").count().collect()))
    if not class_counts:
        raise MissingInputError("there are no training pages")
    labels = list(class_counts)
    # An empty class has no finite optimum, so map the observed labels to contiguous indices.
    index = label_index(col("label"), labels)
    estimator = LogisticRegression(
        labelCol="index",
        family="multinomial",
        regParam=2 * penalty,
        standardization=False,
        tol=SOFTMAX_TOLERANCE,
        maxIter=SOFTMAX_MAX_ITERATIONS,
    )
    n_partitions = math.ceil(sum(class_counts.values()) / SOFTMAX_PAGES_PER_TASK)
    model = estimator.fit(vectors.withColumn("index", index).coalesce(n_partitions))
    if model.summary.totalIterations >= SOFTMAX_MAX_ITERATIONS:
        raise NotConvergedError(
            f"softmax regression took over {SOFTMAX_MAX_ITERATIONS} iterations"
        )
    probs = col("probs")
    return (
        model.transform(vectorizer.transform(test))
        .withColumn("probs", vector_to_array(col("probability")))
        .select(
            "image_path",
            "label",
            coalesce(get(probs, index), lit(0.0)).alias("p_label"),
            get(lit(labels), likeliest_label(probs)).alias("prediction"),
        )
    )
