"""From a log of class probabilities to predictions, and what is shown of them.

The log may repeat a row any number of times. Copies are removed after the probabilities have been
reduced to the few values a report needs, and mostly before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    count,
    lit,
    md5,
    transform,
    upper,
    when,
)

from pagemill.functions import scores as probabilities
from pagemill.functions.paths import file_name, normalize_category
from pagemill.operators.relational import top_per_group
from pagemill.taxonomy import SEED, Categories

SPOT_CHECK_PAGES = 5
REVIEW_PAGES = 20
MARGIN_DECIMALS = 6
MIN_CONSENSUS_MODELS = 2


def distinct_scores(scores: DataFrame, *values: Column | str) -> DataFrame:
    """One row per `model_name` and `image_path`, with `values`."""
    return scores.select("model_name", "image_path", *values).distinct()


def labelled_scores(scores: DataFrame) -> DataFrame:
    """The rows that can be assessed: a known label and complete probabilities."""
    known = probabilities.is_known_label(col("label"))
    return scores.filter(known & probabilities.has_valid_probabilities(col("probs")))


def fileable_scores(scores: DataFrame) -> DataFrame:
    """The rows that decide a category: complete probabilities, or none for an unreadable page."""
    probs = col("probs")
    return scores.filter(probs.isNull() | probabilities.has_valid_probabilities(probs))


def labelled_predictions(scores: DataFrame) -> DataFrame:
    """`model_name, image_path, split, label, prediction` and its `probability`."""
    return distinct_scores(
        labelled_scores(scores),
        "split",
        "label",
        probabilities.likeliest_label(col("probs")).alias("prediction"),
        array_max("probs").alias("probability"),
    )


def top_predictions(scores: DataFrame, categories: Categories) -> DataFrame:
    """Each scored page's category, its confidence in percent and the line shown to users."""
    probs = col("probs")
    results = distinct_scores(
        fileable_scores(scores),
        probabilities.likeliest_label(probs).alias("prediction"),
        probabilities.predicted_category(probs, categories).alias("category"),
        probabilities.confidence(probs).alias("confidence"),
    )
    display = probabilities.format_result(col("category"), col("confidence"))
    return results.withColumn("display", display)


def assign_archive_folders(
    scores: DataFrame, model_name: str, categories: Categories
) -> DataFrame:
    """`image_path, scored_at` and the archive `folder` in which one model puts each page."""
    own = fileable_scores(scores.filter(col("model_name") == model_name))
    folder = normalize_category(
        probabilities.predicted_category(col("probs"), categories)
    )
    return distinct_scores(own, "scored_at", folder.alias("folder")).drop("model_name")


def sample_per_model(predictions: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """`n` pages per model, drawn by a hash of seed and path that any tool can recompute."""
    draw = md5(concat(lit(f"{seed}:"), col("image_path")))
    return top_per_group(predictions, ["model_name"], [draw, "image_path"], n).drop(
        "position"
    )


def spot_check(
    predictions: DataFrame,
    categories: Categories,
    n: int = SPOT_CHECK_PAGES,
    seed: int = SEED,
) -> DataFrame:
    """A sample of pages with their actual and predicted category side by side."""
    actual = upper(probabilities.lookup_by_label(col("label"), categories))
    predicted = upper(probabilities.lookup_by_label(col("prediction"), categories))
    return sample_per_model(predictions, n, seed).select(
        "model_name",
        "image_path",
        file_name(col("image_path")).alias("file_name"),
        actual.alias("actual"),
        predicted.alias("predicted"),
        probabilities.match_status(actual, predicted).alias("status"),
    )


def review_queue(
    scores: DataFrame, model_name: str, categories: Categories, n: int = REVIEW_PAGES
) -> DataFrame:
    """Per predicted category, the `n` pages whose runner-up came closest."""
    probs = col("probs")
    own = scores.filter(
        (col("model_name") == model_name) & probabilities.has_valid_probabilities(probs)
    )
    own = own.withColumn("first", probabilities.likeliest_label(probs)).withColumn(
        "others", transform(probs, lambda p, at: when(at != col("first"), p))
    )
    contests = distinct_scores(
        own,
        "first",
        probabilities.likeliest_label(col("others")).alias("second"),
        F.round(array_max(probs) - array_max("others"), MARGIN_DECIMALS).alias(
            "margin"
        ),
    )
    return top_per_group(contests, ["first"], ["margin", "image_path"], n).select(
        probabilities.lookup_by_label(col("first"), categories).alias("category"),
        "position",
        "image_path",
        probabilities.lookup_by_label(col("second"), categories).alias("runner_up"),
        "margin",
    )


def suspect_labels(
    predictions: DataFrame,
    categories: Categories,
    min_models: int = MIN_CONSENSUS_MODELS,
) -> DataFrame:
    """Pages that every model, and at least `min_models`, puts in one class other than the label."""
    votes = predictions.groupBy("image_path", "label").agg(
        count("*").alias("n_models"),
        F.min("prediction").alias("lowest"),
        F.max("prediction").alias("highest"),
        (F.min("probability") * 100).alias("least_confidence"),
    )
    outvoted = (col("lowest") == col("highest")) & (col("lowest") != col("label"))
    return votes.filter(outvoted & (col("n_models") >= min_models)).select(
        "image_path",
        probabilities.lookup_by_label(col("label"), categories).alias("filed_as"),
        probabilities.lookup_by_label(col("lowest"), categories).alias("suggested"),
        "n_models",
        "least_confidence",
    )
