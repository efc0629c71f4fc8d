"""Training, validation and comparison of classifiers on the gold table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, get, zip_with

from pagemill.functions import ocr
from pagemill.functions.scores import (
    lookup_by_label,
    confidence,
    label_index,
    predicted_category,
)
from pagemill.jobs import training, workflows
from pagemill.jobs.gold import merge_into_gold
from pagemill.ml import baselines, selection
from pagemill.ml.forest import run_fits_concurrently
from pagemill.ml.registry import ModelRegistry, load_model, save_model
from pagemill.operators.pages import readable_pages, select_split, usable_pages
from pagemill.plans.warehouse import STORE_URI, Warehouse
from pagemill.runtime import ensure_parallelism, work_folder

# Absolute tolerance for comparing probabilities before and after a model is reloaded.
RELOAD_TOLERANCE = 1e-9


def train_document_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job and return the prediction and probabilities for each test page."""
    warehouse = Warehouse(spark, data_dir)
    root = work_folder(spark, "training")
    result = training.train_classifier(
        ensure_parallelism(warehouse.gold()),
        warehouse.stop_words(),
        f"{root}/model",
        f"{root}/reports",
    )
    return result.predictions


def train_with_discovered_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the classes found in gold and score train and test pages with the saved model."""
    warehouse = Warehouse(spark, data_dir)
    root = work_folder(spark, "training")
    gold_df = ensure_parallelism(warehouse.gold())
    model_path = f"{root}/model"
    training.train_classifier(
        gold_df,
        warehouse.stop_words(),
        model_path,
        f"{root}/reports",
        folds=0,
        categories=None,
    )
    loaded_model = load_model(spark, model_path)
    categories = loaded_model.categories
    label = col("label")
    pages_df = usable_pages(gold_df, labels=categories).filter(
        col("split").isin("train", "test")
    )
    return loaded_model.predict(pages_df).select(
        "image_path",
        "split",
        "label",
        lookup_by_label(label, categories).alias("label_name"),
        "prediction",
        lookup_by_label(col("prediction"), categories).alias("predicted_name"),
        array_max("probs").alias("p_predicted"),
        get("probs", label_index(label, sorted(categories))).alias("p_label"),
    )


def run_messages_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from image topic to saved model and return record counts per stage."""
    warehouse = Warehouse(spark, data_dir)
    root = work_folder(spark, "workflow")
    return workflows.messages_to_model(
        spark,
        warehouse.image_topic(),
        root,
        ocr.text_layer(spark),
        warehouse.stop_words(),
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training pages to five equal-sized folds using a deterministic shuffle."""
    pages_df = usable_pages(Warehouse(spark, data_dir).gold(), "train")
    return selection.assign_folds(pages_df.select("image_path", "label"))


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the random forest on five training folds and return accuracy per fold."""
    warehouse = Warehouse(spark, data_dir)
    vectorizer = warehouse.fit_vectorizer()
    term_counts_df = vectorizer.labelled_counts(warehouse.pages("train"))
    return selection.cross_validate(term_counts_df, weigh=vectorizer.weigh)


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each training page with a vocabulary and random forest fitted on the other folds."""
    warehouse = Warehouse(spark, data_dir)
    return selection.out_of_fold_predictions(
        warehouse.pages("train"), warehouse.stop_words()
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation pages with a reloaded model and check it matches the original."""
    warehouse = Warehouse(spark, data_dir)
    model_path = work_folder(spark, "model")
    trained_model = warehouse.train_classifier()
    save_model(spark, trained_model, model_path)
    loaded_model = load_model(spark, model_path)
    pages_df = ensure_parallelism(
        readable_pages(select_split(warehouse.gold(), "validation"))
    )
    original_scores_df = (
        trained_model.predict(pages_df)
        .withColumnRenamed("probs", "before")
        .drop("prediction")
    )
    probs = col("probs")
    max_abs_diff = array_max(zip_with(probs, "before", lambda a, b: F.abs(a - b)))
    return loaded_model.predict(original_scores_df).select(
        "image_path",
        "label",
        "prediction",
        predicted_category(probs, loaded_model.categories).alias("category"),
        confidence(probs).alias("confidence"),
        (max_abs_diff <= RELOAD_TOLERANCE).alias("same_as_before"),
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree count and depth on the validation pages, then test and save the best model."""
    warehouse = Warehouse(spark, data_dir)
    return training.tune_classifier(
        ensure_parallelism(warehouse.gold()),
        warehouse.stop_words(),
        work_folder(spark, "model"),
    )


def forest_term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importance for each vocabulary term."""
    return Warehouse(spark, data_dir).train_classifier().term_importance(spark)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test accuracy by training set size, to show whether more labelled pages would help."""
    warehouse = Warehouse(spark, data_dir)
    return selection.learning_curve(
        warehouse.pages("train"), warehouse.pages("test"), warehouse.stop_words()
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw zone into a copy of gold, retrain, and promote the new model only if better."""
    warehouse = Warehouse(spark, data_dir)
    merged_df = merge_into_gold(
        spark,
        warehouse.raw_zone(),
        ocr.text_layer(spark),
        warehouse.copy_of_gold(),
        STORE_URI,
    )
    train_fn = partial(training.train_candidate, stop_words=warehouse.stop_words())
    current, retrained = run_fits_concurrently(
        merged_df, train_fn, [ensure_parallelism(warehouse.gold()), merged_df]
    )
    registry = ModelRegistry(spark, work_folder(spark, "model"))
    return training.promote_if_better(current, retrained, merged_df, registry)


def naive_bayes_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test pages with naive Bayes, a cheap, deterministic baseline for the forest."""
    warehouse = Warehouse(spark, data_dir)
    return baselines.naive_bayes(
        warehouse.pages("train"), warehouse.pages("test"), warehouse.stop_words()
    )


def softmax_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test pages with softmax regression, whose size does not grow with the corpus."""
    warehouse = Warehouse(spark, data_dir)
    return baselines.softmax_regression(
        warehouse.pages("train"), warehouse.pages("test"), warehouse.stop_words()
    )
