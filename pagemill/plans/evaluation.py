"""Plans for evaluating existing models from their logged prediction probabilities."""

from pyspark.sql import DataFrame, SparkSession

from pagemill.operators import calibration, metrics, predictions
from pagemill.operators.pages import select_split
from pagemill.plans.warehouse import CURRENT_MODEL, Warehouse
from pagemill.runtime import work_folder
from pagemill.streaming import monitors


def top_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted category, confidence and display string for each logged score."""
    warehouse = Warehouse(spark, data_dir)
    results = predictions.top_predictions(warehouse.scores(), warehouse.categories())
    return results.select("image_path", "model_name", *results.columns[2:])


def accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per model and split."""
    return metrics.accuracy(
        _load_labelled_predictions(spark, data_dir), by=["model_name", "split"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class and average precision, recall and F1 on the test split."""
    return metrics.classification_report(
        _load_labelled_predictions(spark, data_dir, "test")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix on the test split, including zero counts."""
    return metrics.confusion_matrix(_load_labelled_predictions(spark, data_dir, "test"))


def confusion_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the test confusion matrix for plotting, with actual rows and predicted columns."""
    categories = Warehouse(spark, data_dir).categories()
    return metrics.confusion_grid(
        _load_labelled_predictions(spark, data_dir, "test"), categories
    )


def spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample five test pages per model, with actual and predicted categories."""
    categories = Warehouse(spark, data_dir).categories()
    return predictions.spot_check(
        _load_labelled_predictions(spark, data_dir, "test"), categories
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy per confidence band to check model calibration."""
    return calibration.confidence_bands(
        _load_labelled_predictions(spark, data_dir, "test")
    )


def auto_filing_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each category's confidence threshold for filing without review at 90% precision."""
    return calibration.filing_thresholds(_load_labelled_predictions(spark, data_dir))


def class_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC for each class on the test split."""
    return metrics.class_roc_auc(_load_probabilities(spark, data_dir, "test"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise on shared test pages using McNemar's test."""
    return metrics.compare_models(_load_labelled_predictions(spark, data_dir, "test"))


def review_queue(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Select the 20 most uncertain pages per predicted category for manual review."""
    warehouse = Warehouse(spark, data_dir)
    return predictions.review_queue(
        warehouse.scores(), model_name, warehouse.categories()
    )


def find_misfiled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possibly mislabelled pages, where all models agree on a class other than the label."""
    categories = Warehouse(spark, data_dir).categories()
    return predictions.suspect_labels(
        _load_labelled_predictions(spark, data_dir), categories
    )


def fit_confidence_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a temperature scaling exponent for each model on the validation split."""
    return calibration.fit_temperature(
        _load_probabilities(spark, data_dir, "validation")
    )


def bootstrap_accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's test accuracy."""
    return metrics.accuracy_interval(
        _load_labelled_predictions(spark, data_dir, "test")
    )


def monitor_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the score log to track each model's daily volume, confidence and accuracy."""
    work_dir = work_folder(spark, "monitor")
    scores = Warehouse(spark, data_dir).score_stream()
    daily_metrics = monitors.model_health_table(spark, f"{work_dir}/days")
    monitors.start_model_monitor(scores, daily_metrics, work_dir).awaitTermination()
    return daily_metrics.read()


def _load_labelled_predictions(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    scores = Warehouse(spark, data_dir).scores()
    if split is not None:
        scores = select_split(scores, split)
    return predictions.labelled_predictions(scores)


def _load_probabilities(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    scores = select_split(Warehouse(spark, data_dir).scores(), split)
    return predictions.distinct_scores(
        predictions.labelled_scores(scores), "label", "probs"
    )
