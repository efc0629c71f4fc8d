"""Jobs that append to the page score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    min_by,
    struct,
    when,
)

from pagemill.errors import SetupError
from pagemill.functions.ocr import OcrEngine
from pagemill.functions.paths import extract_category
from pagemill.functions.text import has_text
from pagemill.jobs.gold import extract_gold
from pagemill.ml.registry import load_model
from pagemill.runtime import work_folder
from pagemill.sources.dataset import scan_scores
from pagemill.sources.file_stores import FileStore
from pagemill.sources.gold import gold_table
from pagemill.sources.manifest import write_manifest
from pagemill.sources.tables import write_report, write_table
from pagemill.taxonomy import LABELS


def backfill_scores(
    spark: SparkSession,
    scores: str,
    zone: FileStore,
    engine: OcrEngine,
    model: str,
    model_name: str,
    store_uri: str = "",
) -> DataFrame:
    """Score every page in the log with the serving `model`, for comparison with other models.

    Scored and unreadable pages are added to the log under `model_name`, skipping those already
    logged for that model. Returns `image_path, split, label, outcome, ocr_text, prediction, probs`
    for all pages, where `outcome` is 'scored', 'unreadable' or the OCR failure reason.
    """
    classifier = load_model(spark, model)
    root = work_folder(spark, "backfill")
    if sorted(classifier.categories) != list(LABELS):
        raise SetupError(
            "the score log takes only probabilities of the standard classes"
        )
    score_log = scan_scores(spark, scores)
    metadata = min_by(struct("split", "label"), "model_name").alias("known")
    category = extract_category(col("image_path")).alias("category")
    manifest = (
        score_log.groupBy("image_path")
        .agg(metadata)
        .select("image_path", "known.*", category)
    )
    write_manifest(manifest, f"{root}/manifest")
    extract_gold(spark, f"{root}/manifest", zone, engine, f"{root}/gold", store_uri)

    pages = gold_table(spark, f"{root}/gold").read(
        "split", "label", "ocr_text", "ocr_error"
    )
    is_readable = has_text(col("ocr_text"))
    outcome = coalesce("ocr_error", when(is_readable, "scored").otherwise("unreadable"))
    columns = ("image_path", "split", "label", outcome.alias("outcome"), "ocr_text")
    predictions = classifier.predict(pages, is_readable).select(
        *columns, "prediction", "probs"
    )
    scored = write_table(predictions, f"{root}/scored")
    new_scores = (
        scored.filter(col("outcome").isin("scored", "unreadable"))
        .join(
            score_log.filter(col("model_name") == model_name), "image_path", "left_anti"
        )
        .withColumns({"model_name": lit(model_name), "scored_at": current_timestamp()})
    )
    write_report(new_scores.select(*score_log.columns), scores)
    return scored
