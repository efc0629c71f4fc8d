"""Image classification with a saved model, and archiving of the classified images.

Plans that need a model first train one on the gold table, then save and reload it.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_if, lit, when

from pagemill.functions import ocr
from pagemill.functions.common import sha256
from pagemill.jobs import archive, classify, scores, workflows
from pagemill.ml.registry import load_model
from pagemill.operators.ordering import split_in_half
from pagemill.operators.predictions import assign_archive_folders
from pagemill.plans.warehouse import (
    ARCHIVE_ROOT,
    CURRENT_MODEL,
    INTAKE_ROOT,
    PREVIOUS_MODEL,
    STORE_URI,
    Warehouse,
)
from pagemill.runtime import create_small_dataframe, work_folder
from pagemill.sources.file_stores import FolderStore
from pagemill.sources.tables import write_report
from pagemill.sources.topics import FolderTopic
from pagemill.streaming.agent import FAILED_OUTCOMES, ArchiveAgent

# In `run_uploads_to_archive`, files modified at or after this cutoff arrive after the first run.
SECOND_WEEK = datetime(2024, 3, 11, tzinfo=timezone.utc)


def analyze_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a text preview, category, confidence and folder for each uploaded image."""
    warehouse = Warehouse(spark, data_dir)
    classifier = load_model(spark, warehouse.train_and_save())
    return classify.analyze_uploads(
        warehouse.uploads(), classifier, ocr.text_layer(spark)
    )


def classify_stored_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every raw zone file from its binary content in a single batch."""
    warehouse = Warehouse(spark, data_dir)
    output_path = work_folder(spark, "classified")
    classifier = load_model(spark, warehouse.train_and_save())
    return classify.classify_store(
        warehouse.raw_zone(), classifier, ocr.text_layer(spark), output_path
    )


def classify_from_folder_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, read and classify every image in a landing folder on the filesystem."""
    warehouse = Warehouse(spark, data_dir)
    landing_store = FolderStore(spark, work_folder(spark, "landing"))
    warehouse.land_uploads(landing_store)
    classifier = load_model(spark, warehouse.train_and_save())
    classified_df = classify.classify_uploads(
        landing_store, classifier, ocr.text_layer(spark)
    )
    return classified_df.withColumn("path", _intake_path(landing_store, col("path")))


def backfill_page_scores(
    spark: SparkSession, data_dir: str, model_name: str = "forest_v4"
) -> DataFrame:
    """Score every logged page with a new model and add the scores to a copy of the score log."""
    warehouse = Warehouse(spark, data_dir)
    log_path = work_folder(spark, "scores")
    write_report(warehouse.scores(), log_path)
    raw_store = warehouse.raw_zone()
    engine = ocr.text_layer(spark)
    model_path = warehouse.train_and_save()
    return scores.backfill_scores(
        spark, log_path, raw_store, engine, model_path, model_name, STORE_URI
    )


def ocr_loss_from_compression(
    spark: SparkSession, data_dir: str, command: str = "tesseract"
) -> DataFrame:
    """Measure the OCR quality loss caused by recompressing each upload. Requires Tesseract."""
    warehouse = Warehouse(spark, data_dir)
    engine = ocr.tesseract(spark, command)
    return classify.measure_compression_loss(
        warehouse.uploads(), warehouse.train_classifier(), engine
    )


def classify_and_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive agent on the event topic and return the outcome of each event."""
    warehouse = Warehouse(spark, data_dir)
    agent = _build_archive_agent(
        warehouse, warehouse.train_and_save(), work_folder(spark, "agent")
    )
    agent.start(warehouse.event_topic()).awaitTermination()
    results_df = agent.results.read().drop("target", "refusal", "sha256")
    return results_df.withColumnRenamed("offset", "event_offset")


def resume_archive_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate archive agent restarts and return outcome counts for each run.

    The three runs process the first half of the events, the second half, and no new events.
    """
    warehouse = Warehouse(spark, data_dir)
    root = work_folder(spark, "agent")
    model_path = warehouse.train_and_save()
    topic = FolderTopic(spark, f"{root}/topic")
    outcome_groups = (FAILED_OUTCOMES, ("unreadable",), ("classified",))
    count_exprs = [
        count_if(col("outcome").isin(*outcomes)) for outcomes in outcome_groups
    ]
    batches = split_in_half(warehouse.event_topic().read(), "offset")
    run_metrics, previous_totals = [], (0,) * len(outcome_groups)
    for run_no, batch_df in enumerate([*batches, None], start=1):
        if batch_df is not None:
            topic.forward(batch_df)
        agent = _build_archive_agent(warehouse, model_path, root)
        agent.start(topic).awaitTermination()
        totals = agent.results.read().agg(*count_exprs).first()
        run_counts = [
            current - previous for current, previous in zip(totals, previous_totals)
        ]
        run_metrics.append(
            (run_no, sum(run_counts), *run_counts, agent.archive.listing().count())
        )
        previous_totals = totals
    return create_small_dataframe(
        spark,
        run_metrics,
        "run_no int, n_read bigint, n_failed bigint, n_unreadable bigint, n_classified bigint, "
        "n_archived bigint",
    )


def run_uploads_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a filesystem landing folder in three incremental runs and return upload outcomes."""
    warehouse = Warehouse(spark, data_dir)
    root = work_folder(spark, "serving")
    landing_store = FolderStore(spark, f"{root}/landing")
    archive_store = FolderStore(spark, f"{root}/archive")
    job_args = (
        landing_store,
        landing_store.tree.root,
        warehouse.train_and_save(),
        ocr.text_layer(spark),
        archive_store,
    )
    is_before_cutoff = col("modified_at") < SECOND_WEEK
    run_no = lit(1)
    for file_filter in (is_before_cutoff, ~is_before_cutoff, None):
        if file_filter is not None:
            warehouse.land_uploads(landing_store, file_filter)
        results_df = workflows.uploads_to_archive(*job_args, f"{root}/progress")
        last_offset = results_df.agg(coalesce(F.max("offset"), lit(-1))).first()[0]
        run_no += (col("offset") > last_offset).cast("int")
    copies_df = results_df.withColumn("copy", when(col("stored"), col("archive_path")))
    return archive_store.attach_content(
        copies_df.drop("sha256"), "copy", "sha256", sha256
    ).select(
        _intake_path(landing_store, col("target")).alias("path"),
        run_no.alias("run_no"),
        "outcome",
        "category",
        "archive_path",
        "stored",
        "sha256",
    )


def audit_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive with agent results, flagging missing, modified or untracked files."""
    warehouse = Warehouse(spark, data_dir)
    audit_df = archive.audit(
        warehouse.agent_results(), warehouse.archive(), ARCHIVE_ROOT
    )
    return audit_df.withColumnRenamed("offset", "event_offset")


def archive_scored_files(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Archive the images a model has already scored and return the files with checksums."""
    warehouse = Warehouse(spark, data_dir)
    root = work_folder(spark, "archive")
    archive_store = FolderStore(spark, f"{root}/files")
    pages_df = assign_archive_folders(
        warehouse.scores(), model_name, warehouse.categories()
    )
    entries_df = archive.archive_pages(
        pages_df, warehouse.raw_zone(), archive_store, f"{root}/gone", STORE_URI
    )
    archived_df = archive_store.attach_content(
        entries_df, "archive_path", "sha256", sha256
    ).filter("found")
    return archived_df.select("archive_path", "source_path", "sha256", "n_turned_away")


def refile_archive_index(
    spark: SparkSession,
    data_dir: str,
    old_model: str = PREVIOUS_MODEL,
    new_model: str = CURRENT_MODEL,
) -> DataFrame:
    """Index the archive with `old_model`, upsert `new_model` folders and report which pages move."""
    warehouse = Warehouse(spark, data_dir)
    root = work_folder(spark, "refile")
    scores_df = warehouse.scores()
    categories = warehouse.categories()
    index = archive.archive_index(spark, f"{root}/index")
    index.replace(assign_archive_folders(scores_df, old_model, categories))
    return archive.upsert_archive_index(
        index, assign_archive_folders(scores_df, new_model, categories), f"{root}/moves"
    )


def _intake_path(landing_store: FolderStore, path: Column) -> Column:
    return concat(lit(f"{INTAKE_ROOT}/"), landing_store.relative(path))


def _build_archive_agent(warehouse: Warehouse, model: str, root: str) -> ArchiveAgent:
    return ArchiveAgent(
        model,
        ocr.text_layer(warehouse.spark),
        warehouse.uploads(),
        INTAKE_ROOT,
        FolderStore(warehouse.spark, f"{root}/archive"),
        f"{root}/progress",
    )
