"""Compare plans with their DuckDB reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from pagemill.errors import MissingInputError
from pagemill.plans import (
    dataset,
    dataset_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    gold,
    gold_sql,
    ingest,
    ingest_sql,
    intake,
    intake_sql,
    raw_zone,
    raw_zone_sql,
    serving,
    serving_sql,
    training,
    training_sql,
)
from pagemill.plans.catalog import Plan
from pagemill.runtime import session_settings
from tests.comparison import assert_same_table, connect
from tests.conftest import LARGE_DATA_CONF

SQL_BY_PLAN = {
    dataset.profile_dataset_splits: dataset_sql.SPLIT_PROFILE,
    dataset.cap_images_per_split: dataset_sql.FIRST_SCANS,
    dataset.ingest_audit: dataset_sql.SIZE_GATE_AUDIT,
    ingest.ingest_image_stream: ingest_sql.INGESTED_FILES,
    ingest.resume_image_ingest: ingest_sql.INGEST_RUNS,
    ingest.quarantine_image_messages: ingest_sql.DEAD_LETTERS,
    ingest.decode_image_messages: ingest_sql.DECODED_MESSAGES,
    ingest.upsert_raw_zone: ingest_sql.MERGED_ZONE,
    ingest.stream_gold_upsert: ingest_sql.LATEST_PAGE_TEXTS,
    ingest.running_split_counts: ingest_sql.SPLIT_COUNTS,
    ingest.hourly_ingest_throughput: ingest_sql.HOURLY_THROUGHPUT,
    ingest.progress_milestones: ingest_sql.MILESTONES,
    ingest.missing_image_ids: ingest_sql.ID_GAPS,
    ingest.find_stale_images: ingest_sql.STALE_FILES,
    raw_zone.build_image_manifest: raw_zone_sql.IMAGE_MANIFEST,
    raw_zone.refresh_manifest: raw_zone_sql.REFRESHED_MANIFEST,
    raw_zone.class_layout: raw_zone_sql.CLASS_FOLDER_COUNTS,
    raw_zone.validate_raw_zone: raw_zone_sql.FILE_PROBLEMS,
    raw_zone.raw_zone_usage: raw_zone_sql.FOLDER_USAGE,
    gold.extract_gold_text: gold_sql.EXTRACTED_TEXTS,
    gold.ocr_backlog: gold_sql.OCR_BACKLOG,
    gold.upsert_gold_pages: gold_sql.MERGED_GOLD,
    gold.retry_failed_ocr: gold_sql.RETRIED_PAGES,
    gold.cleaning_report: gold_sql.CLEANING_COUNTS,
    gold.preview_gold: gold_sql.GOLD_PREVIEW,
    gold.label_dictionary: gold_sql.LABEL_NAMES,
    gold.ocr_yield_by_class: gold_sql.OCR_YIELD,
    features.tokenize_pages: features_sql.PAGE_TERMS,
    features.fit_vocabulary: features_sql.VOCABULARY_WEIGHTS,
    features.tfidf_vectors: features_sql.TFIDF_WEIGHTS,
    features.feature_matrix_shape: features_sql.MATRIX_SHAPE,
    features.vocabulary_coverage: features_sql.VOCABULARY_COVERAGE,
    features.class_keywords: features_sql.CLASS_KEYWORDS,
    training.naive_bayes_baseline: training_sql.NAIVE_BAYES_PREDICTIONS,
    evaluation.top_predictions: evaluation_sql.DISPLAYED_PREDICTIONS,
    evaluation.accuracy_by_split: evaluation_sql.SPLIT_ACCURACY,
    evaluation.classification_report: evaluation_sql.CLASS_MEASURES,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_CELLS,
    evaluation.confusion_heatmap: evaluation_sql.CONFUSION_GRID,
    evaluation.spot_check: evaluation_sql.SAMPLED_PREDICTIONS,
    evaluation.confidence_calibration: evaluation_sql.CONFIDENCE_BANDS,
    evaluation.auto_filing_thresholds: evaluation_sql.FILING_THRESHOLDS,
    evaluation.class_roc_auc: evaluation_sql.CLASS_AUC,
    evaluation.compare_models: evaluation_sql.MODEL_COMPARISON,
    evaluation.review_queue: evaluation_sql.REVIEW_QUEUE,
    evaluation.find_misfiled_pages: evaluation_sql.SUSPECT_LABELS,
    evaluation.monitor_model_accuracy: evaluation_sql.DAILY_MODEL_HEALTH,
    intake.announce_uploads: intake_sql.ANNOUNCEMENTS,
    intake.tail_inbound_events: intake_sql.LATER_EVENTS,
    intake.resolve_inbound_files: intake_sql.RESOLVED_EVENTS,
    intake.reconcile_uploads: intake_sql.UPLOAD_STATES,
    intake.match_uploads_to_events: intake_sql.ANNOUNCEMENT_DELAYS,
    intake.upload_keywords_stream: intake_sql.UPLOAD_KEYWORDS,
    intake.upload_term_drift: intake_sql.DRIFTING_TERMS,
    serving.audit_archive: serving_sql.ARCHIVE_STATES,
    serving.archive_scored_files: serving_sql.ARCHIVED_FILES,
    serving.refile_archive_index: serving_sql.REFILED_PAGES,
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir, odd_dir) -> dict[Plan, Future]:
    """Run the selected plans concurrently, since they are latency-bound on small tables."""

    def run_plan(plan):
        return plan(spark, data_dir).toArrow()

    tests = (item for item in request.session.items if item.module is request.module)
    selected_plans = dict.fromkeys(test.callspec.params["plan"] for test in tests)
    settings = LARGE_DATA_CONF if data_dir == odd_dir else {}
    with session_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        return {plan: pool.submit(run_plan, plan) for plan in selected_plans}


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(plan, results, data_dir, empty_dir):
    if plan is training.naive_bayes_baseline and data_dir == empty_dir:
        with pytest.raises(MissingInputError, match="no training pages"):
            results[plan].result()
    else:
        with connect(data_dir) as conn:
            expected = conn.sql(SQL_BY_PLAN[plan]).to_arrow_table()
        assert_same_table(results[plan].result(), expected)
