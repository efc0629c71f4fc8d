"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import col, raise_error, when

from pagemill import schemas
from pagemill.jobs.publish import publish_dataset
from pagemill.ml import selection
from pagemill.operators import messages, relational, scans, terms
from pagemill.operators.pages import run_ocr, readable_pages
from pagemill.plans import dataset, evaluation, features, gold, ingest, intake, raw_zone
from pagemill.plans.warehouse import Warehouse
from pagemill.sources.dataset import scan_labeled_dataset
from pagemill.sources.file_stores import TableStore
from pagemill.sources.tables import KeyedTable
from pagemill.sources.topics import FolderTopic
from tests.builders import make_file_rows, png

pytestmark = pytest.mark.usefixtures("many_partitions")


def get_physical_plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def get_shuffled_columns(df) -> list[set[str]]:
    """Return the input column names of each hash-partitioned shuffle."""
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hash", get_physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in shuffles]


def count_scanned_image_files(df) -> int:
    """Count the files selected after pruning by scans that read the image column."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return sum(
        leaf.selectedPartitions().totalNumberOfFiles()
        for leaf in map(leaves.apply, range(leaves.size()))
        if "image" in leaf.schema().fieldNames()
    )


@pytest.fixture
def warehouse(spark, odd_dir):
    return Warehouse(spark, odd_dir)


@pytest.mark.parametrize(
    "plan",
    [
        dataset.profile_dataset_splits,
        dataset.cap_images_per_split,
        raw_zone.class_layout,
        raw_zone.raw_zone_usage,
        intake.reconcile_uploads,
    ],
)
def test_metadata_reports_prune_image_columns(spark, odd_dir, plan):
    assert not re.search(
        r"ReadSchema: .*(image|content):binary", get_physical_plan(plan(spark, odd_dir))
    )


@pytest.mark.parametrize(
    ("plan", "split"),
    [(features.fit_vocabulary, "train"), (evaluation.confusion_matrix, "test")],
)
def test_split_filter_is_pushed_down(spark, odd_dir, plan, split):
    assert re.search(
        rf"PushedFilters: .*EqualTo\(split,{split}\)",
        get_physical_plan(plan(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "plan",
    [dataset.cap_images_per_split, evaluation.spot_check, evaluation.review_queue],
)
def test_top_n_applies_partial_limit_before_shuffle(spark, odd_dir, plan):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(plan(spark, odd_dir))
    )


@pytest.mark.parametrize(
    "plan",
    [
        raw_zone.class_layout,
        gold.ocr_yield_by_class,
        evaluation.confusion_matrix,
        evaluation.compare_models,
        evaluation.class_roc_auc,
    ],
)
def test_grids_and_comparisons_avoid_cross_joins(spark, odd_dir, plan):
    assert not re.search(
        "CartesianProduct|NestedLoop", get_physical_plan(plan(spark, odd_dir))
    )


def test_expensive_expressions_are_not_duplicated_in_filters(warehouse, engine):
    decoded = messages.filter_valid_messages(
        messages.decode_messages(warehouse.image_topic().read())
    )
    assert get_physical_plan(decoded).count("from_json(") == 1
    texts = readable_pages(run_ocr(warehouse.raw_zone().files(), engine))
    assert get_physical_plan(texts).count("pagemill_IsSound(") == 1
    [batch] = scans.prepare_messages(warehouse.scans())
    assert (
        get_physical_plan(batch.filter(col("outcome") == "sent")).count(
            "pagemill_ToJpeg("
        )
        == 1
    )


def test_images_are_not_shuffled_when_ids_exceed_broadcast_limit(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        relational, "MAX_BROADCAST_BYTES", 10 * relational.JOIN_ROW_BYTES
    )
    for first_id, split in enumerate(
        ["train", "test", "train", "train", "test", "train"]
    ):
        rows = [
            (scan_id, None, png(), 1, "form", 2, 2)
            for scan_id in range(first_id, 30, 6)
        ]
        frame(schemas.SCANS, rows).coalesce(1).write.parquet(
            f"{tmp_path}/in/{split}", "append"
        )
    source = scan_labeled_dataset(spark, f"{tmp_path}/in")
    batches = scans.prepare_messages(source)
    assert len(batches) == 3
    for batch in batches:
        assert (
            get_shuffled_columns(batch) == [] and count_scanned_image_files(batch) == 2
        )

    topic = FolderTopic(spark, f"{tmp_path}/topic")
    published = publish_dataset(source, topic).orderBy("split", "scan_id").collect()
    assert [row.image_id for row in published] == [*range(10), *range(20)]
    assert topic.read().count() == 30


def test_fit_vocabulary_tokenizes_once_and_shuffles_only_term_counts(spark, odd_dir):
    vocabulary = features.fit_vocabulary(spark, odd_dir)
    assert get_physical_plan(vocabulary).count("regexp_extract_all(") == 1
    assert get_shuffled_columns(vocabulary) == [{"term", "count"}]


def test_classify_avoids_shuffles_and_python_udfs(warehouse, classifier):
    assert not re.search(
        "Exchange|Python|Arrow",
        get_physical_plan(classifier.classify(warehouse.gold())),
    )


def test_joins_and_upserts_do_not_shuffle_images(
    spark, warehouse, frame, engine, tmp_path
):
    zone = warehouse.raw_zone()
    for listing in (zone.listing(), zone.listing().limit(2)):
        shuffles = get_shuffled_columns(
            zone.attach_content(listing, "path", "text", engine)
        )
        assert shuffles and not any("content" in columns for columns in shuffles)

    table = KeyedTable(spark, str(tmp_path / "files"), schemas.FILES, ["path"])
    for files in ({"a": b"1", "b": b"2"}, {"b": b"3"}):
        table.upsert(frame(schemas.FILES, make_file_rows(files)))
    assert get_shuffled_columns(table.read()) == []


@pytest.fixture
def parts(spark, frame, tmp_path) -> TableStore:
    """Return a TableStore backed by four Parquet part files with 25 rows each."""
    files = frame(
        schemas.FILES, make_file_rows({str(n): str(n).encode() for n in range(100)})
    )
    files.repartitionById(4, col("content").cast("string").cast("int")).write.parquet(
        f"{tmp_path}/parts"
    )
    return TableStore(spark, f"{tmp_path}/parts")


def test_reads_only_requested_files_with_minimal_broadcast_limit(
    parts, frame, monkeypatch
):
    def parse_requested_or_raise(content):
        number = content.cast("string").cast("int")
        return when(number < 10, number).otherwise(
            raise_error("an unwanted file was read")
        )

    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 1)
    requested_paths = frame(
        "path string", [(f"/{n}",) for n in (*range(10), *range(100, 300))]
    )
    batches = list(parts.fetch(requested_paths))
    assert len(batches) == 4 and not any(
        re.search(r"\) Exchange", get_physical_plan(batch)) for batch in batches
    )
    rows = parts.attach_content(
        requested_paths, "path", "number", parse_requested_or_raise
    ).collect()
    assert (len(rows), sorted(row.number for row in rows if row.found)) == (
        210,
        list(range(10)),
    )


def test_single_path_fetch_scans_one_part_file(parts, frame):
    [batch] = parts.fetch(frame("path string", [("/7",)]))
    assert batch.collect() == [("/7", b"7")]
    scan = batch._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert scan.selectedPartitions().totalNumberOfFiles() == 1


def test_assign_folds_does_not_shuffle_ocr_text(training_pages):
    shuffles = get_shuffled_columns(selection.assign_folds(training_pages))
    assert shuffles and not any("ocr_text" in columns for columns in shuffles)


@pytest.mark.parametrize(
    "plan", [dataset.publish_dataset_images, ingest.upsert_raw_zone]
)
def test_full_image_datasets_are_not_cached(spark, odd_dir, plan, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "persist", None)
    assert plan(spark, odd_dir).count()


def test_approx_vocabulary_limits_candidate_terms_on_noisy_input(spark):
    noise = spark.range(5000, numPartitions=2).selectExpr(
        "concat('noise', id) AS ocr_text"
    )
    vocabulary = terms.approx_vocabulary(noise, [], size=10, error=0.01)
    candidates = {f"noise{first_id + n}" for first_id in (0, 2500) for n in range(20)}
    assert len({row.term for row in vocabulary.collect()} & candidates) == 10
