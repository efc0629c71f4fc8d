"""Tests for multi-stage workflows and the CLI that runs them."""

from pathlib import Path

import pytest

from pagemill import cli
from pagemill.errors import MissingInputError
from pagemill.jobs import workflows
from pagemill.ml.registry import load_model
from pagemill.plans import dataset
from pagemill.plans.catalog import PLANS
from pagemill.plans.warehouse import RAW_ZONE_ROOT, STORE_URI, Warehouse
from pagemill.sources.tables import read_report
from pagemill.sources.topics import KafkaTopic
from tests.builders import SMALL_FOREST, STOP_WORDS, jpeg, read_files, write_files


def refuse(*_):
    raise RuntimeError("made-up stop")


def test_interrupted_workflow_resumes_from_failed_stage(
    spark, odd_dir, engine, tmp_path, monkeypatch
):
    def run_workflow(ocr_engine):
        topic = Warehouse(spark, odd_dir).image_topic()
        args = (spark, topic, str(tmp_path), ocr_engine, STOP_WORDS, SMALL_FOREST)
        return workflows.messages_to_model(*args).collect()

    with pytest.raises(RuntimeError, match="made-up stop"):
        run_workflow(refuse)
    monkeypatch.setattr(workflows, "ImageIngest", refuse)
    counts = run_workflow(engine)
    assert counts == [
        ("received", 78, None),
        ("rejected", 27, None),
        ("stored", 31, None),
        ("listed", 30, None),
        ("readable", 27, None),
        ("trained", 21, None),
        ("tested", 6, 1.0),
    ]
    assert run_workflow(refuse) == counts
    assert (
        load_model(spark, str(tmp_path / "model")).forest.getNumTrees
        == SMALL_FOREST.n_trees
    )


def test_workflow_fails_on_missing_stage_input(spark, empty_dir, engine, tmp_path):
    topic = Warehouse(spark, empty_dir).image_topic()
    with pytest.raises(MissingInputError, match="stage store"):
        workflows.messages_to_model(spark, topic, str(tmp_path), engine, STOP_WORDS)


def test_dataset_to_manifest_is_idempotent_and_ingests_only_valid_scans(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        folders_df = workflows.dataset_to_manifest(
            Warehouse(spark, odd_dir).scans(), str(tmp_path)
        )
        assert sorted(folders_df.collect()) == [
            ("test", "memo", 15, 1, 3, 3),
            ("train", "invoice", 11, 2, 0, 7),
            ("train", "news_article", 9, 1, 8, 8),
        ]
    plan_result_df = dataset.run_dataset_to_manifest(spark, odd_dir)
    assert sorted(plan_result_df.collect()) == sorted(folders_df.collect())
    stored_images = read_files(tmp_path / "raw").values()
    assert [content[:2] for content in stored_images] == [b"\xff\xd8"] * 4


@pytest.fixture
def command(spark, monkeypatch, odd_dir, tmp_path):
    """Return a CLI runner that uses the test session and expands ~ to tmp_path and @ to odd_dir."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(line):
        return cli.main(
            [
                arg.replace("~", str(tmp_path)).replace("@", odd_dir)
                for arg in line.split()
            ]
        )

    return run_command


IMAGE_TOPIC_ARG = "--topic @/image_messages.parquet?offset=msg_offset&batch=1000000"
ENGINE_ARG = "--engine text-layer"


def test_cli_end_to_end_from_messages_to_archive(spark, command, tmp_path):
    upload = jpeg("invoice total due remit")
    write_files(tmp_path, {"in/s1/scan.jpg": upload})
    for line in (
        f"ingest {IMAGE_TOPIC_ARG} --zone ~/raw --progress ~/ingest",
        "build-manifest --files ~/raw --manifest ~/manifest",
        f"extract --manifest ~/manifest --files ~/raw --gold ~/gold {ENGINE_ARG}",
        f"merge-gold --files ~/raw --gold ~/gold {ENGINE_ARG}",
        f"retry-ocr --files ~/raw --gold ~/gold {ENGINE_ARG}",
        "compact-gold --gold ~/gold",
        "train --gold ~/gold --model ~/model --reports ~/reports --folds 0 --trees 12 --depth 4",
        "retrain --gold ~/gold --model ~/model",
        "promote --model ~/model --version 1",
        f"keywords --files ~/in --model ~/model --table ~/terms --progress ~/keywords {ENGINE_ARG}",
        f"analyze --files ~/in --model ~/model --output ~/analysis {ENGINE_ARG}",
        f"classify --files ~/in --model ~/model --output ~/classes {ENGINE_ARG}",
        "announce --files ~/in --topic ~/events --intake-root ~ --progress ~/announce",
        "tail-events --topic ~/events --table ~/seen --progress ~/tail",
        "watch-uploads --files ~/in --topic ~/events --intake-root ~ --progress ~/match",
        "unannounced --progress ~/match",
        "agent --topic ~/events --files ~/in --intake-root ~ --model ~/model --archive ~/archive "
        f"--progress ~/agent {ENGINE_ARG}",
        "audit-archive --files ~/archive --archive-root ~/archive --progress ~/agent --output ~/ok",
        f"classify-uploads --files ~/in --model ~/model --output ~/uploads {ENGINE_ARG}",
        f"uploads-to-archive --files ~/in --model ~/model --archive ~/too --progress ~/p {ENGINE_ARG}",
    ):
        assert command(line) == 0, line
    assert read_files(tmp_path / "archive") == {"invoice/scan.jpg": upload}
    assert read_files(tmp_path / "too") == {"invoice/scan.jpg": upload}
    assert read_report(spark, f"{tmp_path}/ok").select("state").collect() == [
        ("intact",)
    ]


DATASET_ARG = "--dataset @/source_scans.parquet"
FILES_ARG = "--files @/raw_files.parquet"
SCORES_ARG = "--scores @/page_scores.parquet"


@pytest.mark.parametrize(
    "line",
    [
        f"publish {DATASET_ARG} --topic ~/out --cap 2",
        f"dataset-to-manifest {DATASET_ARG} --root ~/out",
        f"replay {FILES_ARG} --topic ~/out",
        f"quarantine {IMAGE_TOPIC_ARG} --accepted ~/out --progress ~/p",
        f"backfill {IMAGE_TOPIC_ARG} --table ~/out --progress ~/p",
        f"upsert-zone {IMAGE_TOPIC_ARG} --table ~/out --zone-root {RAW_ZONE_ROOT} --dead-letters ~/dead",
        f"validate {FILES_ARG} --output ~/out",
        f"refresh-manifest {FILES_ARG} --manifest ~/out",
        f"stream-gold {IMAGE_TOPIC_ARG} --table ~/out --progress ~/p {ENGINE_ARG}",
        f"archive-scored {SCORES_ARG} {FILES_ARG} --model-name forest_v3 --archive ~/out --output ~/gone "
        f"--store-uri {STORE_URI}",
        f"refile {SCORES_ARG} --model-name forest_v3 --table ~/out --output ~/moves",
        f"watch-counts {IMAGE_TOPIC_ARG} --table ~/out --progress ~/p",
        f"watch-throughput {IMAGE_TOPIC_ARG} --table ~/out --progress ~/p",
        f"watch-models {SCORES_ARG} --table ~/out --progress ~/p",
        "run --plan cleaning_report --data-dir @ --output ~/out",
    ],
    ids=lambda line: line.split()[0],
)
def test_other_cli_commands_write_output(command, tmp_path, line):
    assert command(line) == 0
    assert read_files(tmp_path / "out")


def test_cli_prints_results_and_reports_known_errors(command, capsys):
    assert command(f"profile {DATASET_ARG}") == 0
    assert "[0, 9, 11, 16]" in capsys.readouterr().out
    assert (
        command(f"classify {FILES_ARG} --model ~/none --output ~/out {ENGINE_ARG}") == 1
    )
    assert "no model is being served" in capsys.readouterr().err


def test_open_topic_parses_kafka_uri(spark):
    topic = cli.open_topic(spark, "kafka://a.invalid:9092,b.invalid:9092/scans?batch=5")
    assert topic == KafkaTopic(spark, "a.invalid:9092,b.invalid:9092", "scans", 5)


def test_every_plan_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    assert [
        name for name, plan in PLANS.items() if f"`{name}` | {plan.__doc__}" not in docs
    ] == []
    assert "messages-to-model" in cli.build_parser().format_help()
