"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import hypothesis
import pytest
from pyspark.sql import SparkSession

from pagemill.functions import ocr
from pagemill.ml.classifier import DocumentClassifier
from pagemill.ml.registry import save_model
from pagemill.runtime import build_session, session_settings, create_small_dataframe
from tests import builders, odd_tables

# Each example runs a Spark job over many values, so use few examples and disable time limits.
hypothesis.settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("spark")

# Disable shuffle partition coalescing and automatic broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session with one retry per task and a time zone with a fractional-hour UTC offset."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def apply(frame):
    """Return a helper that evaluates a column function on values of a given data type."""

    def evaluate(column_fn, values, data_type="string"):
        df = frame(f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(column_fn(df["value"])).collect()]

    return evaluate


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.make_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def engine(spark) -> ocr.OcrEngine:
    return ocr.text_layer(spark)


@pytest.fixture(scope="session")
def training_pages(frame):
    return frame(builders.PAGES, builders.make_labelled_pages(60))


@pytest.fixture(scope="session")
def classifier(training_pages) -> DocumentClassifier:
    return DocumentClassifier.train(
        training_pages, builders.STOP_WORDS, builders.SMALL_FOREST
    )


@pytest.fixture(scope="session")
def saved_model(spark, classifier, tmp_path_factory) -> str:
    model_dir = str(tmp_path_factory.mktemp("model"))
    save_model(spark, classifier, model_dir)
    return model_dir
