"""Tests for how the archive agent processes each offset range of events."""

from pyspark.sql.functions import spark_partition_id, udf

from pagemill import schemas
from pagemill.sources.file_stores import FolderStore, TableStore
from pagemill.streaming.agent import ArchiveAgent
from tests.builders import make_file_rows, jpeg, write_files


def test_classification_is_distributed_across_all_cores(
    spark, frame, saved_model, engine, tmp_path
):
    files = {f"{n}.jpg": jpeg(f"invoice total due {n}") for n in range(40)}
    frame(schemas.FILES, make_file_rows(files, "/in")).write.parquet(
        f"{tmp_path}/uploads"
    )
    uploads = TableStore(spark, f"{tmp_path}/uploads")
    archive = FolderStore(spark, f"{tmp_path}/a")
    agent = ArchiveAgent(
        saved_model, engine, uploads, "/in", archive, f"{tmp_path}/progress"
    )
    events_df = frame(
        "offset bigint, target string", enumerate(f"/in/{name}" for name in files)
    )
    predictions = (
        agent._classify(events_df).select("category", spark_partition_id()).collect()
    )
    assert [category for category, _ in predictions] == ["invoice"] * 40
    assert (
        len({partition_id for _, partition_id in predictions})
        == spark.sparkContext.defaultParallelism
    )


def test_folder_probe_evaluates_input_once(spark, frame, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def record_call(name):
        call_count.add(1)
        return True

    names_df = frame("name string", zip(["a.jpg", "b.jpg", None])).filter(
        record_call("name")
    )
    probed_df = FolderStore(spark, write_files(tmp_path, {"a.jpg": b""})).probe(
        names_df, "name"
    )
    assert dict(probed_df.collect()) == {"a.jpg": True, "b.jpg": False, None: False}
    assert call_count.value == 3
