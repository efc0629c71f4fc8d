import hashlib
import random
from contextlib import contextmanager

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from pagemill.errors import MissingInputError, OutputExistsError
from pagemill.llm import token_store
from pagemill.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import index_by_doc_id, make_edge_case_corpus, generate_text


def expected_rows(rows, encode, end_id):
    start, expected = 0, {}
    for doc_id, text in sorted(rows):
        token_ids = np.array([*encode(text), end_id], "<u4")
        expected[doc_id] = (doc_id, start, len(token_ids), token_ids.tobytes())
        start += len(token_ids)
    return expected


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_round_trip(spark, untidy, encode, tmp_path, end_id, id_type):
    rows = make_edge_case_corpus()
    expected = expected_rows(make_edge_case_corpus(), encode, end_id)
    manifest = write_token_store(untidy(rows), str(tmp_path), end_id, shard_docs=7)
    assert (manifest.id_type, manifest.n_docs) == (
        id_type,
        len(rows),
    ) and manifest.n_shards > 4
    assert manifest.n_tokens == sum(row[2] for row in expected.values())
    assert index_by_doc_id(read_token_store(spark, str(tmp_path))) == expected
    selected_ids = sorted(expected)[::3]
    filtered_df = read_token_store(
        spark, str(tmp_path), col("doc_id").isin(selected_ids)
    )
    assert index_by_doc_id(filtered_df) == {
        doc_id: expected[doc_id] for doc_id in selected_ids
    }


def test_shards_are_readable_without_spark_and_dictionary_improves_compression(
    documents, encode, tmp_path
):
    rng = random.Random(0)
    phrases = [generate_text(rng, 4) for _ in range(100)]
    rows = [(n, " ".join(rng.choices(phrases, k=8))) for n in range(1500)]
    manifest = write_token_store(documents(rows), str(tmp_path), 2)
    dictionary = (tmp_path / "dictionary.zdict").read_bytes()
    assert hashlib.sha256(dictionary).hexdigest() == manifest.dictionary_sha256
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    shards = [shard.read_bytes() for shard in sorted(tmp_path.glob("shard-*.bin"))]
    index = pq.read_table(tmp_path / manifest.index).to_pylist()
    index.sort(key=lambda entry: (entry["shard"], entry["offset"]))
    size_without_dictionary = 0
    for entry, (doc_id, text) in zip(index, rows, strict=True):
        token_bytes = decompressor.decompress(
            shards[entry["shard"]][entry["offset"] :][: entry["n_bytes"]]
        )
        assert (entry["doc_id"], np.frombuffer(token_bytes, "<u2").tolist()) == (
            doc_id,
            [*encode(text), 2],
        )
        size_without_dictionary += len(zstandard.compress(token_bytes))
    assert sum(map(len, shards)) < 0.6 * size_without_dictionary


def test_detects_corrupt_shard_and_dictionary(spark, documents, tmp_path):
    write_token_store(
        documents([(1, "some words"), (2, "more words")]), str(tmp_path), 2
    )
    # Deliberately corrupt the last shard, then the dictionary.
    last_shard = max(tmp_path.glob("shard-*.bin"))
    last_shard.write_bytes(last_shard.read_bytes()[:-6] + b"broken")
    assert read_token_store(spark, str(tmp_path), col("doc_id") == 1).count() == 1
    with pytest.raises(PythonException, match="ZstdError"):
        read_token_store(spark, str(tmp_path)).collect()
    (tmp_path / "dictionary.zdict").write_bytes(b"another")
    with pytest.raises(token_store.DictionaryMismatchError):
        read_token_store(spark, str(tmp_path))


def test_uncommitted_write_is_not_readable_and_can_be_retried(
    spark, documents, encode, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise OSError("lost the connection")

    rows = [(1, "a b"), (2, "c")]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(token_store.storage, "commit_json", fail_commit)
        write_token_store(documents(rows), str(tmp_path), 2)
    with pytest.raises(MissingInputError):
        read_token_store(spark, str(tmp_path))
    write_token_store(documents(rows), str(tmp_path), 2)
    assert index_by_doc_id(read_token_store(spark, str(tmp_path))) == expected_rows(
        rows, encode, 2
    )
    with pytest.raises(OutputExistsError):
        write_token_store(documents(rows), str(tmp_path), 2)


def test_failed_task_attempt_leaves_no_partial_output(
    spark, documents, encode, tmp_path, monkeypatch
):
    class FailFirstAttemptTree(token_store.Tree):
        @contextmanager
        def create(self, name, attempt=""):
            with super().create(name, attempt) as stream:
                yield stream
                if attempt and TaskContext.get().attemptNumber() == 0:
                    stream.write(b"junk")
                    raise OSError("made-up executor loss")

    monkeypatch.setattr(token_store, "Tree", FailFirstAttemptTree)
    rows = make_edge_case_corpus(10)
    write_token_store(documents(rows), str(tmp_path), 2)
    assert index_by_doc_id(read_token_store(spark, str(tmp_path))) == expected_rows(
        rows, encode, 2
    )
    assert not any(b"junk" in shard.read_bytes() for shard in tmp_path.glob("shard-*"))


def test_empty_input(spark, documents, tmp_path):
    assert write_token_store(documents([]), str(tmp_path), 2).n_tokens == 0
    assert read_token_store(spark, str(tmp_path)).collect() == []
