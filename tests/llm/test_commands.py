"""End-to-end CLI tests for the document-to-sequence pipeline and the WARC round trip."""

import pyarrow.parquet as pq
import pytest

from pagemill.llm import commands, token_store, warc
from tests.llm.test_mixing import SOURCE_DOCS_SCHEMA
from tests.llm.test_warc import PAGES_SCHEMA, ROWS


@pytest.fixture
def command(spark, monkeypatch, tmp_path):
    """Return a CLI runner that uses the test session and expands ~ to a temporary directory."""
    monkeypatch.setattr(commands, "build_session", lambda master: spark)
    return lambda command_line: commands.main(
        command_line.replace("~", str(tmp_path)).split()
    )


def test_document_to_sequence_pipeline(spark, frame, command, tmp_path, capsys):
    rows = [
        (1, "a b c", "web"),
        (2, "a b  c", "web"),
        (3, "A B C", "web"),
        (4, "x y z", "code"),
    ]
    frame(SOURCE_DOCS_SCHEMA, rows).write.parquet(f"{tmp_path}/raw")
    frame("doc_id long, toxic int", [(1, 0)]).write.parquet(f"{tmp_path}/labels")
    for command_line in (
        "train-toxicity --docs ~/raw --labels ~/labels --model ~/model.json",
        "drop-toxic --docs ~/raw --model ~/model.json --output ~/clean",
        "drop-copies --docs ~/clean --output ~/unique",
        "drop-near-copies --docs ~/unique --output ~/distinct",
        'mix --docs ~/distinct --weights {"web":1,"code":2} --share 1.5 --output ~/mixed',
        "pack --docs ~/mixed --end-id 50256 --length 13 --output ~/packed",
        "remove-repeats --docs ~/raw --min-words 3 --output ~/cut",
        "count-tokens --docs ~/cut --output ~/counts",
        "overlap --docs ~/raw --collection ~/distinct --scale 1 --output ~/overlap",
        "store-tokens --docs ~/distinct --end-id 50256 --store ~/store",
    ):
        assert command(command_line) == 0, command_line
    [sequence] = pq.read_table(tmp_path / "packed").to_pylist()
    assert (sorted(sequence["doc_ids"]), sequence["offsets"]) == ([2, 4, 4], [0, 5, 9])
    assert sorted(pq.read_table(tmp_path / "counts")["n_tokens"].to_pylist()) == [
        0,
        3,
        3,
        3,
    ]
    assert pq.read_table(tmp_path / "overlap")["containment"].to_pylist() == [1] * 4
    assert token_store.read_manifest(spark, f"{tmp_path}/store").n_tokens == 9
    assert command("drop-copies --docs ~/clean --output ~/raw") == 1
    assert "already exists" in capsys.readouterr().err


def test_warc_export_import_round_trip(spark, frame, command, tmp_path):
    frame(PAGES_SCHEMA, ROWS).write.parquet(f"{tmp_path}/pages")
    assert command("archive-pages --pages ~/pages --archive ~/first") == 0
    assert command("export-warc --archive ~/first --folder ~/files") == 0
    assert command("import-warc --folder ~/files --archive ~/second") == 0
    original_records, imported_records = (
        sorted(
            warc.read_archive(spark, f"{tmp_path}/{name}").select("record").collect()
        )
        for name in ("first", "second")
    )
    assert original_records == imported_records and len(original_records) == len(ROWS)
