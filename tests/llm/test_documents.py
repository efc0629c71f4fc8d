"""Tests for document DataFrame preparation and the array helpers used by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pagemill.llm.batches import Words, slice_by_size
from pagemill.llm.documents import (
    ARROW_BATCH_CONF_KEY,
    prepare_for_arrow_udf,
    compute_range_boundaries,
    deduplicate_by_id,
    exclude_documents,
)
from pagemill.operators import relational
from pagemill.runtime import session_settings
from tests.llm.corpora import DOCS_SCHEMA, index_by_doc_id, words_of

TEXTS_STRATEGY = st.lists(st.text("ab \t\né\x00 ", max_size=40), max_size=6)


@settings(max_examples=200)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingle_hashes_match_iff_shingles_match(texts, shingle_size):
    shingles = [
        tuple(words[i : i + shingle_size])
        for words in map(words_of, texts)
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes, counts = Words.of(pa.array(["skipped", *texts])[1:]).shingle_hashes(
        shingle_size
    )
    assert counts.sum() == len(hashes) == len(shingles)
    assert len(set(zip(hashes, shingles))) == len(set(hashes)) == len(set(shingles))


def test_slices_cover_all_rows_and_isolate_oversized_rows():
    slices = slice_by_size(np.array([3, 3, 20, 0, 0, 9, 1]), 9)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 6), (6, 7)]


def test_deduplicate_keeps_one_row_per_id(frame):
    docs_df = frame(DOCS_SCHEMA, [(1, "a"), (1, "b"), (1, "b"), (2, None), (None, "c")])
    assert sorted(deduplicate_by_id(docs_df).collect()) == [(1, "b"), (2, None)]


def test_deduplicate_avoids_shuffle_when_ids_are_unique(frame):
    plan = (
        deduplicate_by_id(frame(DOCS_SCHEMA, [(1, "a"), (2, "a")]))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Exchange" not in plan.toString()


def test_excludes_documents_when_ids_exceed_broadcast_limit(documents, monkeypatch):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 1)
    docs_df = documents([(1, "a"), (2, "b")])
    assert list(
        index_by_doc_id(exclude_documents(docs_df, docs_df.filter("doc_id = 1")))
    ) == [2]


def test_preserves_session_arrow_batch_size(spark, frame):
    with session_settings(spark, {ARROW_BATCH_CONF_KEY: "9m"}):
        prepare_for_arrow_udf(frame(DOCS_SCHEMA, []))
        assert spark.conf.get(ARROW_BATCH_CONF_KEY) == "9m"


def test_ranges_are_balanced_for_skewed_ids(spark):
    docs_df = spark.range(40_000).selectExpr("id * id * id AS doc_id")
    boundaries = compute_range_boundaries(docs_df, 40_000, 10)
    sizes = np.bincount(np.searchsorted(boundaries, np.arange(40_000) ** 3, "right"))
    assert len(sizes) == 10 and sizes.max() < 7_000
