"""Tests for the built-in plans and the corpus pipeline, run on the sample tables."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, translate

import corpus_pipeline
from pagemill.llm import plans, plans_sql
from pagemill.sources.tables import write_table
from tests.comparison import assert_same_table, connect
from tests.llm import test_exact_dedup
from tests.llm.corpora import index_by_doc_id, make_edge_case_corpus
from tests.llm.test_mixing import SOURCE_DOCS_SCHEMA
from tests.llm.test_packing import reference_pieces, collect_validated_sequences
from tests.llm.test_simhash import reference_groups, reference_simhash
from tests.llm.test_token_store import expected_rows

SQL_BY_PLAN = {
    plans.exact_duplicates: plans_sql.EXACT_DEDUP_SQL,
    plans.repeated_passages: plans_sql.SUBSTRING_DEDUP_SQL,
    plans.archived_pages: plans_sql.PAGE_RECORDS_SQL,
}


def read_columns(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def expected_piece_checksums(rows, encode) -> Counter:
    pieces = (
        piece
        for doc_id, text in rows
        for piece in reference_pieces(doc_id, [*encode(text), 0])
    )
    return Counter((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)


@pytest.fixture(scope="module")
def rows(sample_dir):
    return read_columns(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plans_match_reference_sql(spark, sample_dir, plan):
    with connect(sample_dir) as conn:
        expected = conn.sql(SQL_BY_PLAN[plan]).to_arrow_table()
    assert_same_table(plan(spark, sample_dir).toArrow(), expected)


def test_token_counts(spark, sample_dir, rows, encode):
    counts_df = plans.document_token_counts(spark, sample_dir).select(
        "doc_id", "n_tokens"
    )
    assert dict(counts_df.collect()) == {
        doc_id: len(encode(text)) for doc_id, text in rows
    }


def test_simhash_groups(spark, sample_dir, rows):
    expected = reference_groups(
        {doc_id: reference_simhash(text) for doc_id, text in rows}, 3
    ).values()
    assert sorted(plans.simhash_groups(spark, sample_dir).collect()) == sorted(
        (doc_id, f"{fingerprint % 2**64:016x}", group)
        for doc_id, fingerprint, group in expected
    )


def test_packed_sequences(spark, sample_dir, rows, encode):
    sequences = collect_validated_sequences(
        plans.packed_sequences(spark, sample_dir)
    ).values()
    pieces = [piece for sequence in sequences for piece in sequence]
    assert Counter(piece[:5] for piece in pieces) == expected_piece_checksums(
        rows, encode
    )
    assert len(sequences) < 1.01 * sum(piece.length for piece in pieces) / 2048


def test_source_mix(spark, sample_dir):
    mix_df = plans.source_mix(spark, sample_dir)
    assert mix_df.filter("taken > 3 * size").isEmpty()
    totals = mix_df.groupBy("source", "target").sum("taken", "size").collect()
    assert all(taken == round(target) for _, target, taken, _ in totals)
    assert sum(row.target for row in totals) == pytest.approx(
        sum(row[3] for row in totals)
    )


def test_stored_token_ids(spark, sample_dir, rows, encode):
    expected = expected_rows(rows, encode, 2).values()
    actual = sorted(plans.stored_token_ids(spark, sample_dir).collect())
    assert actual == [(*row[:3], zlib.crc32(row[3])) for row in expected]


def test_toxicity_model_generalizes_without_label_leakage(
    spark, sample_dir, frame, tmp_path
):
    labels = dict(read_columns(sample_dir, "labels", "doc_id", "toxic"))
    scores = index_by_doc_id(plans.toxicity_scores(spark, sample_dir))
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    assert held_out_ids == [doc_id for doc_id in labels if scores[doc_id].held_out]
    predictions_by_label = [
        [scores[i].predicted for i in held_out_ids if labels[i] == toxic]
        for toxic in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.02
        and np.mean(predictions_by_label[1]) > 0.6
    )

    flipped_labels = labels | {doc_id: 1 - labels[doc_id] for doc_id in held_out_ids}
    frame("doc_id long, toxic int", flipped_labels.items()).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    plans.read_table(spark, sample_dir).write.parquet(f"{tmp_path}/documents.parquet")
    assert index_by_doc_id(plans.toxicity_scores(spark, str(tmp_path))) == scores


def test_each_pipeline_stage_produces_expected_output(
    spark, sample_dir, encode, tmp_path
):
    docs_df = plans.read_table(spark, sample_dir)
    near_duplicate_cols = {
        "doc_id": col("doc_id") + 10**6,
        "text": translate("text", "aeo", "AEO"),
    }
    stage_dfs = [
        docs_df.union(docs_df.filter("doc_id < 20").withColumns(near_duplicate_cols))
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            write_table(stage(spark, stage_dfs[-1], sample_dir), f"{tmp_path}/{name}")
        )
    raw, *outputs = (df.collect() for df in stage_dfs[:-1])
    assert all(
        set(after) < set(before) for before, after in zip([raw, *outputs], outputs)
    )
    non_toxic, exact_deduped, near_deduped, mixed = (
        [row[:2] for row in output] for output in outputs
    )

    labels = dict(read_columns(sample_dir, "labels", "doc_id", "toxic"))
    retained_counts = Counter(labels.get(doc_id) for doc_id, _ in non_toxic)
    input_counts = Counter(labels.values())
    assert (
        retained_counts[0] > 0.98 * input_counts[0]
        and retained_counts[1] < 0.3 * input_counts[1]
    )
    keep_ids = {
        keep_id
        for _, keep_id, *_ in test_exact_dedup.brute_force_dedup(non_toxic).values()
    }
    assert sorted(doc_id for doc_id, _ in exact_deduped) == sorted(keep_ids)
    groups = reference_groups(
        {doc_id: reference_simhash(text) for doc_id, text in exact_deduped}, 3
    )
    assert sorted(doc_id for doc_id, _ in near_deduped) == sorted(
        {row[2] for row in groups.values()}
    )
    assert 1 < max(Counter(mixed).values()) <= 3
    assert Counter(
        piece[:5] for piece in stage_dfs[-1].collect()
    ) == expected_piece_checksums(mixed, encode)


def test_pipeline_handles_edge_case_rows_and_empty_tables(
    spark, untidy, frame, tmp_path
):
    edge_case_df = untidy(
        [(doc_id, text, None) for doc_id, text in make_edge_case_corpus()],
        SOURCE_DOCS_SCHEMA,
    )
    for name, docs_df in (("odd", edge_case_df), ("empty", edge_case_df.limit(0))):
        docs_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        frame("doc_id long, toxic int", []).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
    packed = corpus_pipeline.run(spark, f"{tmp_path}/odd").collect()
    assert {piece.doc_id for piece in packed} == {
        doc_id for doc_id, _ in make_edge_case_corpus()[3:]
    }
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").collect() == []
