import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from pagemill.llm import exact_dedup
from pagemill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import index_by_doc_id, make_edge_case_corpus, words_of


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(words_of(text))].append((-len(text or ""), doc_id))
    return {
        doc_id: (doc_id, canonical_id, len(group), doc_id == canonical_id, digest)
        for normalized_text, group in groups.items()
        for canonical_id, digest in [
            (min(group)[1], hashlib.sha256(normalized_text.encode()).hexdigest())
        ]
        for _, doc_id in group
    }


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 16), (5, 2), (7, 3), (9, 16)])
def test_matches_brute_force_for_any_partitioning_and_fan_in(
    documents, partitions, fan_in
):
    rng = random.Random(partitions)
    duplicates = [
        (
            1000 + n,
            " " * rng.randrange(3)
            + ("hot" if n % 3 == 0 else f"t {rng.randrange(90)}"),
        )
        for n in range(600)
    ]
    rows = make_edge_case_corpus() + duplicates
    result_df = find_exact_duplicates(
        documents(rows, partitions=partitions), fan_in=fan_in
    )
    assert index_by_doc_id(result_df) == brute_force_dedup(rows)


def test_ignores_duplicate_rows_and_null_ids(untidy, many_partitions):
    assert index_by_doc_id(
        find_exact_duplicates(untidy(make_edge_case_corpus()))
    ) == brute_force_dedup(make_edge_case_corpus())


def test_handles_more_partitions_than_merge_tree_leaves(documents, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_LEAVES", 3)
    result_df = find_exact_duplicates(documents(make_edge_case_corpus(), partitions=8))
    assert index_by_doc_id(result_df) == brute_force_dedup(make_edge_case_corpus())


def test_keeps_longest_duplicate_with_all_columns(untidy, documents):
    rows = [(1, "a b"), (2, "a  b"), (3, "a\t\tb"), (4, "A b"), (5, "a\u00a0b")]
    deduplicated_df = drop_exact_duplicates(untidy(rows))
    assert index_by_doc_id(deduplicated_df) == index_by_doc_id(
        documents([rows[1], rows[3], rows[4]])
    )


def test_empty_input(documents):
    assert find_exact_duplicates(documents([])).collect() == []


def test_secondary_hash_resolves_digest_collisions(documents, monkeypatch):
    def identity_with_constant_digest(normalized_text):
        return lit(b"same").alias("digest"), xxhash64(normalized_text).alias("witness")

    monkeypatch.setattr(exact_dedup, "_identity", identity_with_constant_digest)
    results_by_id = index_by_doc_id(
        find_exact_duplicates(documents([(1, "a"), (2, "b"), (3, "a")]))
    )
    assert [results_by_id[doc_id].keep_id for doc_id in (1, 2, 3)] == [1, 2, 1]


def test_raises_when_both_hashes_collide(documents, monkeypatch):
    def identity_with_constant_hashes(normalized_text):
        return lit(b"same").alias("digest"), lit(0).alias("witness")

    monkeypatch.setattr(exact_dedup, "_identity", identity_with_constant_hashes)
    with pytest.raises(exact_dedup.DigestCollisionError):
        find_exact_duplicates(documents([(1, "a"), (2, "b")]))
