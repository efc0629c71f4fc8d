import random

import pytest
from pyspark.sql.functions import col

from pagemill.llm import fingerprints
from pagemill.llm.fingerprints import (
    containment,
    fingerprint_documents,
    estimate_jaccard,
    sketch,
)
from tests.llm.corpora import index_by_doc_id, make_edge_case_corpus, generate_text


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compute_similarities(frame, pairs, scale=fingerprints.SCALE):
    left = sketch(col("a"), scale=scale)
    right = sketch(col("b"), scale=scale)
    pairs_df = frame("a string, b string", pairs)
    return pairs_df.select(
        containment(left, right), estimate_jaccard(left, right)
    ).collect()


def test_sketch_contains_exactly_the_hashes_below_threshold(documents):
    rows = make_edge_case_corpus()
    unscaled = index_by_doc_id(fingerprint_documents(documents(rows), scale=1))
    scaled = index_by_doc_id(fingerprint_documents(documents(rows, partitions=5)))
    for doc_id, text in rows:
        hashes = unscaled[doc_id].sketch.hashes
        assert hashes == sorted(set(hashes)) and len(hashes) == len(shingles(text))
        assert scaled[doc_id].sketch.hashes == [h for h in hashes if h < 2**63 // 8]


def test_similarities_are_exact_without_scaling(frame):
    rng = random.Random(0)
    a, b, c = (generate_text(rng, 40) for _ in range(3))
    left = shingles(f"{a} {b} {a}")
    right = shingles(f"{b} {c}")
    assert compute_similarities(frame, [(f"{a} {b} {a}", f"{b} {c}")], scale=1) == [
        (len(left & right) / len(left), len(left & right) / len(left | right))
    ]


def test_containment_with_very_different_text_lengths(frame):
    rng = random.Random(1)
    excerpt = generate_text(rng, 500)
    unrelated = generate_text(rng, 500)
    long_text = f"{generate_text(rng, 50_000)} {excerpt} {generate_text(rng, 50_000)}"
    contained, partial, disjoint = compute_similarities(
        frame, [(text, long_text) for text in (excerpt, excerpt + unrelated, unrelated)]
    )
    assert contained[0] == 1 and contained[1] < 0.01
    assert partial[0] == pytest.approx(0.5, abs=0.12)
    assert disjoint == (0, 0)


def test_empty_sketches_match_only_for_identical_texts(frame):
    pairs = [(None, ""), ("tiny", "tiny"), ("tiny", "small"), ("", "tiny")]
    assert compute_similarities(frame, pairs, scale=2**40) == [
        (1, 1),
        (1, 1),
        (0, 0),
        (0, 0),
    ]


def test_sketch_text_serialization_round_trip(documents):
    sketches_df = fingerprint_documents(documents(make_edge_case_corpus()))
    round_tripped = fingerprints.sketch_from_text(
        fingerprints.sketch_to_text(col("sketch"))
    )
    assert all(
        before == after
        for before, after in sketches_df.select("sketch", round_tripped).collect()
    )


def test_collection_containment_uses_union_of_sketches(untidy, documents):
    rng = random.Random(2)
    first, second, unseen = (generate_text(rng, 800) for _ in range(3))
    docs_df = untidy([(1, f"{first} {second}"), (2, unseen), (3, None)])
    collection_df = documents([(7, first), (8, second), (8, second)])
    results_by_id = index_by_doc_id(
        fingerprints.containment_in_collection(docs_df, collection_df)
    )
    assert results_by_id[1].containment > 0.97
    assert [results_by_id[2].containment, results_by_id[3]] == [0, (3, 0, None)]


def test_fingerprints_all_rows_including_duplicate_and_null_ids(documents):
    rows = fingerprint_documents(documents([(1, "a"), (1, "a"), (None, "a")])).collect()
    assert len(rows) == 3 and rows[0].sketch == rows[1].sketch == rows[2].sketch
    assert fingerprint_documents(documents([])).collect() == []
