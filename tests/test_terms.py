"""Tests for vocabulary selection, TF-IDF vectors and term sketches."""

import random
from collections import Counter

import pytest

from pagemill.ml.vectorizer import Vectorizer
from pagemill.operators import terms
from pagemill.plans import features
from pagemill.plans.warehouse_sql import PAGES as PAGE_SETS
from pagemill.plans.warehouse_sql import term_counts
from pagemill.taxonomy import CATEGORIES
from tests.builders import PAGES
from tests.comparison import connect


def make_pages_df(frame, texts):
    return frame(PAGES, [(str(i), i % 2, text) for i, text in enumerate(texts)])


@pytest.fixture
def three_pages(frame):
    return make_pages_df(
        frame, ["invoice total total", "the invoice memo", "memo meeting"]
    )


def test_tfidf_weights_match_hand_computed_values(three_pages):
    vectorizer = Vectorizer.fit(three_pages, ["the"])
    assert vectorizer.terms == ["invoice", "meeting", "memo", "total"]
    assert vectorizer.idf == pytest.approx([1.287682, 1.693147, 1.287682, 1.693147])
    rows = vectorizer.term_weights(three_pages, "image_path").collect()
    assert {row[:3]: round(row.weight, 6) for row in rows} == {
        ("0", "invoice", 1): 0.355432,
        ("0", "total", 2): 0.934702,
        ("1", "invoice", 1): 0.707107,
        ("1", "memo", 1): 0.707107,
        ("2", "meeting", 1): 0.795961,
        ("2", "memo", 1): 0.605349,
    }


def test_vocabulary_cutoff_breaks_ties_by_code_point(three_pages, frame):
    assert Vectorizer.fit(three_pages, [], size=2).terms == ["invoice", "memo"]
    non_bmp_df = make_pages_df(frame, ["\U00020000\U00020000 ｂｂ zz"])
    assert Vectorizer.fit(non_bmp_df, [], size=2).terms == ["zz", "ｂｂ"]


def test_empty_vocabulary_produces_zero_vectors(frame, three_pages):
    vectorizer = Vectorizer.fit(make_pages_df(frame, ["the ? !"]), ["the"])
    assert vectorizer.matrix_shape(three_pages).collect() == [(3, 0, 0, 3)]


def generate_noisy_texts(n_pages, skew):
    rng = random.Random(3)
    words = (f"w{int(rng.paretovariate(skew))}" for _ in range(n_pages * 200))
    return [" ".join(next(words) for _ in range(200)) for _ in range(n_pages)]


@pytest.mark.parametrize(
    "skew", [0.3, 0.02], ids=["frequent terms", "nearly all noise"]
)
def test_approx_vocabulary_stays_within_error_bound(frame, skew):
    texts = generate_noisy_texts(300, skew)
    size = 20
    error = 0.005
    counts = Counter(" ".join(texts).split())
    assert len(counts) > 2 * terms.FREQUENT_SKETCH_FACTOR / error
    rows = terms.approx_vocabulary(
        make_pages_df(frame, texts), [], size, error
    ).collect()
    bound = error * counts.total()
    assert [row.position for row in rows] == list(range(1, size + 1))
    assert rows == sorted(rows, key=lambda row: (-row.estimate, row.term))
    assert {row.total_occurrences for row in rows} == {counts.total()}
    assert all(
        counts[row.term] and abs(row.estimate - counts[row.term]) <= bound
        for row in rows
    )
    vocab = {row.term for row in rows}
    max_excluded_count = max(n for term, n in counts.items() if term not in vocab)
    assert (
        len(vocab) == size
        and max_excluded_count - min(map(counts.get, vocab)) <= 2 * bound
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_vocabulary_is_exact_within_sketch_capacity(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    counts_sql = (
        f"SELECT term, sum(tf) AS n FROM {term_counts('training')} GROUP BY term"
    )
    with connect(data_dir) as conn:
        expected = conn.sql(
            f"WITH {PAGE_SETS} {counts_sql} ORDER BY n DESC, term"
        ).fetchall()
    approx_df = features.approx_vocabulary(spark, data_dir).orderBy("position")
    assert approx_df.select("term", "estimate").collect() == expected[:5000]


def test_approx_distinct_terms_is_within_tolerance(frame):
    texts = generate_noisy_texts(400, 0.05)
    pages = make_pages_df(frame, texts).union(frame(PAGES, [("x", 5, "the !")]))
    rows = terms.approx_distinct_terms(pages, ["the"], CATEGORIES).collect()
    texts_by_scope = {
        "letter": texts[::2],
        "form": texts[1::2],
        "scientific_report": [""],
    }
    texts_by_scope["all"] = [*texts, ""]
    assert {row.scope for row in rows} == set(texts_by_scope)
    for row in rows:
        words = " ".join(texts_by_scope[row.scope]).split()
        assert (row.n_pages, row.n_occurrences) == (
            len(texts_by_scope[row.scope]),
            len(words),
        )
        assert row.distinct_terms == pytest.approx(len(set(words)), rel=0.03)
