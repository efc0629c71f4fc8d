"""Compare map-side term counting with the built-in Spark and MLlib functions."""

import random
import sys

import numpy as np
import pytest
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import Vectors

from pagemill.ml.forest import (
    ForestSettings,
    _weight_quantiles,
    fit_forest,
    predict_labels,
)
from pagemill.ml.selection import score
from pagemill.ml.vectorizer import Vectorizer
from pagemill.operators import terms
from tests.builders import PAGES

# Synthetic test data, including the unusual characters.
TEXTS = [
    None,
    "",
    "a",
    "aa bb aa",
    "The e-mail I sent: INV_42, $1,250.00 don't café x² Straße 中文 the THE",
    "İSTANBUL ΟΔΟΣ éte \U0001d400 \U0001d400\U0001d400 aa​bb\f",
    "again " * 300,
]


@pytest.mark.parametrize("held", [1, 1000])
def test_term_totals_are_exact_regardless_of_task_buffer_size(frame, monkeypatch, held):
    monkeypatch.setattr(terms, "TERMS_HELD_BY_TASK", held)
    pages = frame("ocr_text string", zip(TEXTS * 3)).repartition(2)
    expected = sorted(terms.term_counts(pages, ["the"]).collect())
    assert sorted(terms.term_totals(pages, ["the"]).collect()) == expected


def test_packed_counts_match_mllib_count_vectorizer(frame):
    pages = frame("ocr_text string", zip(TEXTS))
    vectorizer = Vectorizer.fit(pages, ["the"])
    mllib_model = CountVectorizerModel.from_vocabulary(
        vectorizer.terms, "tokens", "expected"
    )
    rows = mllib_model.transform(vectorizer.transform(pages)).collect()
    assert [row.counts for row in rows] == [row.expected for row in rows]


def test_counts_and_tokens_use_same_token_boundaries(frame):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    texts = (
        "aa".join(characters[i : i + 1000]) for i in range(0, len(characters), 1000)
    )
    counts_df = Vectorizer([], ["aa"], [1], [1.0]).transform(
        frame("ocr_text string", zip(texts))
    )
    rows = counts_df.selectExpr(
        "counts", "size(filter(tokens, t -> t = 'aa')) AS n"
    ).collect()
    assert [row.counts[0] for row in rows] == [row.n for row in rows]


def test_weight_levels_match_minimum_and_exact_quantiles(spark):
    weights = np.random.default_rng(1).random((50, 2)) * [1, 3]
    rows = [(Vectors.sparse(3, [0, 2], row),) for row in weights]
    actual = _weight_quantiles(
        spark.createDataFrame(rows, ["features"]), n_terms=3, n_levels=3
    )
    quantiles = np.quantile(np.ceil(weights * 1000) / 1000, [3 / 6, 5 / 6], axis=0)
    assert actual[[0, 2]] == pytest.approx(
        np.vstack([weights.min(axis=0), quantiles]).T, abs=1e-12
    )
    assert not actual[1].any()


def test_forest_fits_when_term_level_pairs_exceed_16_bit_range(frame, monkeypatch):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(700)]
    pages = frame(
        PAGES, [(str(i), i % 4, " ".join(rng.sample(words, 61))) for i in range(200)]
    )
    vectors = Vectorizer.fit(pages, []).labelled_vectors(pages)
    settings = ForestSettings(n_trees=50, weight_levels=256)
    baseline_df = predict_labels(vectors, fit_forest(vectors, settings))
    monkeypatch.setattr("pagemill.ml.forest.MIN_PAGES_PER_TASK", 1)
    assert (
        predict_labels(vectors, fit_forest(vectors, settings)).collect()
        == baseline_df.collect()
    )
    assert score(baseline_df).accuracy == 1


def test_byte_level_term_totals_match_term_counts_across_unicode(frame):
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code <= 0xDFFF]
    chunks = [characters[i : i + 1000] for i in range(0, len(characters), 1000)]
    pages = frame(
        "ocr_text string",
        [(sep.join(chunk),) for chunk in chunks for sep in (" ", "a  ")],
    )
    totals = terms.term_totals(pages, [])
    assert sorted(totals.collect()) == sorted(terms.term_counts(pages, []).collect())
    assert "toString" not in totals._jdf.queryExecution().analyzed().toString()


def test_byte_level_vocabulary_counts_handle_invalid_utf8(frame):
    # Synthetic invalid UTF-8: truncated sequences, unexpected bytes and overlong encodings.
    texts = [b"aa \xc3", b"aa\xffbb \x80 aa", b"\xe4\xb8aa\xc0\x80bb\xf0\x9d"]
    texts.append("CAFÉ 中文".encode())
    pages = frame("text binary", zip(texts)).selectExpr(
        "CAST(text AS string) AS ocr_text"
    )
    vectorizer = Vectorizer([], ["aa", "bb", "café", "中文"], [1] * 4, [1.0] * 4)
    counts_df = vectorizer.transform(pages).select("counts")
    actual = [list(row.counts) for row in counts_df.collect()]
    assert actual == [[1, 0, 0, 0], [2, 1, 0, 0], [1, 1, 0, 0], [0, 0, 1, 1]]
    assert "count_terms(cast(" in counts_df._jdf.queryExecution().analyzed().toString()
