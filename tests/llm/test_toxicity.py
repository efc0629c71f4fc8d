import random

import numpy as np
import pytest

from pagemill.llm import toxicity
from pagemill.llm.toxicity import (
    FtrlSettings,
    ToxicityModel,
    score_documents,
    train_toxicity,
)
from tests.llm.corpora import index_by_doc_id, make_edge_case_corpus, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic insults: a unigram, a bigram and a skip-gram. The bigram and skip-gram are non-toxic
# when their word order is reversed.
TOXIC_PHRASES = ("Grobnik!", "mud crab", "go {} rot")
NON_TOXIC_PHRASES = ("friend", "crab mud", "rot {} go")


def make_labelled_docs(n_docs: int, seed: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(seed), []
    for doc_id in range(n_docs):
        toxic = rng.random() < 0.25
        phrase = rng.choice(TOXIC_PHRASES if toxic else NON_TOXIC_PHRASES).format(
            generate_text(rng, 1)
        )
        prefix, suffix = (generate_text(rng, rng.randrange(40)) for _ in range(2))
        rows.append((doc_id, f"{prefix} {phrase} {suffix}", int(toxic)))
    return rows


@pytest.fixture(scope="module")
def train(untidy, frame):
    def train_model(rows, **settings):
        labels = [(doc_id, toxic) for doc_id, _, toxic in rows]
        labels = frame(
            LABELS_SCHEMA, [*labels, *labels[:5], (0, None), (None, 1), (10**9, 1)]
        )
        return train_toxicity(
            untidy([row[:2] for row in rows]), labels, FtrlSettings(**settings)
        )

    return train_model


@pytest.fixture(scope="module")
def model(train):
    return train(make_labelled_docs(1800, seed=0), shard_examples=600, passes=6)


def test_learns_unigrams_bigrams_and_skip_grams(model, documents):
    held_out_rows = make_labelled_docs(600, seed=1)
    scores = index_by_doc_id(
        score_documents(documents([row[:2] for row in held_out_rows]), model)
    )
    is_correct = [
        (scores[doc_id].score >= toxicity.THRESHOLD) == toxic
        for doc_id, _, toxic in held_out_rows
    ]
    assert np.mean(is_correct) > 0.97


def test_l1_regularization_produces_sparse_model(train):
    rows = make_labelled_docs(600, seed=0)
    assert (
        0
        < len(train(rows, passes=2).weights)
        < len(train(rows, passes=2, l1=0).weights) / 3
    )


def test_respects_max_features_and_max_examples(train):
    rows = make_labelled_docs(300, seed=0)
    assert len(train(rows, passes=1, l1=0, max_features=10).weights) == 10
    assert len(train(rows, passes=1, l1=0, max_examples=1).weights) == 0


def test_edge_case_scores_depend_only_on_text(model, documents):
    rows = make_edge_case_corpus()
    scores = index_by_doc_id(score_documents(documents(rows), model))
    assert all(0 <= row.score <= 1 for row in scores.values()) and len(scores) == len(
        rows
    )
    assert scores[rows[0][0]].score == scores[rows[1][0]].score < 0.5
    null_id_scores_df = score_documents(
        documents([(None, text) for _, text in rows], partitions=7), model
    )
    assert sorted(row.score for row in null_id_scores_df.collect()) == sorted(
        s for _, s in scores.values()
    )


def test_drop_toxic_filters_rows_and_preserves_columns(model, documents):
    rows = [(1, "you GROBNIK"), (2, "my friend"), (3, None)]
    assert index_by_doc_id(
        toxicity.drop_toxic(documents(rows), model)
    ) == index_by_doc_id(documents(rows[1:]))


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")
    loaded = ToxicityModel.load(spark, f"{tmp_path}/model.json")
    assert np.array_equal(loaded.features, model.features) and loaded.bias == model.bias
    assert np.array_equal(loaded.weights, model.weights)


def test_empty_training_set_gives_neutral_scores(documents, frame):
    empty_model = train_toxicity(documents([]), frame(LABELS_SCHEMA, []))
    assert score_documents(documents([(1, "anything")]), empty_model).collect() == [
        (1, 0.5)
    ]
    assert score_documents(documents([]), empty_model).collect() == []
