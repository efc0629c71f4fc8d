"""Tests that compare metrics with hand-computed and brute-force results."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pagemill.functions import scores
from pagemill.functions.common import product_difference
from pagemill.operators import calibration, metrics
from pagemill.plans import evaluation
from pagemill.plans.warehouse_sql import SCORES
from tests.builders import probs
from tests.comparison import connect

PREDICTIONS_SCHEMA = "model_name string, label int, prediction int"
PROBABILITIES_SCHEMA = "model_name string, label int, probs array<double>"


@pytest.fixture
def six_predictions(frame):
    return frame(
        PREDICTIONS_SCHEMA, zip("mmmmmm", [0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 3, 1])
    )


def test_classification_report_includes_predicted_only_classes(six_predictions):
    rows = metrics.classification_report(six_predictions).collect()
    assert {
        row.row_name: tuple(round(value, 6) for value in row[2:]) for row in rows
    } == {
        "0": (1, 0.666667, 0.8, 3),
        "1": (0.333333, 0.5, 0.4, 2),
        "2": (0, 0, 0, 1),
        "3": (0, 0, 0, 0),
        "accuracy": (0.5, 0.5, 0.5, 6),
        "macro avg": (0.333333, 0.291667, 0.3, 6),
        "weighted avg": (0.611111, 0.5, 0.533333, 6),
    }


def test_confusion_matrix_includes_zero_counts(six_predictions):
    cells = [
        row.n_pages
        for row in sorted(metrics.confusion_matrix(six_predictions).collect())
    ]
    assert cells == [2, 1, 0, 0] + [0, 1, 0, 1] + [0, 1, 0, 0] + [0, 0, 0, 0]


def test_ties_resolve_to_lowest_label_and_percentages_round_half_up(apply):
    assert apply(scores.likeliest_label, [[0.2, 0.4, 0.4], None], "array<double>") == [
        1,
        None,
    ]
    formatted = apply(
        lambda p: scores.format_result(lit("memo"), p), [0.125, 100.0], "double"
    )
    assert formatted == ["MEMO (0.13%)", "MEMO (100.00%)"]


def test_product_difference_is_exact_for_large_counts(apply):
    assert apply(
        lambda n: product_difference(n, n, n - 1, n + 1), [10**15], "bigint"
    ) == [1]


def test_auc_matches_pairwise_comparison(frame, many_partitions):
    rng = random.Random(5)
    rows = [
        ("m", rng.randrange(3), probs(p0=rng.random(), p1=rng.choice([0.0, -0.0, 0.5])))
        for _ in range(200)
    ]
    auc_by_label = dict(
        metrics.class_roc_auc(frame(PROBABILITIES_SCHEMA, rows))
        .select("label", "auc")
        .collect()
    )
    for label in range(3):
        positives, negatives = (
            [p[label] for _, y, p in rows if (y == label) is s] for s in (True, False)
        )
        u_statistic = sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        assert auc_by_label[label] == pytest.approx(
            u_statistic / len(positives) / len(negatives)
        )
    assert auc_by_label[2] == 0.5 and auc_by_label[3] is None


def assert_best_exponent(row, labelled_probs):
    labels, class_probs = zip(*labelled_probs)
    log_probs = np.log(np.array(class_probs) + 0.001)

    def log_loss(x):
        return np.mean(
            np.log(np.exp(x * log_probs).sum(axis=1))
            - x * log_probs[range(len(labels)), labels]
        )

    best_exponent = min(
        np.geomspace(0.1, 10, 20_001), key=lambda x: round(log_loss(x), 13)
    )
    assert row.n_pages == len(labels)
    assert row.exponent == pytest.approx(best_exponent, rel=0.001)
    assert (row.loss_before, row.loss_after) == pytest.approx(
        (log_loss(1), log_loss(row.exponent))
    )


def test_fitted_exponents_match_grid_search(spark, sample_dir):
    fitted = evaluation.fit_confidence_temperature(spark, sample_dir).collect()
    assert len(fitted) == 3
    query = f"WITH {SCORES} SELECT label, probs FROM assessed WHERE split = $1 AND model_name = $2"
    with connect(sample_dir) as conn:
        for row in fitted:
            labelled_probs = conn.execute(
                query, ["validation", row.model_name]
            ).fetchall()
            assert_best_exponent(row, labelled_probs)


def test_fit_temperature_at_and_near_search_bounds(frame):
    models = {
        "flat": [(3, [1 / 16] * 16)],
        "always wrong": [(0, probs(p1=1))],
        "always right": [(0, probs(p0=0.55, p1=0.45))],
        "mostly right": [(0, probs(p0=0.6, p1=0.4))] * 30
        + [(1, probs(p0=0.6, p1=0.4))],
        "overconfident": [(0, probs(p0=1))] + [(1, probs(p0=1))] * 5,
    }
    rows = [(name, *page) for name, pages in models.items() for page in pages]
    fitted = calibration.fit_temperature(frame(PROBABILITIES_SCHEMA, rows)).collect()
    assert {row.model_name for row in fitted} == set(models)
    for row in fitted:
        assert_best_exponent(row, models[row.model_name])
    assert calibration.fit_temperature(frame(PROBABILITIES_SCHEMA, [])).collect() == []


def binomial_percentile(n, p, quantile):
    cdf = np.cumsum([math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])
    return np.searchsorted(cdf, quantile) / n


def test_bootstrap_interval_is_deterministic_and_approximates_binomial(frame):
    models = {"usual": (400, 300), "perfect": (50, 50), "single": (1, 0), "few": (7, 6)}
    rows = [
        (name, 1, int(i < n_correct))
        for name, (n, n_correct) in models.items()
        for i in range(n)
    ]
    intervals = sorted(
        metrics.accuracy_interval(frame(PREDICTIONS_SCHEMA, rows)).collect()
    )
    assert intervals == sorted(
        metrics.accuracy_interval(frame(PREDICTIONS_SCHEMA, rows[::-1])).collect()
    )
    for name, n, accuracy, low, high in intervals:
        assert (n, round(n * accuracy)) == models[name]
        exact_bounds = [
            binomial_percentile(n, accuracy, quantile) for quantile in (0.025, 0.975)
        ]
        assert [low, high] == pytest.approx(exact_bounds, abs=1.001 / n)
