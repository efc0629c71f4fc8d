"""Tests for the pipeline stages from gold pages to scoring with a reloaded model."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import spark_partition_id

from pagemill.ml.forest import _weight_quantiles
from pagemill.operators.terms import PAGE_SENTINEL, term_totals
from pagemill.plans import training


def test_single_file_validation_set_is_scored_across_partitions(spark, odd_dir):
    scored = training.score_with_saved_model(spark, odd_dir)
    rows = scored.withColumn("task", spark_partition_id()).collect()
    assert all(row.same_as_before for row in rows)
    assert len({row.task for row in rows}) > 1


def test_term_totals_counts_all_terms_in_long_mixed_script_page(frame):
    pages = frame("ocr_text string", [("é1é_ a 中x " * 100_000,)])
    expected = [(PAGE_SENTINEL, 0, 1), ("é1é_", 100_000, 1), ("中x", 100_000, 1)]
    assert sorted(term_totals(pages, []).collect()) == expected


def test_weight_quantiles_are_exact_for_many_weights_in_one_partition(spark):
    weights = np.random.default_rng(1).uniform(-0.1, 1.1, 5000)
    rows = [(Vectors.sparse(1, [0], [weight]),) for weight in weights]
    [actual] = _weight_quantiles(
        spark.createDataFrame(rows, ["features"]).coalesce(1), 1, n_levels=4
    )
    quantiles = np.quantile(np.ceil(weights * 1000) / 1000, np.arange(1.5, 4) / 4)
    assert actual == pytest.approx([weights.min(), *quantiles], abs=1e-12)
