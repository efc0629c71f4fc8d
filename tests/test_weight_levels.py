"""Tests for computing per-term weight quantiles from packed histograms."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from pagemill.ml.forest import _weight_quantiles


def test_histograms_are_aggregated_by_term_batch_without_precision_loss(spark):
    weights = np.random.default_rng(1).uniform(-1, 2, (60, 70))
    rows = [(Vectors.sparse(70, range(70), row),) for row in weights]
    vectors_df = spark.createDataFrame(rows, ["features"]).repartition(9).checkpoint()
    actual = _weight_quantiles(vectors_df, n_terms=70, n_levels=6)
    quantiles = np.quantile(
        np.ceil(weights * 1000) / 1000, np.arange(1.5, 6) / 6, axis=0
    )
    assert actual == pytest.approx(
        np.vstack([weights.min(axis=0), quantiles]).T, abs=1e-12
    )
    tracker = spark.sparkContext.statusTracker()
    stage_ids = sorted(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)
    assert [tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids] == [9, 2]
