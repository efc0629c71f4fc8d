"""Probability calibration: reliability bins, confidence thresholds and temperature scaling."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    count_if,
    desc,
    get,
    lit,
    log,
    when,
)

from pagemill.operators.metrics import is_correct
from pagemill.operators.ordering import running_totals
from pagemill.runtime import checkpoint, collect_bounded, create_small_dataframe
from pagemill.taxonomy import N_CLASSES

N_BANDS = 10
AUTO_FILING_PERCENT = 90

# Added to every probability before exponentiation so that zero probabilities can be rescaled.
SMOOTHING = 0.001
EXPONENT_RANGE = (0.1, 10.0)
EXPONENT_TOLERANCE = 0.001

MAX_MODELS = 10_000


def confidence_bands(predictions: DataFrame, n_bands: int = N_BANDS) -> DataFrame:
    """Compute mean `probability` and accuracy per model in equal-width probability bins."""
    p = F.col("probability")
    # Compare against each bin edge to avoid the rounding error of flooring `p * n_bands`.
    band = sum(
        ((p >= edge / n_bands).cast("int") for edge in range(1, n_bands)), lit(0)
    )
    return predictions.groupBy("model_name", band.alias("band")).agg(
        count("*").alias("n_pages"),
        avg(p).alias("mean_probability"),
        avg(is_correct().cast("double")).alias("accuracy"),
    )


def filing_thresholds(
    predictions: DataFrame, target_pct: int = AUTO_FILING_PERCENT
) -> DataFrame:
    """Find the auto-filing confidence threshold for each model and predicted class.

    The threshold is the lowest probability for which validation pages at or above it have at least
    `target_pct` percent precision. It is then evaluated on the test split. Both splits share one
    cumulative sum in descending probability order.
    """
    group_cols = ["model_name", "prediction"]
    is_validation = F.col("split") == "validation"
    is_test = F.col("split") == "test"
    conditions = {
        "n_validation": is_validation,
        "n_validation_correct": is_validation & is_correct(),
        "n_test": is_test,
        "n_test_correct": is_test & is_correct(),
    }
    counts_df = (
        predictions.filter(is_validation | is_test)
        .groupBy(*group_cols, "probability")
        .agg(
            *(count_if(cond).alias(f"{name}_here") for name, cond in conditions.items())
        )
    )
    count_cols = {name: F.col(f"{name}_here") for name in conditions}
    cumulative_df = running_totals(
        counts_df, group_cols, [desc("probability")], **count_cols
    )

    meets_target = 100 * F.col("n_validation_correct") >= target_pct * F.col(
        "n_validation"
    )
    # Cumulative counts grow as probability falls, so the max is at the lowest qualifying threshold.
    return (
        cumulative_df.filter(F.col("n_validation_here") > 0)
        .groupBy(*group_cols)
        .agg(
            F.min(when(meets_target, F.col("probability"))).alias("threshold"),
            *(
                F.max(when(meets_target, F.col(name)).otherwise(0)).alias(name)
                for name in ("n_validation", "n_test", "n_test_correct")
            ),
        )
    )


def fit_temperature(scores: DataFrame) -> DataFrame:
    """Fit each model's exponent on `probs` (inverse temperature) to minimize log loss on `label`.

    The loss is convex in the exponent, so its derivative crosses zero at most once. Each pass over
    the data evaluates a few exponents for all models at once and narrows the bracket around the
    root until it is within tolerance.
    """
    log_ratios = checkpoint(_log_prob_differences(scores))
    model_rows = collect_bounded(
        log_ratios.select("model_name").distinct(), MAX_MODELS, "models"
    )
    searches = {row.model_name: _ExponentSearch([]) for row in model_rows}
    while trials := [
        (name, x) for name, search in searches.items() for x in search.next_trials()
    ]:
        for point in _evaluate_log_loss(log_ratios, trials):
            searches[point.model_name].points.append(point)
    return create_small_dataframe(
        scores.sparkSession,
        [(name, *search.result()) for name, search in searches.items()],
        "model_name string, n_pages bigint, exponent double, loss_before double, loss_after double",
    )


def _log_prob_differences(scores: DataFrame) -> DataFrame:
    """Compute log probabilities relative to the true class, to keep the loss numerically stable."""
    true_prob = get("probs", F.col("label")) + SMOOTHING
    log_ratios = (
        log((get("probs", i) + SMOOTHING) / true_prob) for i in range(N_CLASSES)
    )
    return scores.select(
        "model_name", *(col.alias(f"gap_{i}") for i, col in enumerate(log_ratios))
    )


def _evaluate_log_loss(
    log_ratios: DataFrame, trials: list[tuple[str, float]]
) -> list[Row]:
    """Compute mean log loss and its first two derivatives for each (model, exponent) trial."""
    trials_df = create_small_dataframe(
        log_ratios.sparkSession, trials, "model_name string, x double"
    )
    weight_exprs = [f"exp(x * gap_{i}) AS weight_{i}" for i in range(N_CLASSES)]

    def build_moment_expr(power: int) -> str:
        return " + ".join(
            f"weight_{i}" + f" * gap_{i}" * power for i in range(N_CLASSES)
        )

    moments = (
        log_ratios.join(broadcast(trials_df), "model_name")
        .selectExpr("*", *weight_exprs)
        .selectExpr(
            "model_name", "x", *(f"{build_moment_expr(n)} AS m{n}" for n in range(3))
        )
    )
    mean_log_ratio = F.col("m1") / F.col("m0")
    points = moments.groupBy("model_name", "x").agg(
        count("*").alias("n_pages"),
        avg(log("m0")).alias("loss"),
        avg(mean_log_ratio).alias("slope"),
        avg(F.col("m2") / F.col("m0") - mean_log_ratio * mean_log_ratio).alias(
            "curvature"
        ),
    )
    return points.collect()


@dataclass
class _ExponentSearch:
    """Root-finding state for one model, holding the exponents evaluated so far."""

    points: list[Row]

    def next_trials(self) -> set[float]:
        """Return the next exponents to evaluate, or an empty set when the search is complete.

        After the initial grid, these are the bracket's geometric midpoint, which guarantees
        progress, and two points just either side of the Newton estimate.
        """
        if not self.points:
            return {*EXPONENT_RANGE, 0.5, 1.0, 2.0}
        lower, upper = self._bracket()
        if (
            lower is None
            or upper is None
            or upper.x <= lower.x * (1 + EXPONENT_TOLERANCE / 2)
        ):
            return set()
        best = self._best()
        newton_estimate = (
            best.x - best.slope / best.curvature if best.curvature > 0 else 0.0
        )
        margin = newton_estimate * EXPONENT_TOLERANCE / 5
        trials = (
            math.sqrt(lower.x * upper.x),
            newton_estimate - margin,
            newton_estimate + margin,
        )
        return {x for x in trials if lower.x < x < upper.x}

    def result(self) -> tuple[int, float, float, float]:
        best = self._best()
        baseline = next(point for point in self.points if point.x == 1.0)
        return best.n_pages, best.x, baseline.loss, best.loss

    def _bracket(self) -> tuple[Row | None, Row | None]:
        lower_bounds = (point for point in self.points if point.slope < 0)
        upper_bounds = (point for point in self.points if point.slope >= 0)
        return (
            max(lower_bounds, key=lambda point: point.x, default=None),
            min(upper_bounds, key=lambda point: point.x, default=None),
        )

    def _best(self) -> Row:
        endpoints = (point for point in self._bracket() if point is not None)
        return min(endpoints, key=lambda point: point.loss)
