"""Model of the probability that a loan's next health factor reading is below the at-risk threshold.

The model is a logistic regression on the loan's distance from the threshold. Spark aggregates readings into label
counts per distance bin. There are only a few thousand bins, so the two weights are fitted to the counts on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
)

from lendlake.analytics.holders import get_health_readings, build_loan_history
from lendlake.marts.lending import AT_RISK_THRESHOLD
from lendlake.operators.ordered import with_rank

# Scale of the asinh transform: roughly linear this close to the threshold, logarithmic beyond to handle heavy tails.
TYPICAL_MOVE = 0.02
MAX_DISTANCE = 20.0
DISTANCE_DECIMALS = 2
# L2 regularization keeps the weights finite when one class is missing or the classes are perfectly separable.
RIDGE_PENALTY = 0.1
NEWTON_STEPS = 50
# Monotonicity constraint: risk must not increase with the health factor, even with sparse training data.
MAX_SLOPE = -1e-3


@dataclass(frozen=True)
class RiskModel:
    """Fitted logistic regression weights and the positive label rate of the training data."""

    intercept: float
    slope: float
    base_rate: float

    def score(self, readings: DataFrame) -> DataFrame:
        """Add `risk`, a probability from 0 to 1 computed independently for each reading."""
        return readings.withColumn(
            "risk", 1 / (1 + exp(-self.intercept - self.slope * _clipped_distance()))
        )


def build_labelled_readings(snapshots: DataFrame) -> DataFrame:
    """Return one reading per loan and poll, labelled with `at_risk_next` (null for a loan's last reading)."""
    return build_loan_history(get_health_readings(snapshots)).selectExpr(
        "snapshot_id",
        "fetched_at",
        "health_factor",
        "next.fetched_at AS next_fetched_at",
        f"next.health_factor < {AT_RISK_THRESHOLD} AS at_risk_next",
    )


def fit_risk_model(readings: DataFrame) -> RiskModel:
    """Fit the logistic regression weights using Newton's method."""
    distances, totals, positives = _collect_label_counts(
        readings, F.round(_clipped_distance(), DISTANCE_DECIMALS)
    )
    design_matrix = np.column_stack([np.ones_like(distances), distances])
    weights = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = (
            design_matrix.T @ (positives - totals * probs) - RIDGE_PENALTY * weights
        )
        hessian = (
            design_matrix.T * (totals * probs * (1 - probs))
        ) @ design_matrix + RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    intercept, slope = weights.tolist()
    return RiskModel(
        intercept,
        min(slope, MAX_SLOPE),
        base_rate=float(positives.sum() / max(totals.sum(), 1)),
    )


def evaluate_risk_model(
    model: RiskModel, readings: DataFrame
) -> dict[str, float | None]:
    """Compute ROC AUC and mean squared error on labelled readings for the model and its baselines.

    The AUC baseline ranks by lowest health factor, and the MSE baseline always predicts the base rate. All four
    metrics are exact and do not use the distance bins from training.
    """
    scored = model.score(readings).filter("at_risk_next IS NOT NULL")
    label = col("at_risk_next").cast("int")
    mse_row = scored.agg(
        *[avg((prob - label) ** 2) for prob in (col("risk"), model.base_rate)]
    ).first()
    return {
        "model_auc": _compute_roc_auc(scored, col("risk")),
        "baseline_auc": _compute_roc_auc(scored, -col("health_factor")),
        "model_mse": mse_row[0],
        "baseline_mse": mse_row[1],
    }


def _compute_roc_auc(labelled: DataFrame, score: Column) -> float | None:
    """Compute ROC AUC from the rank sum of the positive class (Mann-Whitney U), using average ranks for ties."""
    scores = labelled.select(lit(0).alias("all"), score.alias("score"), "at_risk_next")
    ranked = with_rank(scores, ["all"], ["score", "at_risk_next"], "rank", hot=True)
    score_groups = ranked.groupBy("score").agg(
        *map(
            expr,
            ["avg(rank) AS rank", "count(*) AS n", "count_if(at_risk_next) AS hit"],
        )
    )
    rank_sum, positives, negatives = score_groups.selectExpr(
        "sum(rank * hit)", "sum(hit)", "sum(n - hit)"
    ).first()
    return (
        (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
        if positives and negatives
        else None
    )


def _clipped_distance() -> Column:
    distance = asinh((col("health_factor") - AT_RISK_THRESHOLD) / TYPICAL_MOVE)
    return greatest(least(distance, lit(MAX_DISTANCE)), lit(-MAX_DISTANCE))


def _collect_label_counts(readings: DataFrame, bin_expr: Column) -> np.ndarray:
    """Return a (3, n_bins) array of bin values in ascending order, labelled row counts and positive label counts."""
    labelled = readings.filter("at_risk_next IS NOT NULL")
    counts = (
        labelled.groupBy(bin_expr).agg(count("*"), count_if("at_risk_next")).collect()
    )
    return np.array(sorted(counts), dtype=float).reshape(-1, 3).T
