"""Fixed-effects regression of borrow rate on market utilization.

Markets share a rate curve shape, shallow at low utilization and steep near full utilization, but differ in level. The
model is therefore `log(rate) = market intercept + curve(utilization)`, with a piecewise-linear curve. The least-squares
fit needs only per-market sums, which are computed in one aggregation regardless of the number of markets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, exp, expr, greatest, least, lit

from lendlake.marts.lending import MARKET_KEY
from lendlake.session import checkpoint_df

# Utilization breakpoints of the piecewise-linear curve.
KNOTS = (0.0, 0.5, 0.8, 0.9, 0.92, 0.95)
# Added before the log transform so that zero rates do not become outliers.
RATE_OFFSET = 0.001
# L2 regularization keeps the curve linear in ranges with no training data.
RIDGE_PENALTY = 1e-4
# Round results so they do not depend on floating-point summation order.
DECIMALS = 8

_FEATURES = [f"greatest(utilization - {knot}D, 0D)" for knot in KNOTS]


@dataclass(frozen=True)
class RateModel:
    """Fitted curve slopes, per-market `level` (intercept) and `mean_rate`, and fallbacks for unseen markets."""

    slopes: Sequence[float]
    markets: DataFrame
    typical_level: float | None
    mean_rate: float | None
    highest_rate: float | None

    def predict(self, snapshots: DataFrame) -> DataFrame:
        """Add `predicted_borrow_apy` and, for comparison, the market's mean training rate as `baseline_borrow_apy`."""
        intercept = coalesce("level", lit(self.typical_level))
        rate = greatest(
            exp(intercept + expr(_build_curve_sql(self.slopes, _FEATURES)))
            - RATE_OFFSET,
            lit(0.0),
        )
        # Cap predictions, since extrapolation far beyond the training range is unreliable.
        capped_rate = least(rate, lit(10 * (self.highest_rate or 0.0)))
        return snapshots.join(self.markets, list(MARKET_KEY), "left").select(
            *snapshots.columns,
            F.round(capped_rate, DECIMALS).alias("predicted_borrow_apy"),
            coalesce("mean_rate", lit(self.mean_rate or 0.0)).alias(
                "baseline_borrow_apy"
            ),
        )


def filter_eligible_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots eligible for training and prediction."""
    return snapshots.filter(
        "listed AND utilization BETWEEN 0 AND 1 AND borrow_apy IS NOT NULL"
    )


def fit_rate_model(snapshots: DataFrame) -> RateModel:
    """Fit the shared curve to within-market variation, then estimate each market's intercept from the residuals."""
    term_names = [f"x{i}" for i in range(len(KNOTS))] + ["y"]
    term_pairs = list(combinations_with_replacement(term_names, 2))
    terms = [*_FEATURES, f"ln(greatest(borrow_apy, 0D) + {RATE_OFFSET}D)"]
    market_stats = checkpoint_df(
        snapshots.filter("abs(borrow_apy) < double('inf')")
        .selectExpr(
            *MARKET_KEY,
            "borrow_apy",
            *[f"{term} AS {name}" for term, name in zip(terms, term_names)],
        )
        .groupBy(*MARKET_KEY)
        .agg(
            count("*").alias("n"),
            avg("borrow_apy").alias("mean_rate"),
            F.max(F.abs("borrow_apy")).alias("highest_rate"),
            *[expr(f"sum({name}) AS {name}") for name in term_names],
            *[expr(f"sum({a} * {b}) AS {a}{b}") for a, b in term_pairs],
        )
    )
    global_stats = market_stats.selectExpr(
        "try_divide(sum(n * mean_rate), sum(n)) AS mean_rate",
        "max(highest_rate) AS highest_rate",
        *[f"avg({name} / n) AS {name}" for name in term_names],
        *[f"zeroifnull(sum({a}{b} - {a} * {b} / n)) AS {a}{b}" for a, b in term_pairs],
    ).first()

    scatter_matrix = np.array(
        [
            [global_stats["".join(sorted((a, b)))] for b in term_names]
            for a in term_names
        ]
    )
    slopes = np.linalg.solve(
        scatter_matrix[:-1, :-1] + RIDGE_PENALTY * np.eye(len(KNOTS)),
        scatter_matrix[:-1, -1],
    )
    slopes = [round(float(slope), DECIMALS // 2) for slope in slopes]
    has_training_data = global_stats["y"] is not None
    mean_intercept = (
        global_stats["y"]
        - sum(slope * global_stats[name] for slope, name in zip(slopes, term_names))
        if has_training_data
        else None
    )
    market_params = market_stats.selectExpr(
        *MARKET_KEY,
        f"(y - ({_build_curve_sql(slopes, term_names)})) / n AS level",
        "mean_rate",
    )
    return RateModel(
        slopes,
        market_params,
        mean_intercept,
        global_stats["mean_rate"],
        global_stats["highest_rate"],
    )


def evaluate_rate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the model and the baseline."""
    metrics = predictions.selectExpr(
        "avg(abs(predicted_borrow_apy - borrow_apy)) AS model_mae",
        "avg(abs(baseline_borrow_apy - borrow_apy)) AS baseline_mae",
    )
    return metrics.first().asDict()


def _build_curve_sql(slopes: Sequence[float], features: Sequence[str]) -> str:
    return " + ".join(
        f"({slope}D) * {feature}" for slope, feature in zip(slopes, features)
    )
