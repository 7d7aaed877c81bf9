"""Compare approximate aggregations with exact results, and evaluate models on held-out data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from lendlake.analytics import holders, jobs
from lendlake.analytics.rate_model import fit_rate_model, filter_eligible_snapshots
from lendlake.analytics.risk_model import (
    RiskModel,
    fit_risk_model,
    build_labelled_readings,
    evaluate_risk_model,
)
from lendlake.sources.lake import read_input
from tests.support import (
    assert_matches_sql,
    at,
    query_duckdb,
    raw_rows,
    collect_rows,
    collect_values,
)

READINGS_SQL = """
    SELECT *, fetched_at::DATE AS day FROM position_snapshots
    WHERE side = 'borrow' AND borrow_assets_usd > 0 AND health_factor IS NOT NULL
"""
LABELLED_SQL = f"""
    SELECT snapshot_id, fetched_at, health_factor, lead(health_factor) OVER loan < 1.05 AS at_risk_next,
        lead(fetched_at) OVER loan AS next_at
    FROM (
        SELECT DISTINCT ON (chain_id, market_id, lower(user_address), fetched_at) *
        FROM ({READINGS_SQL}) ORDER BY snapshot_id DESC
    )
    WINDOW loan AS (PARTITION BY chain_id, market_id, lower(user_address) ORDER BY fetched_at)
"""


def roc_auc(scores, labels):
    positives = scores[labels][:, None]
    negatives = scores[~labels][None, :]
    return np.mean((positives > negatives) + (positives == negatives) / 2)


def test_distinct_wallet_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = """
        WITH wallets AS (
            SELECT fetched_at::DATE AS day, chain_id, lower(user_address) AS wallet FROM position_snapshots
        )
        SELECT day, chain_id, count(*), count(DISTINCT wallet), (
            SELECT count(DISTINCT wallet) FROM wallets AS week
            WHERE week.chain_id = wallets.chain_id AND wallets.day - week.day BETWEEN 0 AND 6
        )
        FROM wallets GROUP BY day, chain_id ORDER BY day, chain_id
    """
    expected = [
        tuple(row.values()) for row in query_duckdb(exact_sql, data_dir).to_pylist()
    ]
    for estimate, exact in zip(
        collect_rows(jobs.approx_distinct_holders(spark, data_dir)),
        expected,
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.03, abs=1)


def test_distinct_wallet_estimates_are_within_tolerance_at_high_cardinality(spark):
    positions = spark.range(800_000).selectExpr(
        "date_add(DATE '2026-09-01', CAST(id DIV 100000 AS INT)) AS day",
        "1 AS chain_id",
        "hex(id) AS user_address",
    )
    estimates = collect_rows(
        holders.estimate_distinct_holders(positions), "day", "wallets", "wallets_7d"
    )
    for days, (_, *counts) in enumerate(estimates, 1):
        assert counts == pytest.approx([100_000, 100_000 * min(days, 7)], rel=0.03)


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = f"SELECT list_sort(list(health_factor)) FROM ({READINGS_SQL}) GROUP BY day, chain_id ORDER BY day, chain_id"
    groups = query_duckdb(exact_sql, data_dir).column(0).to_pylist()
    for (_, _, reading_count, min_factor, *estimates), factors in zip(
        collect_rows(jobs.approx_health_quantiles(spark, data_dir)), groups, strict=True
    ):
        assert (reading_count, min_factor) == (len(factors), factors[0])
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            ranks = [
                rank for rank, factor in enumerate(factors, 1) if factor == estimate
            ]
            assert (
                min(abs(rank - quantile * reading_count) for rank in ranks)
                <= 0.001 * reading_count + 1
            )


def test_rate_model_outperforms_market_mean_baseline_on_holdout(spark, data_dir):
    eligible_sql = "SELECT * FROM market_snapshots WHERE listed AND utilization BETWEEN 0 AND 1 AND borrow_apy IS NOT NULL"
    predictions = jobs.borrow_rate_model(spark, data_dir)
    columns = "snapshot_id, chain_id, market_id, utilization, borrow_apy"
    holdout_sql = (
        f"SELECT {columns} FROM ({eligible_sql}) WHERE fetched_at >= '2026-09-27'"
    )
    assert_matches_sql(predictions.drop("predicted_borrow_apy"), holdout_sql, data_dir)

    training = query_duckdb(
        f"{eligible_sql} AND fetched_at < '2026-09-27'", data_dir
    ).to_pandas()
    market_means = (
        training.groupby(["chain_id", "market_id"]).borrow_apy.mean().rename("mean")
    )
    holdout = predictions.toPandas().join(market_means, on=["chain_id", "market_id"])
    model_mae = (holdout.predicted_borrow_apy - holdout.borrow_apy).abs().mean()
    baseline_mae = (
        (holdout["mean"].fillna(training.borrow_apy.mean()) - holdout.borrow_apy)
        .abs()
        .mean()
    )
    assert model_mae < baseline_mae / 3


def test_rate_model_is_independent_of_row_order(spark, data_dir):
    snapshots = filter_eligible_snapshots(
        read_input(spark, data_dir, "market_snapshots")
    )
    original, repartitioned = (
        collect_rows(
            fit_rate_model(df).predict(snapshots), "snapshot_id", "predicted_borrow_apy"
        )
        for df in (snapshots, snapshots.repartition(7))
    )
    assert original == repartitioned


@pytest.mark.parametrize(
    ("rates", "low", "high"),
    [
        ([], 0, 0),
        ([0.04], 0.04, 0.04),
        ([0.0, -0.5, float("nan"), float("inf"), 9.0], 0, 90),
    ],
)
def test_rate_model_handles_sparse_or_invalid_training_data(spark, rates, low, high):
    training = [
        {"utilization": i / 1000, "borrow_apy": rate} for i, rate in enumerate(rates)
    ]
    holdout = [
        {"market_id": market, "utilization": util}
        for market in ("m", "unseen")
        for util in (0.0, 1.0)
    ]
    model = fit_rate_model(raw_rows(spark, "market_snapshots", training, market_id="m"))
    predicted = collect_values(
        model.predict(raw_rows(spark, "market_snapshots", holdout)),
        "predicted_borrow_apy",
    )
    assert len(predicted) == 4 and all(low <= rate <= high for rate in predicted)


def test_risk_model_ranking_and_calibration_on_holdout(spark, data_dir):
    scored = jobs.borrower_risk_model(spark, data_dir)
    holdout_sql = f"SELECT snapshot_id, health_factor, at_risk_next FROM ({LABELLED_SQL}) WHERE fetched_at >= '2026-09-29'"
    assert_matches_sql(scored.drop("risk"), holdout_sql, data_dir)

    base_rate = query_duckdb(
        f"SELECT avg(at_risk_next::INT) FROM ({LABELLED_SQL}) WHERE next_at < '2026-09-29'",
        data_dir,
    )[0][0]
    health, risk, labels = np.array(
        collect_rows(scored.dropna(), "health_factor", "risk", "at_risk_next")
    ).T
    assert ((0 <= risk) & (risk <= 1)).all()
    assert roc_auc(risk, labels == 1) >= roc_auc(-health, labels == 1) - 0.001
    assert (
        np.mean((risk - labels) ** 2) < np.mean((base_rate.as_py() - labels) ** 2) / 2
    )

    readings = build_labelled_readings(
        read_input(spark, data_dir, "position_snapshots")
    )
    model = fit_risk_model(readings.where(col("next_fetched_at") < at(29)))
    metrics = evaluate_risk_model(model, scored)
    assert metrics["model_auc"] == pytest.approx(roc_auc(risk, labels == 1))
    assert metrics["model_mse"] == pytest.approx(np.mean((risk - labels) ** 2))
    dummy_metrics = evaluate_risk_model(RiskModel(0, 0, 0.5), scored)
    assert (dummy_metrics["model_auc"], dummy_metrics["baseline_auc"]) == pytest.approx(
        (0.5, roc_auc(-health, labels == 1))
    )


@pytest.mark.parametrize(
    "factors", [[], [1.0, 1.0, 1.0], [2.0, 2.0], [float("inf"), -5.0, 1e300, 1.0]]
)
def test_risk_model_handles_sparse_or_invalid_training_data(spark, factors):
    def make_readings(health_factors):
        snapshots = [
            {"fetched_at": at(day), "health_factor": factor}
            for day, factor in enumerate(health_factors, 1)
        ]
        loan = {
            "market_id": "m",
            "user_address": "a",
            "side": "borrow",
            "borrow_assets_usd": 1.0,
        }
        return build_labelled_readings(
            raw_rows(spark, "position_snapshots", snapshots, **loan)
        )

    scored = fit_risk_model(make_readings(factors)).score(
        make_readings([0.5, 1.05, 3.0, float("inf")])
    )
    risks = [risk for _, risk in collect_rows(scored, "health_factor", "risk")]
    assert risks == sorted(risks, reverse=True) and 0 <= risks[-1] <= risks[0] <= 1
