"""Standalone job entry points that run each analytics report on the tables in `data_dir`."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendlake.analytics import (
    contagion,
    exposure,
    holders,
    liquidations,
    rates,
    returns,
    spans,
)
from lendlake.analytics.rate_model import (
    fit_rate_model,
    evaluate_rate_predictions,
    filter_eligible_snapshots,
)
from lendlake.analytics.risk_model import (
    fit_risk_model,
    build_labelled_readings,
    evaluate_risk_model,
)
from lendlake.functions.times import start_of_day
from lendlake.marts import rwa, staging
from lendlake.marts.build import read_model
from lendlake.marts.lending import MARKET_KEY, closing_positions
from lendlake.marts.pools import deduplicate_liquidations
from lendlake.session import checkpoint_df
from lendlake.settings import DEFAULTS, Settings
from lendlake.sources.lake import Lake, read_input
from lendlake.sources.literals import create_literal_df
from lendlake.sources.table import TableSpec

logger = logging.getLogger(__name__)

MODEL_QUALITY = TableSpec(
    "model_quality", ["model", "measure"], partition=None, layer="ops"
)

# Train/test cutoffs: models are trained on data known before these timestamps and score all data from then on.
RATE_TRAINING_END = start_of_day(DEFAULTS.lookback_start)
RISK_TRAINING_END = start_of_day(DEFAULTS.today - timedelta(days=1))


def cross_venue_rates_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily supply, debt and weighted rates per asset and lending venue type."""
    lake = Lake.scratch(spark, data_dir)
    mart_names = ("market_daily", "pool_daily", "reserve_daily", "cluster_vault_daily")
    return rates.compute_cross_venue_rates_daily(
        *[read_model(lake, name) for name in mart_names]
    )


def rwa_issuer_exposure_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the daily debt backed by each issuer's tokenized assets."""
    lake = Lake.scratch(spark, data_dir, settings)
    mart_names = ("rwa_asset_aum_daily", "rwa_market_daily", "cluster_pair_daily")
    return exposure.compute_issuer_exposure_daily(
        *[read_model(lake, name) for name in mart_names]
    )


def borrower_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower's daily debt, collateral and minimum health factor."""
    return exposure.compute_borrower_exposure_daily(
        _read_closing_positions(spark, data_dir, "day", "user_address")
    )


def price_shock_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liquidatable debt per day and collateral under price drops of 5, 10, 20 and 50 percent."""
    market_snapshots = read_input(spark, data_dir, "market_snapshots")
    return exposure.compute_price_shock_exposure(
        _read_closing_positions(spark, data_dir), market_snapshots
    )


def position_turnover_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's position turnover between consecutive daily closes."""
    return holders.compute_position_turnover_daily(
        _read_closing_positions(spark, data_dir, *MARKET_KEY, "user_address")
    )


def approx_distinct_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct wallets per chain, daily and over the trailing week."""
    return holders.estimate_distinct_holders(
        read_input(spark, data_dir, "position_snapshots")
    )


def approx_health_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate borrower health factor quantiles per chain and day."""
    return holders.estimate_health_quantiles(
        read_input(spark, data_dir, "position_snapshots")
    )


def liquidator_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize seized collateral and net margin per protocol and liquidator."""
    return liquidations.rank_liquidators(
        deduplicate_liquidations(read_input(spark, data_dir, "liquidation_events"))
    )


def liquidation_pool_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each liquidation with the latest preceding snapshot of its collateral pool."""
    events = deduplicate_liquidations(read_input(spark, data_dir, "liquidation_events"))
    return liquidations.join_liquidation_pool_context(
        events, read_input(spark, data_dir, "pool_snapshots")
    )


def liquidation_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each collateral's liquidations into cascades with gaps of at most 30 minutes, and count participants."""
    return liquidations.detect_liquidation_cascades(
        deduplicate_liquidations(read_input(spark, data_dir, "liquidation_events"))
    )


def legacy_market_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily market closes with the legacy database, reporting mismatches and markets missing from either."""
    lake = Lake.scratch(spark, data_dir)
    return rwa.reconcile_legacy_markets(
        *[read_model(lake, name) for name in ("legacy_history", "market_daily")]
    )


def fund_tvl_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each fund token's TVL change to issuance and price, and reconcile issuance with recorded flows."""
    lake = Lake.scratch(spark, data_dir)
    return returns.compute_fund_tvl_attribution(
        *[read_model(lake, name) for name in ("fund_token_daily", "fund_flows_daily")]
    )


def vault_realized_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vault's realized share price yield and reported yield over the trailing week and month."""
    return returns.compute_vault_realized_yield(
        read_model(Lake.scratch(spark, data_dir), "vault_daily")
    )


def vault_terms_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each vault's listing status, curator and fees."""
    table = Lake.scratch(spark).table(spans.VAULT_TERMS)
    table.overwrite(
        spans.build_vault_terms_history(read_input(spark, data_dir, "vault_snapshots"))
    )
    return table.read()


def market_interest_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily accrued borrow interest and fees per market."""
    return spans.compute_market_interest(
        read_input(spark, data_dir, "market_snapshots"), settings.now
    )


def rwa_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vaults with direct or transitive exposure to a real-world asset on each day."""
    return contagion.rwa_exposure_hops(read_input(spark, data_dir, "cluster_vaults"))


def lending_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each day's lending graph."""
    return contagion.lending_graph_components(
        read_input(spark, data_dir, "cluster_vaults")
    )


def borrow_rate_model(
    spark: SparkSession, data_dir: str, training_end: datetime = RATE_TRAINING_END
) -> DataFrame:
    """Train on snapshots before `training_end` and predict the borrow rate for those at or after it."""
    lake = Lake.scratch(spark, data_dir)
    snapshots = filter_eligible_snapshots(lake.raw("market_snapshots"))
    is_holdout = col("fetched_at") >= training_end
    model = fit_rate_model(snapshots.filter(~is_holdout))
    holdout = snapshots.filter(is_holdout).select(
        "snapshot_id", *MARKET_KEY, "utilization", "borrow_apy"
    )
    predictions = checkpoint_df(model.predict(holdout))
    _write_model_metrics(lake, "borrow_rate", evaluate_rate_predictions(predictions))
    return predictions.drop("baseline_borrow_apy")


def borrower_risk_model(
    spark: SparkSession, data_dir: str, training_end: datetime = RISK_TRAINING_END
) -> DataFrame:
    """Train on labels known before `training_end` and score the risk of loan readings at or after it."""
    lake = Lake.scratch(spark, data_dir)
    readings = checkpoint_df(build_labelled_readings(lake.raw("position_snapshots")))
    model = fit_risk_model(readings.filter(col("next_fetched_at") < training_end))
    holdout = readings.filter(col("fetched_at") >= training_end)
    _write_model_metrics(lake, "borrower_risk", evaluate_risk_model(model, holdout))
    return model.score(holdout).select(
        "snapshot_id", "health_factor", "at_risk_next", "risk"
    )


def _read_closing_positions(
    spark: SparkSession, data_dir: str, *grouped_by: str
) -> DataFrame:
    return closing_positions(
        staging.positions(read_input(spark, data_dir, "position_snapshots")), grouped_by
    )


def _write_model_metrics(
    lake: Lake, model_name: str, metrics: Mapping[str, float | None]
) -> None:
    logger.info("quality of the %s model: %s", model_name, metrics)
    rows = [(model_name, *metric) for metric in metrics.items()]
    lake.table(MODEL_QUALITY).merge(
        create_literal_df(
            lake.spark, rows, "model STRING, measure STRING, value DOUBLE"
        )
    )
