"""Standalone streaming jobs. Each replays a table from `data_dir` into a new scratch lake and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.ingest.loaders import INVESTOR_TRANSACTIONS, MARKETS
from lendlake.settings import DEFAULTS, Settings
from lendlake.sources.lake import Lake
from lendlake.streaming import (
    alerts,
    investors,
    lateness,
    liquidations,
    markets,
    transactions,
    tvl,
)
from lendlake.streaming.runner import Stream

# Every replay batch touches all buckets, regardless of the bucket count.
REPLAY_BUCKETS = 16

STREAMS = {
    stream.name: stream
    for stream in (
        markets.MARKET_INGEST,
        markets.MARKET_CLOSES,
        markets.WATERMARKED_MARKET_CLOSES,
        lateness.LATE_MARKET_SNAPSHOTS,
        transactions.TRANSACTION_INGEST,
        investors.INVESTOR_BALANCES,
        liquidations.LIQUIDATION_TOTALS,
        tvl.TVL_CHANGES,
        alerts.HEALTH_ALERTS,
    )
}


def stream_market_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest raw market snapshots from API pages as they arrive."""
    lake = Lake.scratch(spark, data_dir, settings)
    markets.MARKET_INGEST.replay(lake, MARKETS.responses(lake))
    return MARKETS.stored(lake).drop("source_id", "day", "snapshot_id", "payload")


def stream_market_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's daily close, including snapshots regardless of lateness."""
    return markets.read_closes(_replay(spark, data_dir, markets.MARKET_CLOSES))


def stream_close_bounded_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each market's daily close, finalizing each day and evicting its state three days after it ends."""
    lake = _replay(spark, data_dir, markets.WATERMARKED_MARKET_CLOSES, settings)
    markets.record_ignored_snapshots(lake, lake.raw("market_snapshots"))
    return markets.read_watermarked_closes(lake)


def ignored_market_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count snapshots more than `lookback_days` late per market and day, and flag whether they change the close."""
    lake = Lake.scratch(spark, data_dir, settings)
    lateness.LATE_MARKET_SNAPSHOTS.replay(
        lake, lake.raw("market_snapshots"), by="snapshot_id"
    )
    return lateness.read_ignored_market_days(lake)


def stream_transaction_dedup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate investor transactions, keeping only recently seen keys in state."""
    lake = Lake.scratch(spark, data_dir, settings)
    transactions.TRANSACTION_INGEST.replay(lake, INVESTOR_TRANSACTIONS.responses(lake))
    return INVESTOR_TRANSACTIONS.stored(lake).drop("source_id", "day")


def stream_investor_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each investor's net token flow, counting every transaction exactly once."""
    lake = Lake.scratch(spark, data_dir).with_settings(balance_buckets=REPLAY_BUCKETS)
    investors.INVESTOR_BALANCES.replay(lake, INVESTOR_TRANSACTIONS.responses(lake))
    return investors.read_balances(lake)


def stream_liquidation_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily liquidation totals per protocol, with late events counted separately."""
    return liquidations.read_totals(
        _replay(spark, data_dir, liquidations.LIQUIDATION_TOTALS, settings)
    )


def stream_tvl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of third-party TVL in which the amounts changed."""
    return tvl.read_history(_replay(spark, data_dir, tvl.TVL_CHANGES))


def stream_health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each time a loan fell into the lowest health band."""
    return alerts.read_alerts(_replay(spark, data_dir, alerts.HEALTH_ALERTS))


def _replay(
    spark: SparkSession, data_dir: str, stream: Stream, settings: Settings = DEFAULTS
) -> Lake:
    lake = Lake.scratch(spark, data_dir, settings)
    stream.replay(lake, lake.raw(stream.source.spec.name))
    return lake
