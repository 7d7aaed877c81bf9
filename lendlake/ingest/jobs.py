"""Standalone loader jobs. Each reads `data_dir`, writes to a new scratch lake and returns the stored rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lendlake.functions.times import start_of_day
from lendlake.ingest import clusters, loaders
from lendlake.ingest.loading import Loader, ResponseLoader, read_faults
from lendlake.monitoring.run_log import RunLog
from lendlake.monitoring.silence import monitor_sources
from lendlake.session import checkpoint_df, run_concurrently
from lendlake.settings import DEFAULTS, Settings
from lendlake.sources.lake import Lake, read_input
from lendlake.sources.responses import (
    VALID_VERDICT,
    get_rejected_responses,
    validate_responses,
)
from lendlake.sources.table import TableSpec

QUARANTINE = TableSpec(
    "responses", ["response_id"], partition=None, layer="ops/quarantine"
)


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every saved response, and quarantine rejected responses with their bodies."""
    lake = Lake.scratch(spark, data_dir)
    is_rejected = col("verdict") != VALID_VERDICT
    validated = validate_responses(lake.raw("api_responses"))
    validated = checkpoint_df(
        validated.withColumn("body", when(is_rejected, col("body")))
    )
    lake.table(QUARANTINE).insert_absent(validated.filter(is_rejected))
    return validated.select("response_id", "run_id", "endpoint", "verdict")


def market_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load raw snapshots of isolated lending markets. Unlisted markets come only from the daily sweep."""
    return _load(spark, data_dir, loaders.MARKETS, settings).drop(
        "snapshot_id", "payload"
    )


def market_load_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the market loader and return its log: responses, rejections, failed pages, rows written and status per run."""
    lake = Lake.scratch(spark, data_dir, settings)
    loader = loaders.MARKETS
    log = RunLog(lake, [loader.job])
    log.start(loader.job)
    loader.run(lake)
    log.finish(
        loader.job, loader.rows_logged(lake), loader.last_error(lake), loader.source
    )
    log.flush()
    monitor_sources(lake, [loader])
    return loader.read_log(lake)


def load_faults(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run all response loaders and return the failed pages and incomplete reads to refetch, by loader and run."""
    lake = Lake.scratch(spark, data_dir, settings)
    response_loaders = [
        loader for loader in loaders.LOADERS if isinstance(loader, ResponseLoader)
    ]
    run_concurrently(spark, [partial(loader.run, lake) for loader in response_loaders])
    return read_faults(lake, response_loaders)


def vault_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load raw snapshots of managed vaults from both API versions. Unlisted vaults come only from the daily sweep."""
    snapshots = _load(spark, data_dir, loaders.VAULTS, settings).drop(
        "snapshot_id", "payload"
    )
    return snapshots.withColumn("vault_version", col("vault_version").cast("int"))


def curator_registry_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the curator registry in two batches (runs before today, then today's runs) and return it."""
    lake = Lake.scratch(spark, data_dir, settings)
    loaders.CURATORS.run(lake, until=start_of_day(settings.today))
    loaders.CURATORS.run(lake)
    return loaders.CURATORS.stored(lake).drop("response_id", "item_no")


def position_sample_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the top suppliers and borrowers of the largest listed markets for each poll."""
    return _load(spark, data_dir, loaders.POSITION_SAMPLE, settings).drop("run_id")


def reserve_v3_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw reserve snapshots for v3 pooled markets."""
    return _load(spark, data_dir, loaders.RESERVES_V3)


def reserve_market_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw snapshots of v3 pooled markets, with their reported size."""
    return _load(spark, data_dir, loaders.RESERVE_MARKETS)


def reserve_v4_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw snapshots of v4 reserves, with the spoke each belongs to."""
    return _load(spark, data_dir, loaders.RESERVES_V4)


def chain_tvl_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load third-party TVL per protocol, chain and day, adding a version only when the amounts change."""
    versions = _load(spark, data_dir, loaders.CHAIN_TVL, settings)
    return versions.selectExpr(
        "slug",
        "chain",
        "tvl_date AS day",
        "run_id",
        "fetched_at",
        "tvl_usd",
        "borrowed_usd",
    )


def fund_pool_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw snapshots of active fund pools."""
    return _load(spark, data_dir, loaders.FUND_POOLS)


def fund_token_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw token snapshots for active fund pools."""
    return _load(spark, data_dir, loaders.FUND_TOKENS)


def fund_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fund token issuance and price history, deduplicated by token and timestamp."""
    return _load(spark, data_dir, loaders.FUND_HISTORY)


def investor_transaction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated investor deposits and redemptions."""
    return _load(spark, data_dir, loaders.INVESTOR_TRANSACTIONS)


def emode_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each lending pool's efficiency-mode categories, with their risk parameters and reserves."""
    return _load(spark, data_dir, loaders.EMODES)


def token_supply_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the supply of every registered token on every chain, skipping incomplete runs."""
    return _load(spark, data_dir, loaders.TOKEN_SUPPLY)


def cluster_vault_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load RWA cluster vaults, plus unregistered candidates for manual review."""
    return _load(spark, data_dir, loaders.CLUSTER_VAULTS, settings).drop(
        "fetched_at", *clusters.VAULT_DETAIL_COLUMNS
    )


def cluster_collateral_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the collateral accepted by each cluster vault, with its LTV limits and the debt it backs."""
    return _load(spark, data_dir, loaders.CLUSTER_COLLATERALS, settings).drop(
        "fetched_at"
    )


def cluster_vault_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vault on a supported chain with its cluster and curator, and quarantine rejected pages."""
    lake = Lake.scratch(spark, data_dir)
    responses = lake.raw("api_responses").filter(
        col("endpoint").isin(*clusters.LABEL_ENDPOINTS)
    )
    lake.table(QUARANTINE).insert_absent(get_rejected_responses(responses))
    return clusters.label_vaults(responses).drop(
        "source_id", "fetched_at", "day", *clusters.VAULT_DETAIL_COLUMNS
    )


def cluster_open_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's lending edges: borrow vault, collateral vault and the debt between them."""
    return clusters.open_interest(read_input(spark, data_dir, "api_responses"))


def chain_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether the cluster source still supports each configured chain, per run."""
    return clusters.chain_coverage(
        read_input(spark, data_dir, "api_responses"), settings.cluster_chains
    )


def _load(
    spark: SparkSession, data_dir: str, loader: Loader, settings: Settings = DEFAULTS
) -> DataFrame:
    lake = Lake.scratch(spark, data_dir, settings)
    loader.run(lake)
    return loader.stored(lake).drop("source_id", "day")
