"""Loader definitions: the source endpoints, target table and write strategy of each loader."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lendlake.archive.tiers import (
    get_archive_table,
    exclude_archived_rows,
    read_all_tiers,
)
from lendlake.ingest import calls, clusters, funds, lending, reserves, tvl
from lendlake.ingest.loading import (
    Loader,
    PositionSampler,
    ResponseLoader,
    Source,
    replace_runs,
)
from lendlake.operators.joins import anti_join, union_all
from lendlake.operators.latest import latest_per_key
from lendlake.operators.ordered import with_increasing_id
from lendlake.operators.versions import filter_changed_versions, get_versions_to_append
from lendlake.session import cached
from lendlake.sources import schemas
from lendlake.sources.arrivals import FileCursor
from lendlake.sources.lake import Lake
from lendlake.sources.table import TableSpec

LENDING_API = Source("lend_api", 3.0)
POSITION_FEED = Source("lend_positions", 14.0)
RESERVE_V3_API = Source("reserve_v3_api", 3.0)
RESERVE_V4_API = Source("reserve_v4_api", 3.0)
TVL_API = Source("tvl_api", 36.0)
FUND_API = Source("fund_api", 3.0)
EMODE_RPC = Source("emode_rpc", 3.0)
CHAIN_RPC = Source("chain_rpc", 3.0)
CLUSTER_API = Source("cluster_api", 3.0)

_PAGE_ITEM_KEYS = ("response_id", "item_no")


def _append_snapshots(
    lake: Lake, spec: TableSpec, rows: DataFrame, responses: DataFrame
) -> None:
    """Append new page items. IDs start above the current maximum and increase in page order, so later items win ties."""
    max_id = _get_max_snapshot_id(lake, spec.name)

    def assign_ids_to_new_items(hot_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        batch_df = exclude_archived_rows(lake, spec.name, batch_df, _PAGE_ITEM_KEYS)
        if "response_id" in hot_df.columns:
            batch_df = anti_join(batch_df, hot_df, _PAGE_ITEM_KEYS)
        return with_increasing_id(
            batch_df, _PAGE_ITEM_KEYS, "snapshot_id", after=max_id
        )

    # Sorting samples its input first, so cache the rows to avoid parsing every page twice.
    with cached(rows):
        lake.table(spec).append_with(rows, assign_ids_to_new_items)


def _get_max_snapshot_id(lake: Lake, table_name: str) -> int:
    """Return the maximum snapshot ID across all tiers. It is saved with the cursor, so later calls read only new files."""
    cursor = FileCursor(lake, table_name, "snapshot_ids")
    snapshots_df, previous_max_id = (
        (cursor.rows(), cursor.remembered)
        if cursor.is_known
        else (read_all_tiers(lake, table_name), 0)
    )
    max_id = max(
        previous_max_id, snapshots_df.agg(F.max("snapshot_id")).first()[0] or 0
    )
    cursor.advance(max_id)
    return max_id


def _upsert_curators(
    lake: Lake, spec: TableSpec, rows: DataFrame, responses: DataFrame
) -> None:
    """Upsert curators, keeping the latest record so that a late-arriving run does not overwrite a newer one."""
    lake.table(spec).merge(
        rows,
        lambda *dfs: latest_per_key(
            union_all(dfs), spec.keys, lending.CURATOR_RECENCY_ORDER
        ),
    )


def _store_tvl_changes(
    lake: Lake, spec: TableSpec, rows: DataFrame, responses: DataFrame
) -> None:
    """Store only the data points whose amounts changed, since every fetch repeats a long history.

    Changes from previously loaded responses are recomputed, because a late-arriving run alters the baseline for later runs.
    """
    table = lake.table(spec)
    archive = get_archive_table(lake, spec.name)
    with cached(rows):
        if not table.exists():
            table.append(
                filter_changed_versions(rows, tvl.TVL_KEYS, tvl.TVL_AMOUNT_COLUMNS)
            )
            return
        history_df = table.read()
        if "response_id" in history_df.columns:
            history_df = history_df.join(responses, "response_id", "left_anti")
        history_df = (
            union_all([history_df, archive.read()]) if archive.exists() else history_df
        )
        in_date_range = col("tvl_date").between(
            *rows.agg(F.min("tvl_date"), F.max("tvl_date")).first()
        )
        changes_df = get_versions_to_append(
            history_df.filter(in_date_range), rows, tvl.TVL_KEYS, tvl.TVL_AMOUNT_COLUMNS
        )
        table.replace_groups(responses.select("response_id", "day"), changes_df)


def _parse_collaterals(responses: DataFrame, lake: Lake) -> DataFrame:
    """Parse cluster collaterals, reusing the cluster vaults if they were just loaded from the same shared responses."""
    can_reuse_vaults = (
        lake.graded_responses is not None
        and lake.table(CLUSTER_VAULTS.log).is_complete()
    )
    vaults_df = CLUSTER_VAULTS.stored(lake) if can_reuse_vaults else None
    return clusters.parse_cluster_collaterals(
        responses, lake.raw("asset_registry"), lake.settings, vaults_df
    )


MARKETS = ResponseLoader(
    name="market_ingest",
    job="lend.markets",
    source=LENDING_API,
    endpoints=["markets"],
    parse=lambda responses, lake: lending.parse_markets(
        responses, lake.settings.full_sweep
    ),
    table=schemas.MARKET_SNAPSHOTS.spec,
    store=_append_snapshots,
    paged=True,
)
VAULTS = ResponseLoader(
    name="vault_ingest",
    job="lend.vaults",
    source=LENDING_API,
    endpoints=["vaults_v1", "vaults_v2"],
    parse=lambda responses, lake: lending.parse_vaults(
        responses, lake.settings.full_sweep
    ),
    table=schemas.VAULT_SNAPSHOTS.spec,
    store=_append_snapshots,
    paged=True,
)
CURATORS = ResponseLoader(
    name="curator_registry_upsert",
    job="lend.curators",
    source=LENDING_API,
    endpoints=["curators"],
    parse=lambda responses, lake: lending.parse_curators(responses),
    table=TableSpec("curators", ["curator_id"], partition=None),
    store=_upsert_curators,
)
POSITION_SAMPLE = PositionSampler(
    name="position_sample_ingest",
    job="lend.positions",
    source=POSITION_FEED,
    table=schemas.POSITION_SAMPLES,
)
RESERVES_V3 = ResponseLoader(
    name="reserve_v3_ingest",
    job="reserve.v3",
    source=RESERVE_V3_API,
    endpoints=["reserves_v3"],
    parse=lambda responses, lake: reserves.parse_v3_reserves(responses),
    table=schemas.RESERVE_V3_SNAPSHOTS,
)
RESERVE_MARKETS = ResponseLoader(
    name="reserve_market_ingest",
    job="reserve.markets",
    source=RESERVE_V3_API,
    endpoints=["reserves_v3"],
    parse=lambda responses, lake: reserves.parse_v3_markets(responses),
    table=TableSpec("reserve_market_snapshots", ["response_id", "market_no"]),
)
RESERVES_V4 = ResponseLoader(
    name="reserve_v4_ingest",
    job="reserve.v4",
    source=RESERVE_V4_API,
    endpoints=["reserves_v4"],
    parse=lambda responses, lake: reserves.parse_v4_reserves(responses),
    table=schemas.RESERVE_V4_SNAPSHOTS,
)
CHAIN_TVL = ResponseLoader(
    name="chain_tvl_ingest",
    job="ref.tvl",
    source=TVL_API,
    endpoints=["chain_tvl"],
    parse=lambda responses, lake: tvl.parse_chain_tvl(
        responses, lake.settings.tvl_history_days
    ),
    table=schemas.TVL_VERSIONS.spec,
    store=_store_tvl_changes,
    in_order=True,
)
FUND_POOLS = ResponseLoader(
    name="fund_pool_ingest",
    job="fund.pools",
    source=FUND_API,
    endpoints=["fund_pools"],
    parse=lambda responses, lake: funds.parse_pools(responses),
    table=TableSpec("fund_pool_snapshots", ["response_id", "pool_no"]),
)
FUND_TOKENS = ResponseLoader(
    name="fund_token_ingest",
    job="fund.tokens",
    source=FUND_API,
    endpoints=["fund_pools"],
    parse=lambda responses, lake: funds.parse_tokens(responses),
    table=schemas.FUND_TOKEN_SNAPSHOTS,
)
FUND_HISTORY = ResponseLoader(
    name="fund_history_ingest",
    job="fund.history",
    source=FUND_API,
    endpoints=["fund_history"],
    parse=lambda responses, lake: funds.parse_history(responses),
    table=TableSpec("fund_token_history", ["token_id", "ts"]),
)
INVESTOR_TRANSACTIONS = ResponseLoader(
    name="investor_transaction_ingest",
    job="fund.transactions",
    source=FUND_API,
    endpoints=["fund_transactions"],
    parse=lambda responses, lake: funds.parse_transactions(responses),
    table=TableSpec("investor_transactions", ["event_key"]),
)
EMODES = ResponseLoader(
    name="emode_ingest",
    job="rwa.emode",
    source=EMODE_RPC,
    endpoints=calls.EMODE_ENDPOINTS,
    parse=lambda responses, lake: calls.parse_emodes(responses),
    table=TableSpec(
        "emode_members", ["run_id", "pool", "category", "reserve_no", "reserve_role"]
    ),
    store=replace_runs,
)
TOKEN_SUPPLY = ResponseLoader(
    name="token_supply_ingest",
    job="rwa.token_supply",
    source=CHAIN_RPC,
    endpoints=["token_supply"],
    parse=lambda responses, lake: calls.parse_token_supply(
        responses, lake.raw("asset_registry")
    ),
    table=TableSpec("token_supply", ["run_id", "entry_id"]),
    store=replace_runs,
)
CLUSTER_VAULTS = ResponseLoader(
    name="cluster_vault_ingest",
    job="rwa.clusters",
    source=CLUSTER_API,
    endpoints=[*clusters.LABEL_ENDPOINTS, "open_interest"],
    parse=lambda responses, lake: clusters.parse_cluster_vaults(
        responses, lake.raw("asset_registry"), lake.settings
    ),
    table=TableSpec("cluster_members", ["run_id", "chain_id", "vault", "vault_role"]),
    store=replace_runs,
)
CLUSTER_COLLATERALS = ResponseLoader(
    name="cluster_collateral_ingest",
    job="rwa.collaterals",
    source=CLUSTER_API,
    endpoints=[*CLUSTER_VAULTS.endpoints, "collaterals"],
    parse=_parse_collaterals,
    table=TableSpec(
        "cluster_collaterals", ["run_id", "chain_id", "borrow_vault", "item_no"]
    ),
    store=replace_runs,
)

# Chains run concurrently, slowest first, and the loaders within a chain run sequentially. Position sampling ranks
# markets, so it runs after the market loader. Collaterals are loaded after the vaults that accept them.
LOADER_CHAINS: tuple[tuple[Loader, ...], ...] = (
    (MARKETS, POSITION_SAMPLE),
    (CLUSTER_VAULTS, CLUSTER_COLLATERALS),
    (EMODES,),
    (VAULTS,),
    (CHAIN_TVL,),
    (TOKEN_SUPPLY,),
    (INVESTOR_TRANSACTIONS,),
    (FUND_HISTORY,),
    (RESERVES_V3,),
    (RESERVES_V4,),
    (RESERVE_MARKETS,),
    (FUND_TOKENS,),
    (FUND_POOLS,),
    (CURATORS,),
)
LOADERS = tuple(loader for chain in LOADER_CHAINS for loader in chain)
