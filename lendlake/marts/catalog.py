"""Catalog of all models, with their inputs and, for marts, how they are materialized."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import Enum

from pyspark.sql import DataFrame

from lendlake.marts import (
    clusters,
    funds,
    lending,
    loaded_feeds,
    pools,
    reserves,
    rwa,
    staging,
    tvl,
)
from lendlake.sources.table import TableSpec


class WriteMode(Enum):
    """How a build writes a mart. MERGE and REPLACE_DAYS are incremental, so they keep history after raw rows expire."""

    MERGE = "merge recent days by key"
    REPLACE_DAYS = "replace recent days"
    REBUILD = "rebuild in full"


@dataclass(frozen=True)
class Model:
    """`compute` is called with the `inputs` (raw tables, loaded tables or other models), then the named `settings`.

    An incremental build filters inputs to recent days, except those listed in `whole`. If `narrows` is set, the model
    filters those itself and receives the start day as `since`. For inputs in `by_key`, it receives all rows, regardless
    of age, that match a recent row on the named key column. If `newest_only` is set, the model uses only the latest
    raw row per entity, so superseded rows can be skipped.
    """

    compute: Callable[..., DataFrame]
    inputs: Sequence[str] = ()
    settings: Sequence[str] = ()
    whole: Sequence[str] = ()
    narrows: bool = False
    by_key: Mapping[str, str] = field(default_factory=dict)
    newest_only: bool = False
    # Views the model aggregates without reading them directly. Their test failures block it, as an input's would.
    sums_up: Sequence[str] = ()
    # Whether each output row derives from one row of a single raw input table and preserves its key and day.
    row_wise: bool = False
    # Loaded tables that are forward-filled. The model also receives their latest partition as of its start day.
    carried: Sequence[str] = ()


@dataclass(frozen=True)
class Mart:
    """A materialized model. After every build but the first, `repair` runs with all stored rows as its first input."""

    name: str
    model: Model
    keys: Sequence[str]
    write: WriteMode = WriteMode.MERGE
    repair: Model | None = None
    # False for a mart that is only built on demand.
    hourly: bool = True
    # Extra columns the model adds on request for the pre-publish tests. They are not persisted.
    evidence: Sequence[str] = ()

    @property
    def table(self) -> TableSpec:
        partition = None if self.write is WriteMode.REBUILD else "day"
        spec = TableSpec(
            self.name,
            self.keys,
            partition,
            layer="marts",
            key_fixes_partition="day" in self.keys,
        )
        return replace(spec, indexed=bool(partition) and not spec.key_fixes_partition)


# Non-materialized models, computed on read.
VIEWS = {
    "loaded_token_readings": Model(
        loaded_feeds.token_readings,
        ["fund_token_snapshots", "fund_pool_snapshots", "fund_token_history"],
        whole=["fund_token_history"],
    ),
    "loaded_cluster_vaults": Model(
        loaded_feeds.cluster_vaults, ["cluster_members", "cluster_collaterals"]
    ),
    "market_snapshots_normalized": Model(
        staging.markets, ["market_snapshots"], row_wise=True
    ),
    "vault_snapshots_normalized": Model(
        staging.vaults, ["vault_snapshots"], row_wise=True
    ),
    "position_snapshots_normalized": Model(
        staging.positions, ["position_snapshots"], row_wise=True
    ),
    "reserve_snapshots_normalized": Model(
        staging.reserves, ["reserve_v3_snapshots", "reserve_v4_snapshots"]
    ),
    "pool_snapshots_normalized": Model(
        staging.pools, ["pool_snapshots"], row_wise=True
    ),
    "cluster_vaults_normalized": Model(staging.cluster_vaults, ["cluster_vaults"]),
    "cluster_collateral_terms": Model(
        staging.collateral_terms, ["cluster_vaults_normalized"]
    ),
    "token_readings_valued": Model(
        staging.fund_tokens, ["token_readings"], whole=["token_readings"]
    ),
    "asset_aum_readings": Model(
        rwa.asset_aum_readings, ["legacy_history", "asset_registry"]
    ),
    "newest_tvl": Model(
        staging.newest_tvl, ["tvl_versions"], whole=["tvl_versions"], newest_only=True
    ),
    "pool_remote_tvl": Model(
        pools.pool_remote_tvl,
        ["tvl_versions"],
        ["pool_chain"],
        whole=["tvl_versions"],
        newest_only=True,
    ),
    "investor_transactions_valued": Model(
        funds.value_transactions,
        ["investor_transactions", "fund_descriptors"],
        whole=["fund_descriptors"],
    ),
    "supply_asof_daily": Model(
        rwa.supply_asof_daily,
        ["legacy_history", "token_supply"],
        carried=["token_supply"],
    ),
}

_BASE_MARTS = (
    Mart(
        "position_daily",
        Model(lending.position_daily, ["position_snapshots_normalized"]),
        ["day", "chain_id", "market_id", "side", "user_address"],
    ),
    Mart(
        "market_daily",
        Model(lending.market_daily, ["market_snapshots_normalized"]),
        ["day", "chain_id", "market_id"],
        evidence=["lltv_units"],
    ),
    Mart(
        "vault_daily",
        Model(lending.vault_daily, ["vault_snapshots_normalized"]),
        ["day", "chain_id", "vault_address"],
    ),
    Mart(
        "reserve_daily",
        Model(reserves.reserve_daily, ["reserve_snapshots_normalized"]),
        ["day", "version", "chain_id", "market_key", "underlying_address"],
    ),
    Mart(
        "fund_token_daily",
        Model(
            funds.fund_token_daily,
            ["token_readings", "fund_descriptors"],
            whole=["token_readings", "fund_descriptors"],
            narrows=True,
        ),
        ["day", "token_id"],
    ),
    Mart(
        "rwa_reserve_daily",
        Model(rwa.rwa_reserve_daily, ["legacy_history", "emode_members"]),
        ["day", "reserve"],
    ),
    Mart(
        "cluster_vault_daily",
        Model(clusters.cluster_vault_daily, ["cluster_vaults", "asset_registry"]),
        ["day", "row_id"],
        WriteMode.REPLACE_DAYS,
    ),
    Mart(
        "pool_daily",
        Model(pools.pool_daily, ["pool_snapshots_normalized"]),
        ["protocol", "symbol", "day"],
    ),
    Mart(
        "liquidation_facts",
        Model(
            pools.liquidation_facts,
            ["liquidation_events"],
            by_key={"liquidation_events": "event_id"},
        ),
        ["event_id"],
    ),
    Mart(
        "pool_dimension",
        Model(pools.pool_dimension, ["pool_snapshots_normalized"], newest_only=True),
        ["protocol", "symbol"],
        WriteMode.REBUILD,
    ),
    Mart(
        "fund_flows_daily",
        Model(
            funds.fund_flows_daily,
            ["investor_flow_sums", "fund_descriptors"],
            sums_up=["investor_transactions_valued"],
        ),
        ["day", "token_id", "pool_id"],
        WriteMode.REBUILD,
    ),
    Mart(
        "lending_tvl_share_daily",
        Model(tvl.lending_tvl_share_daily, ["newest_tvl"], ["lending_slugs"]),
        ["slug", "chain", "day"],
        WriteMode.REBUILD,
    ),
    Mart(
        "reserve_protocol_tvl_daily",
        Model(tvl.protocol_tvl_daily, ["newest_tvl"], ["reserve_slugs"]),
        ["slug", "chain", "day"],
        WriteMode.REBUILD,
    ),
    Mart(
        "legacy_closes",
        Model(rwa.legacy_closes, ["legacy_history"]),
        ["series", "entity", "day"],
        hourly=False,
    ),
)

_DERIVED_MARTS = (
    Mart(
        "rwa_asset_aum_daily",
        Model(
            rwa.rwa_asset_aum_daily,
            [
                "legacy_history",
                "asset_registry",
                "supply_asof_daily",
                "fund_token_daily",
            ],
            ["fund_valued_tickers"],
        ),
        ["day", "asset_id"],
    ),
    Mart(
        "rwa_market_daily",
        Model(
            rwa.rwa_market_daily,
            ["legacy_history", "market_daily", "asset_registry"],
            ["market_cutover"],
        ),
        ["day", "chain_id", "market_id"],
        WriteMode.REPLACE_DAYS,
        repair=Model(rwa.repair_market_cutover, settings=["market_cutover"]),
    ),
    Mart(
        "market_health_daily",
        Model(lending.market_health_daily, ["position_daily"]),
        ["day", "chain_id", "market_id"],
    ),
    Mart(
        "curator_daily",
        Model(lending.curator_daily, ["vault_daily"]),
        ["day", "curator"],
        WriteMode.REBUILD,
    ),
    Mart(
        "reserve_market_daily",
        Model(
            reserves.reserve_market_daily, ["reserve_daily", "reserve_market_snapshots"]
        ),
        ["day", "version", "chain_id", "market_key"],
    ),
    Mart(
        "fund_pool_daily",
        Model(
            funds.fund_pool_daily,
            ["fund_token_daily", "fund_descriptors"],
            whole=["fund_descriptors"],
        ),
        ["day", "pool_id"],
    ),
    Mart(
        "fund_protocol_tvl_daily",
        Model(
            funds.fund_protocol_tvl_daily,
            ["fund_token_daily", "newest_tvl"],
            ["fund_slug"],
        ),
        ["day"],
        WriteMode.REBUILD,
    ),
    Mart(
        "cluster_pair_daily",
        Model(clusters.cluster_pair_daily, ["cluster_vault_daily", "cluster_vaults"]),
        ["day", "row_id", "item_no"],
        WriteMode.REPLACE_DAYS,
    ),
    Mart(
        "pool_protocol_tvl_daily",
        Model(
            pools.pool_protocol_tvl_daily,
            ["pool_daily", "pool_remote_tvl"],
            ["pool_tvl_methods"],
        ),
        ["protocol", "day"],
    ),
)

_SUMMARY_MARTS = (
    Mart(
        "rwa_totals_daily",
        Model(rwa.rwa_totals_daily, ["legacy_history", "rwa_asset_aum_daily"]),
        ["day"],
        WriteMode.REPLACE_DAYS,
        repair=Model(rwa.restate_totals, ["rwa_asset_aum_daily"]),
    ),
)

# A mart may depend on other marts only if they belong to an earlier stage.
STAGES = (_BASE_MARTS, _DERIVED_MARTS, _SUMMARY_MARTS)
MARTS = {mart.name: mart for stage in STAGES for mart in stage}
HOURLY_MARTS = tuple(name for name, mart in MARTS.items() if mart.hourly)
