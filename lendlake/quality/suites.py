"""Data quality check suites. USD upper bounds are far above any realistic value and exist to catch unit errors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from lendlake.marts.catalog import MARTS
from lendlake.marts.rwa import LEGACY_ORIGIN, PLATFORM_ORIGIN
from lendlake.quality.checks import Check, accepted_values, in_range, not_null, unique
from lendlake.settings import DEFAULTS, Settings

# Interest accrues between a source's debt and supply readings, so utilization can slightly exceed 100.
MAX_PERCENT = 100.5

_LLTV_CHECK = in_range("market_daily", "lltv", 0, 1)


def lending_checks() -> list[Check]:
    """Return the checks for the market, vault, position and lending TVL marts."""
    return [
        _unique_key_check("market_daily"),
        not_null("market_daily", "market_id"),
        _LLTV_CHECK,
        in_range("market_daily", "utilization", 0, MAX_PERCENT, where="listed"),
        _unique_key_check("vault_daily"),
        not_null("vault_daily", "vault_address"),
        in_range("vault_daily", "total_assets_usd", 0, 5e10, where="listed"),
        _unique_key_check("position_daily"),
        not_null("position_daily", "user_address"),
        accepted_values("position_daily", "side", ["supply", "borrow"]),
        in_range("position_daily", "health_factor", 0),
        in_range("position_daily", "share_of_market_pct", 0, MAX_PERCENT),
        _unique_key_check("market_health_daily"),
        in_range("market_health_daily", "borrow_coverage_pct", 0, MAX_PERCENT),
        in_range("market_health_daily", "top5_supply_share_pct", 0, MAX_PERCENT),
        _unique_key_check("curator_daily"),
        in_range("curator_daily", "share_of_vault_tvl", 0, 1.0001),
        _unique_key_check("lending_tvl_share_daily"),
        not_null("lending_tvl_share_daily", "tvl_net_usd"),
        in_range("lending_tvl_share_daily", "tvl_net_usd", 0, 2e11),
    ]


def rwa_checks() -> list[Check]:
    """Return the checks for the tokenized-asset and cluster marts."""
    return [
        not_null("rwa_totals_daily", "total_aum_usd"),
        in_range("rwa_totals_daily", "rwa_aum_usd", 5e8, 2e10),
        in_range("rwa_reserve_daily", "supplied_usd", 0, 5e9),
        in_range("rwa_reserve_daily", "utilization", 0, MAX_PERCENT),
        in_range("rwa_reserve_daily", "emode_ltv", 0, 100),
        in_range("rwa_market_daily", "utilization", 0, 1.05, where="listed"),
        in_range("rwa_market_daily", "borrow_usd", 0, 5e9),
        in_range("rwa_market_daily", "collateral_usd", 0, 5e9),
        in_range("rwa_asset_aum_daily", "aum_usd", 0, 5e11),
        unique("cluster_vault_daily", "day", "chain_id", "vault"),
        accepted_values(
            "cluster_vault_daily",
            "vault_role",
            ["collateral", "borrowable", "candidate"],
        ),
        in_range("cluster_vault_daily", "supply_usd", 0, 5e9),
        not_null(
            "cluster_vault_daily", "asset_class", where="vault_role = 'collateral'"
        ),
        unique(
            "cluster_pair_daily", "day", "chain_id", "borrow_vault", "collateral_vault"
        ),
        in_range("cluster_pair_daily", "liquidation_ltv", 0, 1),
        in_range("cluster_pair_daily", "debt_backed_usd", 0),
    ]


def pool_reserve_checks(settings: Settings = DEFAULTS) -> list[Check]:
    """Return the checks for the pool, liquidation, reserve and fund models."""
    return [
        accepted_values(
            "pool_snapshots_normalized", "protocol", settings.pool_tvl_methods
        ),
        not_null("pool_daily", "total_supply_usd", where="is_lending_pool"),
        in_range("pool_daily", "utilization", 0, MAX_PERCENT, where="is_lending_pool"),
        in_range("pool_daily", "ltv", 0, 100),
        in_range("pool_protocol_tvl_daily", "tvl_net_usd", 0, 1e11),
        _unique_key_check("liquidation_facts"),
        in_range("liquidation_facts", "collateral_usd", 0, 1e9),
        in_range("reserve_daily", "supply_usd", 0, 1e11),
        in_range("reserve_daily", "utilization", 0, MAX_PERCENT),
        in_range("reserve_daily", "supply_apy", 0, 500),
        _unique_key_check("reserve_market_daily"),
        not_null("reserve_market_daily", "supply_usd"),
        in_range("fund_token_daily", "tvl_usd", 0, 2e10),
        unique("fund_flows_daily", "day", "token_id"),
    ]


def foundation_checks() -> list[Check]:
    """Return the checks for the upstream registries and raw tables, and for the grain of the remaining marts."""
    return [
        unique(
            "asset_registry", "ticker", where="kind = 'asset' AND ticker IS NOT NULL"
        ),
        not_null("asset_registry", "ticker", where="kind = 'asset'"),
        unique("asset_registry", "ticker", "chain_id", where="kind = 'deployment'"),
        unique(
            "asset_registry", "chain_id", "address", where="kind = 'market_collateral'"
        ),
        unique("asset_registry", "chain_id", "address", where="kind = 'vault_asset'"),
        accepted_values("emode_members", "reserve_role", ["collateral", "borrowable"]),
        in_range("emode_members", "ltv_pct", 0, 100),
        not_null("token_supply", "total_supply"),
        in_range("token_supply", "total_supply", 0),
        unique("pool_snapshots_normalized", "snapshot_id"),
        not_null("pool_snapshots_normalized", "snapshot_id"),
        not_null("pool_snapshots_normalized", "protocol"),
        not_null("pool_snapshots_normalized", "symbol"),
        in_range(
            "pool_snapshots_normalized",
            "utilization",
            0,
            MAX_PERCENT,
            where="is_lending_pool",
        ),
        unique("pool_remote_tvl", "protocol", "day"),
        not_null("pool_remote_tvl", "remote_tvl_usd"),
        _unique_key_check("pool_dimension"),
        _unique_key_check("pool_daily"),
        _unique_key_check("pool_protocol_tvl_daily"),
        accepted_values("pool_protocol_tvl_daily", "method", ["net", "remote"]),
        not_null("pool_protocol_tvl_daily", "tvl_net_usd"),
        not_null("liquidation_facts", "event_id"),
        not_null("liquidation_facts", "protocol"),
        not_null("liquidation_facts", "ts"),
        _unique_key_check("reserve_daily"),
        in_range("reserve_market_daily", "supply_usd", 0, 1e11),
        _unique_key_check("reserve_protocol_tvl_daily"),
        _unique_key_check("fund_token_daily"),
        accepted_values("fund_token_daily", "basis", ["snapshot", "api_history"]),
        _unique_key_check("fund_pool_daily"),
        _unique_key_check("fund_protocol_tvl_daily"),
        _unique_key_check("rwa_totals_daily"),
        not_null("rwa_totals_daily", "day"),
        in_range("rwa_totals_daily", "total_aum_usd", 0, 1e12),
        _unique_key_check("rwa_reserve_daily"),
        not_null("rwa_reserve_daily", "reserve"),
        _unique_key_check("rwa_market_daily"),
        not_null("rwa_market_daily", "market_id"),
        not_null("rwa_market_daily", "chain_id"),
        accepted_values("rwa_market_daily", "origin", [LEGACY_ORIGIN, PLATFORM_ORIGIN]),
        _unique_key_check("rwa_asset_aum_daily"),
        not_null("rwa_asset_aum_daily", "asset_id"),
        in_range("rwa_asset_aum_daily", "aum_usd", 0, 2e10, where="NOT is_stablecoin"),
    ]


def model_checks(settings: Settings = DEFAULTS) -> list[Check]:
    """Return the checks that can block a strict build."""
    return [*lending_checks(), *rwa_checks(), *pool_reserve_checks(settings)]


def all_checks(settings: Settings = DEFAULTS) -> list[Check]:
    """Return all checks, as executed by the hourly run."""
    return [*model_checks(settings), *foundation_checks()]


def pre_publish_checks(model: str, checks: Sequence[Check]) -> list[Check]:
    """Return a model's pre-publish checks, which use exact validation columns in place of rounded values."""
    overrides = {
        _LLTV_CHECK: replace(
            _LLTV_CHECK, condition=f"lltv_units BETWEEN 0 AND {10**18}"
        )
    }
    return [overrides.get(check, check) for check in checks if check.model == model]


def _unique_key_check(mart: str) -> Check:
    return unique(mart, *MARTS[mart].keys)
