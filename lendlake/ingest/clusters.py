"""Parse vault clusters (products whose vaults lend to each other) with exposure to real-world assets (RWAs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    desc,
    exists,
    explode,
    expr,
    from_json,
    get,
    lit,
    lower,
    posexplode,
    when,
)

from lendlake.functions.fields import (
    parse_base_units,
    parse_bigints,
    parse_doubles,
    parse_ints,
)
from lendlake.operators.joins import (
    broadcast_if_small,
    join_dimension,
    deduplicate_by_source_priority,
    union_all,
)
from lendlake.operators.latest import first_per_key, latest_per_key
from lendlake.session import checkpoint_df
from lendlake.settings import DEFAULTS, Settings
from lendlake.sources.responses import (
    PROVENANCE_COLUMNS,
    get_valid_responses,
    parse_json_path,
    parse_json_array,
    explode_json_array,
)
from lendlake.sources.seeds import get_registry_entries

LABEL_ENDPOINTS = (
    "chains",
    "vault_list",
    "custody_vaults",
    "vault_labels",
    "products",
    "entities",
)

# The only vault type that lends, and the default when the type is missing.
LENDING_VAULT_TYPE = "evk"
BASIS_POINTS = 10_000

# Vault metrics other than the USD amounts, in the source's units.
VAULT_DETAIL_COLUMNS = (
    "asset_decimals",
    "total_assets",
    "total_borrows",
    "utilization",
    "supply_apy",
    "borrow_apy",
)

# Combined schema for chains, vaults, labels, products and entities, so all their lists are parsed in one pass.
ENTRY_SCHEMA = """
    id STRING, chainId STRING, address STRING, status STRING, name STRING, productId STRING, isDeprecated BOOLEAN,
    entityId STRING, vaultType STRING, asset STRING, totalAssets STRING, totalBorrows STRING, totalSupplyUsd STRING,
    totalBorrowsUsd STRING, utilization STRING, supplyApy STRING, borrowApy STRING
"""
ASSET_SCHEMA = "address STRING, symbol STRING, name STRING, decimals STRING"
COLLATERAL_SCHEMA = "collateral STRING, borrowLTV STRING, liquidationLTV STRING"

# Keys are deduplicated within a run, keeping the last occurrence.
_OCCURRENCE_ORDER = ["response_id", "item_no"]
_IS_ACTIVE = "coalesce(item.status, 'active') = 'active'"
_CHAIN_KEYS = ["run_id", "chain_id"]
_VAULT_KEYS = [*_CHAIN_KEYS, "vault"]
_PRODUCT_KEYS = [*_CHAIN_KEYS, "product_id"]
_EDGE_KEYS = [*_CHAIN_KEYS, "borrow_vault", "collateral_vault"]


def chain_coverage(
    responses: DataFrame, chains: Sequence[int] = DEFAULTS.cluster_chains
) -> DataFrame:
    """Return one row per run and configured chain, flagging whether the source still supports it."""
    pages = get_valid_responses(responses, "chains")
    configured_chain = explode(lit(list(chains)).cast("array<bigint>")).alias(
        "chain_id"
    )
    fallback = pages.select("run_id", configured_chain, lit(False).alias("served"))
    reported = (
        explode_json_array(pages, "data", ENTRY_SCHEMA)
        .select(
            "run_id",
            *parse_bigints(chain_id="item.id"),
            *_OCCURRENCE_ORDER,
            expr(_IS_ACTIVE).alias("served"),
        )
        .filter(col("chain_id").isin(*chains))
    )
    descending_order = [desc(name) for name in _OCCURRENCE_ORDER]
    return deduplicate_by_source_priority(
        [reported, fallback], _CHAIN_KEYS, descending_order
    ).select(*_CHAIN_KEYS, "served")


def label_vaults(responses: DataFrame) -> DataFrame:
    """Return one row per run and vault on a supported chain, enriched with its product and curator.

    `cluster_name` is set only if the vault's label and product both exist and neither is deprecated.
    """
    entries = checkpoint_df(_get_latest_entries(responses))
    active_chains = broadcast_if_small(
        entries.filter(f"list = 'chains' AND {_IS_ACTIVE}").select(*_CHAIN_KEYS)
    )
    labels = entries.filter("list = 'vault_labels'").selectExpr(
        *_CHAIN_KEYS,
        "id AS vault",
        "item.productId AS product_id",
        "item.isDeprecated AS label_deprecated",
        "item.entityId AS label_entity",
    )
    products = entries.filter("list = 'products'").selectExpr(
        *_CHAIN_KEYS,
        "id AS product_id",
        "IF(item.isDeprecated, NULL, item.name) AS product_name",
        "IF(item.entityId IN ('', '[]'), NULL, item.entityId) AS product_entity",
    )
    entities = entries.filter("list = 'entities'").selectExpr(
        "run_id", "id AS entity_id", "item.name AS entity_name"
    )
    return (
        _parse_vault_details(entries.filter("list = 'vault_list'"))
        .join(labels, _VAULT_KEYS, "left")
        .join(active_chains, _CHAIN_KEYS, "left_semi")
        .join(products, _PRODUCT_KEYS, "left")
        .withColumn(
            "entity_id", _first_if_list(coalesce("product_entity", "label_entity"))
        )
        .join(entities, ["run_id", "entity_id"], "left")
        .selectExpr(
            *PROVENANCE_COLUMNS,
            "chain_id",
            "vault",
            "vault_type",
            "asset_address",
            "asset_symbol",
            "asset_name",
            "supply_usd",
            "borrow_usd",
            "product_id",
            "IF(label_deprecated, NULL, product_name) AS cluster_name",
            "coalesce(entity_name, entity_id) AS curator",
            *VAULT_DETAIL_COLUMNS,
        )
    )


def open_interest(responses: DataFrame) -> DataFrame:
    """Return one row per run and lending edge (borrow vault, collateral vault), with the debt the collateral backs."""
    by_borrow_vault = get_valid_responses(
        responses.filter("chain_id IS NOT NULL"), "open_interest"
    ).select(
        *_CHAIN_KEYS,
        "response_id",
        posexplode(parse_json_path("body", "data", "MAP<STRING, STRING>")).alias(
            "borrow_no", "borrow_vault", "backing"
        ),
    )
    occurrences = by_borrow_vault.select(
        "*",
        posexplode(from_json("backing", "MAP<STRING, STRING>")).alias(
            "edge_no", "collateral_vault", "usd"
        ),
    ).withColumns({name: lower(name) for name in ("borrow_vault", "collateral_vault")})
    edges = latest_per_key(
        occurrences, _EDGE_KEYS, ["response_id", "borrow_no", "edge_no"]
    )
    return edges.select(*_EDGE_KEYS, *parse_doubles(debt_backed_usd="usd"))


def parse_cluster_vaults(
    responses: DataFrame, registry: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each run's cluster members and candidates. See `select_cluster_vaults`."""
    return select_cluster_vaults(
        label_vaults(responses), open_interest(responses), registry, settings
    )


def select_cluster_vaults(
    vaults: DataFrame,
    edges: DataFrame,
    registry: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select the active vaults of every RWA cluster, plus candidates whose unregistered asset matches an RWA keyword.

    A product is an RWA cluster if it holds a registered asset, lends against one, or matches the cluster name pattern.
    Lending edges are followed for one hop only. A vault can be both a member and a candidate.
    """
    registered_assets = get_registry_entries(registry, "vault_asset").selectExpr(
        "chain_id", "address AS asset_address", "true AS seeded"
    )
    vaults = checkpoint_df(
        vaults.join(registered_assets.distinct(), ["chain_id", "asset_address"], "left")
    )
    active_vaults = vaults.filter("cluster_name <> ''")

    collateral_vaults = active_vaults.filter("seeded").selectExpr(
        *_CHAIN_KEYS, "vault AS collateral_vault"
    )
    borrow_vaults = edges.join(
        collateral_vaults, [*_CHAIN_KEYS, "collateral_vault"], "left_semi"
    ).withColumnRenamed("borrow_vault", "vault")
    clusters = union_all(
        [
            active_vaults.filter(
                col("seeded") | col("cluster_name").rlike(settings.cluster_name_pattern)
            ),
            active_vaults.join(borrow_vaults, _VAULT_KEYS, "left_semi"),
        ]
    ).select(*_PRODUCT_KEYS)
    members = join_dimension(
        active_vaults, clusters.distinct(), _PRODUCT_KEYS, "left_semi"
    ).withColumn("vault_role", expr("IF(seeded, 'collateral', 'borrowable')"))

    matches_keyword = exists(
        lit(list(settings.candidate_keywords)).cast("array<string>"),
        lambda keyword: contains("asset_name", keyword),
    )
    candidates = vaults.filter(
        col("seeded").isNull()
        & (col("supply_usd") >= settings.candidate_min_supply_usd)
        & matches_keyword
    ).withColumn("vault_role", lit("candidate"))

    return union_all([members, candidates]).selectExpr(
        *PROVENANCE_COLUMNS,
        "chain_id",
        "vault",
        "vault_role",
        "vault_role = 'candidate' AS discovered",
        "vault_type",
        "asset_address",
        "asset_symbol",
        "supply_usd",
        "borrow_usd",
        "cluster_name",
        "curator",
        *VAULT_DETAIL_COLUMNS,
    )


def parse_cluster_collaterals(
    responses: DataFrame,
    registry: DataFrame,
    settings: Settings = DEFAULTS,
    vaults: DataFrame | None = None,
) -> DataFrame:
    """Return the collateral accepted by each lending vault in a cluster, with loan-to-value (LTV) limits as fractions.

    To avoid recomputing it, pass the result of `parse_cluster_vaults` for the same arguments as `vaults`.
    """
    edges = open_interest(responses)
    if vaults is None:
        edges = checkpoint_df(edges)
        vaults = select_cluster_vaults(
            label_vaults(responses), edges, registry, settings
        )
    borrow_vaults = vaults.filter(
        ~col("discovered") & (col("vault_type") == LENDING_VAULT_TYPE)
    ).select(*_VAULT_KEYS)
    collateral_lists = get_valid_responses(responses, "collaterals").select(
        "response_id",
        *PROVENANCE_COLUMNS,
        "chain_id",
        lower("subject").alias("vault"),
        parse_json_array("body", "data", COLLATERAL_SCHEMA).alias("items"),
    )
    # Keep an empty response only if no retry returned a non-empty one.
    collateral_lists = first_per_key(
        collateral_lists,
        _VAULT_KEYS,
        [expr("zeroifnull(array_size(items)) = 0"), "response_id"],
    )
    collaterals = (
        collateral_lists.join(borrow_vaults, _VAULT_KEYS, "left_semi")
        .selectExpr("* EXCEPT (items)", "posexplode(items) AS (index, item)")
        .select(
            "*",
            *parse_doubles(
                borrow_bps="item.borrowLTV", liquidation_bps="item.liquidationLTV"
            ),
        )
        .selectExpr(
            *PROVENANCE_COLUMNS,
            "chain_id",
            "vault AS borrow_vault",
            "index + 1 AS item_no",
            "lower(item.collateral) AS collateral_vault",
            f"zeroifnull(borrow_bps) / {BASIS_POINTS} AS borrow_ltv",
            f"zeroifnull(liquidation_bps) / {BASIS_POINTS} AS liquidation_ltv",
        )
        .filter(
            "collateral_vault IS NOT NULL AND (borrow_ltv <> 0 OR liquidation_ltv <> 0)"
        )
    )
    return collaterals.join(edges, _EDGE_KEYS, "left").select(
        *collaterals.columns, "debt_backed_usd"
    )


def _get_latest_entries(responses: DataFrame) -> DataFrame:
    """Return the latest entry per run, chain, `list` and `id`. Custody vaults override the main vault list."""
    occurrences = explode_json_array(
        get_valid_responses(responses, *LABEL_ENDPOINTS), "data", ENTRY_SCHEMA
    ).selectExpr(
        *PROVENANCE_COLUMNS,
        *_OCCURRENCE_ORDER,
        "item",
        "endpoint = 'custody_vaults' AS in_custody",
        "IF(endpoint = 'custody_vaults', 'vault_list', endpoint) AS list",
        """CASE
            WHEN endpoint = 'chains' THEN try_cast(item.id AS BIGINT)
            WHEN endpoint IN ('vault_labels', 'products') THEN try_cast(item.chainId AS BIGINT)
            WHEN endpoint IN ('vault_list', 'custody_vaults') THEN chain_id
        END AS chain_id""",
        """CASE
            WHEN endpoint IN ('products', 'entities') THEN item.id
            WHEN endpoint <> 'chains' THEN lower(item.address)
        END AS id""",
    )
    return latest_per_key(
        occurrences, [*_CHAIN_KEYS, "list", "id"], ["in_custody", *_OCCURRENCE_ORDER]
    ).drop(*_OCCURRENCE_ORDER)


def _parse_vault_details(vaults: DataFrame) -> DataFrame:
    """Parse vault metrics and the asset (a JSON object or an address). Custody vaults never lend and have no price."""
    parsed = vaults.filter("id IS NOT NULL").select(
        "*",
        when(
            col("item.asset").startswith("{"), from_json("item.asset", ASSET_SCHEMA)
        ).alias("asset"),
        *parse_doubles(
            assets="item.totalAssets",
            supplied="item.totalSupplyUsd",
            borrowed="item.totalBorrowsUsd",
        ),
        *parse_doubles(
            utilization="item.utilization",
            supply_apy="item.supplyApy",
            borrow_apy="item.borrowApy",
        ),
        *parse_base_units(
            total_assets="item.totalAssets",
            total_borrows="IF(in_custody, '0', item.totalBorrows)",
        ),
    )
    return parsed.select("*", *parse_ints(asset_decimals="asset.decimals")).selectExpr(
        *PROVENANCE_COLUMNS,
        "chain_id",
        "id AS vault",
        f"coalesce(item.vaultType, '{LENDING_VAULT_TYPE}') AS vault_type",
        "lower(IF(asset IS NULL, item.asset, asset.address)) AS asset_address",
        "asset.symbol AS asset_symbol",
        "asset.name AS asset_name",
        "IF(in_custody, IF(assets = 0, 0, NULL), supplied) AS supply_usd",
        "IF(in_custody, 0, borrowed) AS borrow_usd",
        *VAULT_DETAIL_COLUMNS,
    )


def _first_if_list(value: Column) -> Column:
    """Return the first element of a JSON array, or a plain string unchanged. The source sends both forms."""
    return when(
        value.startswith("["), get(from_json(value, "ARRAY<STRING>"), 0)
    ).otherwise(value)
