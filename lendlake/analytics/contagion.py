"""Graph analysis of contagion risk between vaults that accept each other as collateral."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, lower

from lendlake.operators.graph import connected_components, hops_to_nearest
from lendlake.operators.latest import last_poll

# One graph is built per day and chain, from that day's last poll.
_GRAPH_KEYS = ["day", "chain_id"]


def rwa_exposure_hops(vault_snapshots: DataFrame) -> DataFrame:
    """Return each vault with direct or transitive RWA exposure and its hop count to the nearest RWA collateral."""
    vaults = last_poll(vault_snapshots)
    source_nodes = vaults.filter("vault_role = 'collateral'").select(
        *_GRAPH_KEYS, lower("vault").alias("node")
    )
    distances = hops_to_nearest(_build_lending_edges(vaults), source_nodes, _GRAPH_KEYS)
    return distances.selectExpr(
        *_GRAPH_KEYS, "node AS vault", "hops", "source AS nearest_source"
    )


def lending_graph_components(vault_snapshots: DataFrame) -> DataFrame:
    """Return each vault's connected component in the lending graph, along with the component size."""
    components = connected_components(
        _build_lending_edges(last_poll(vault_snapshots)), _GRAPH_KEYS
    )
    return components.selectExpr(
        *_GRAPH_KEYS, "node AS vault", "component", "component_size"
    )


def _build_lending_edges(vaults: DataFrame) -> DataFrame:
    """Build an edge from each vault to each collateral it accepts. Vaults that accept none get a null-target edge."""
    collateral_pairs = vaults.select(
        *_GRAPH_KEYS,
        "vault",
        explode_outer("collaterals.collateral_vault").alias("collateral"),
    )
    return collateral_pairs.selectExpr(
        *_GRAPH_KEYS, "lower(vault) AS node", "lower(collateral) AS target"
    )
