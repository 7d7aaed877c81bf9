-- uses: liquidation_facts
SELECT DISTINCT ON (event_id)
    event_id, event.protocol, ts, collateral_asset, snapshot_id, fetched_at AS snapshot_at,
    total_supply_usd AS pool_supply_usd, price_usd AS pool_price_usd,
    if(total_supply_usd > 0, collateral_usd / total_supply_usd, NULL) AS share_of_pool
FROM liquidation_facts AS event
LEFT JOIN pool_snapshots AS pool ON lower(pool.protocol) = event.protocol AND symbol = collateral_asset
    AND fetched_at <= ts
ORDER BY fetched_at DESC, snapshot_id DESC
