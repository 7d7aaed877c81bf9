SELECT *, lag(health_factor) OVER (PARTITION BY chain_id, market_id, user_address ORDER BY fetched_at)
    AS previous_health_factor
FROM (
    SELECT DISTINCT ON (chain_id, market_id, lower(user_address), fetched_at)
        chain_id, market_id, lower(user_address) AS user_address, fetched_at, health_factor, borrow_assets_usd
    FROM position_snapshots
    WHERE side = 'borrow' AND borrow_assets_usd > 0 AND health_factor IS NOT NULL
    ORDER BY snapshot_id DESC
)
QUALIFY health_factor < 1.05 AND coalesce(previous_health_factor >= 1.05, true)
