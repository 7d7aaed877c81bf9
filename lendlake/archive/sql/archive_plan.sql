SELECT table_name, timezone('UTC', instant)::DATE AS day, count(*) AS row_count
FROM (
    SELECT 'market_snapshots', fetched_at FROM market_snapshots
    UNION ALL SELECT 'vault_snapshots', fetched_at FROM vault_snapshots
    UNION ALL SELECT 'position_snapshots', fetched_at FROM position_snapshots
    UNION ALL SELECT 'token_readings', fetched_at FROM token_readings
    UNION ALL SELECT 'pool_snapshots', fetched_at FROM pool_snapshots
    UNION ALL SELECT 'tvl_versions', fetched_at FROM tvl_versions
    UNION ALL SELECT 'liquidation_events', ts FROM liquidation_events
    UNION ALL SELECT 'legacy_history', ts FROM legacy_history
) AS raw_rows (table_name, instant)
WHERE day < DATE '2026-09-30' - 60
GROUP BY table_name, day
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY day) <= 400
