-- uses: run_ledger
WITH snapshots (table_name, entity, run_id, fetched_at, snapshot_id) AS (
    SELECT 'market_snapshots', [chain_id::TEXT, market_id], run_id, fetched_at, snapshot_id FROM market_snapshots
    UNION ALL
    SELECT 'vault_snapshots', [chain_id::TEXT, lower(vault_address)], run_id, fetched_at, snapshot_id
    FROM vault_snapshots
    UNION ALL
    SELECT 'pool_snapshots', [lower(protocol), symbol], run_id, fetched_at, snapshot_id FROM pool_snapshots
)
SELECT table_name, run_id, coalesce(status, 'unknown') AS run_status, count(*) AS raw_rows,
    count(*) FILTER (place = 1) AS closing_rows
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, entity, timezone('UTC', fetched_at)::DATE ORDER BY fetched_at DESC, snapshot_id DESC
    ) AS place
    FROM snapshots
)
LEFT JOIN run_ledger USING (run_id)
WHERE status IS DISTINCT FROM 'ok'
GROUP BY ALL
