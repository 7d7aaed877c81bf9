-- uses: market_snapshots_normalized
SELECT DISTINCT ON (day, chain_id, market_id)
    * EXCLUDE (snapshot_id, run_id, source_id, fetched_at, loan_decimals, state_timestamp), fetched_at AS as_of
FROM market_snapshots_normalized
ORDER BY fetched_at DESC, snapshot_id DESC
