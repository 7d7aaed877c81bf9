-- uses: reserve_snapshots_normalized
SELECT DISTINCT ON (day, version, chain_id, market_key, underlying_address)
    * EXCLUDE (response_id, market_no, reserve_no, run_id, fetched_at), fetched_at AS as_of
FROM reserve_snapshots_normalized
ORDER BY fetched_at DESC, response_id DESC, market_no DESC, reserve_no DESC
