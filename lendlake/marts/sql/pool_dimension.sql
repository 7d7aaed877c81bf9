-- uses: pool_snapshots_normalized
SELECT DISTINCT ON (pool.protocol, pool.symbol)
    pool.protocol, pool.symbol, coin_type, decimals, is_lending_pool, pool.fetched_at AS last_seen_at
FROM pool_snapshots_normalized AS pool JOIN pool_snapshots USING (snapshot_id)
ORDER BY pool.fetched_at DESC, snapshot_id DESC
