-- uses: pool_snapshots_normalized
SELECT DISTINCT ON (pool.protocol, pool.symbol, day)
    pool.* EXCLUDE (snapshot_id, fetched_at), pool.fetched_at AS as_of, total_supply, total_borrows,
    available_liquidity_usd, supply_apy, borrow_apy, incentive_supply_apy, incentive_borrow_apy, price_usd, run_id
FROM pool_snapshots_normalized AS pool JOIN pool_snapshots USING (snapshot_id)
ORDER BY pool.fetched_at DESC, snapshot_id DESC
