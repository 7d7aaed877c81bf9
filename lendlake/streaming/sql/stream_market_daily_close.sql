-- uses: market_daily
SELECT day, chain_id, market_id, as_of, listed, supply_assets_usd, borrow_assets_usd, utilization, borrow_apy, snapshots
FROM market_daily
JOIN (
    SELECT timezone('UTC', fetched_at)::DATE AS day, chain_id, market_id, count(*) AS snapshots
    FROM market_snapshots
    GROUP BY ALL
) USING (day, chain_id, market_id)
