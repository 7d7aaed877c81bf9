WITH readings AS (
    SELECT DISTINCT ON (chain_id, market_id, fetched_at) *, timezone('UTC', fetched_at) AS since
    FROM market_snapshots ORDER BY snapshot_id DESC
), spans AS (
    SELECT *, least(lead(since) OVER market, since + INTERVAL 24 HOUR, TIMESTAMP '2026-10-01') AS until
    FROM readings WHERE isfinite(borrow_assets_usd) AND isfinite(borrow_apy)
    WINDOW market AS (PARTITION BY chain_id, market_id ORDER BY since)
), pieces AS (
    SELECT *, (epoch_us(least(until, day + 1)) - epoch_us(greatest(since, day))) / 3600e6 AS hours
    FROM (SELECT *, unnest([since::DATE, since::DATE + 1]) AS day FROM spans)
)
SELECT day, chain_id, market_id, sum(hours) AS covered_hours,
    sum(borrow_assets_usd * hours) / sum(hours) AS avg_borrow_usd,
    sum(borrow_assets_usd * borrow_apy * hours / 8760) AS interest_usd,
    sum(borrow_assets_usd * borrow_apy * hours / 8760 * coalesce(fee, 0)) AS fee_usd
FROM pieces WHERE hours > 0
GROUP BY ALL
