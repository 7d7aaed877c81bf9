-- uses: reserve_daily, reserve_market_ingest
SELECT * EXCLUDE (earned, paid), supply_usd - borrow_usd AS net_usd,
    earned / nullif(supply_usd, 0) AS supply_apy_weighted, paid / nullif(borrow_usd, 0) AS borrow_apy_weighted,
    (
        SELECT max(total_market_size_usd) FROM reserve_market_ingest AS reported
        WHERE timezone('UTC', fetched_at)::DATE = day AND market_address = market_key
            AND reported.version = totals.version AND reported.chain_id = totals.chain_id
    ) AS api_total_market_size_usd
FROM (
    SELECT day, version, chain_id, chain_name, market_name, market_key, max(as_of) AS as_of, count(*) AS reserves,
        sum(supply_usd) AS supply_usd, sum(borrow_usd) AS borrow_usd,
        sum(supply_usd * supply_apy) AS earned, sum(borrow_usd * borrow_apy) AS paid
    FROM reserve_daily
    GROUP BY ALL
) AS totals
