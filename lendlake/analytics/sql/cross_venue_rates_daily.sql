-- uses: market_daily, pool_daily, reserve_daily, cluster_vault_daily
WITH entries (venue, day, symbol, supply, debt, supply_apy, borrow_apy) AS (
    SELECT 'market', day, loan_symbol, supply_assets_usd, borrow_assets_usd, supply_apy, borrow_apy
    FROM market_daily WHERE listed
    UNION ALL
    SELECT 'pool', day, symbol, total_supply_usd, total_borrows_usd, supply_apy, borrow_apy
    FROM pool_daily WHERE is_lending_pool
    UNION ALL
    SELECT 'reserve', day, symbol, supply_usd, borrow_usd, supply_apy, borrow_apy
    FROM reserve_daily
    UNION ALL
    SELECT 'cluster', day, asset_symbol, supply_usd, borrow_usd, supply_apy, borrow_apy
    FROM cluster_vault_daily WHERE vault_role = 'borrowable'
)
SELECT day, symbol, venue, count(*) AS entries, sum(supply) AS supply_usd, sum(debt) AS borrow_usd,
    sum(supply * supply_apy) / nullif(sum(supply), 0) AS supply_apy_weighted,
    sum(debt * borrow_apy) / nullif(sum(debt), 0) AS borrow_apy_weighted
FROM entries
WHERE symbol IS NOT NULL
GROUP BY ALL
