-- uses: closing_positions
SELECT day, coalesce(collateral_symbol, 'UNKNOWN') AS collateral_symbol, drop_pct, count(*) AS loans,
    sum(borrow_assets_usd) AS debt_usd,
    count(*) FILTER (health_factor < 100 / (100 - drop_pct)) AS liquidatable_loans,
    sum(if(health_factor < 100 / (100 - drop_pct), borrow_assets_usd, 0)) AS liquidatable_debt_usd
FROM (SELECT *, unnest([5, 10, 20, 50]) AS drop_pct FROM closing_positions WHERE is_loan AND health_factor IS NOT NULL)
LEFT JOIN (
    SELECT DISTINCT ON (chain_id, market_id) chain_id, market_id, collateral_symbol
    FROM market_snapshots
    ORDER BY fetched_at DESC, snapshot_id DESC
) USING (chain_id, market_id)
GROUP BY ALL
