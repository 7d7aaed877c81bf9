-- uses: closing_positions
SELECT day, user_address, count(*) AS loans, count(DISTINCT chain_id) AS chains, sum(borrow_assets_usd) AS debt_usd,
    coalesce(sum(collateral_usd), 0) AS collateral_usd, min(health_factor) AS min_health_factor,
    sum(if(health_factor < 1.05, borrow_assets_usd, 0)) AS debt_at_risk_usd
FROM closing_positions
WHERE is_loan
GROUP BY ALL
