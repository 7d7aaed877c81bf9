-- uses: closing_positions
SELECT day, fetched_at AS as_of, chain_id, market_id, side,
    row_number() OVER (PARTITION BY day, chain_id, market_id, side ORDER BY shares DESC, user_address)::INT
        AS holder_rank,
    user_address, supply_assets_usd, borrow_assets_usd, collateral_usd, health_factor, price_to_liquidation,
    least(100, 100 * amount / if(total > 0, total, NULL)) AS share_of_market_pct, market_supply_usd, market_borrow_usd
FROM (
    SELECT *, CASE side WHEN 'supply' THEN supply_assets_usd WHEN 'borrow' THEN borrow_assets_usd END AS amount,
        if(side = 'supply', market_supply_usd, market_borrow_usd) AS total
    FROM closing_positions
)
