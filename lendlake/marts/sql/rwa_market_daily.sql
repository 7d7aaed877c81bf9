-- uses: market_daily, registered_addresses, legacy_closes
SELECT day, as_of, chain_id, market_id, listed, collateral_symbol, collateral_address, loan_symbol, asset_class, issuer,
    lltv, collateral_assets_usd AS collateral_usd, borrow_assets_usd AS borrow_usd, supply_assets_usd AS supply_usd,
    utilization / 100 AS utilization, borrow_apy / 100 AS borrow_apy, 'platform' AS origin
FROM market_daily
JOIN registered_addresses
    ON kind = 'market_collateral' AND registered_chain_id = chain_id AND address = collateral_address
WHERE day >= '2026-09-05' AND (listed OR coalesce(borrow_usd, 0) <= coalesce(collateral_usd, 0))
UNION ALL BY NAME
SELECT day, as_of, 1 AS chain_id, entity AS market_id, true AS listed, symbol AS collateral_symbol, loan_symbol,
    asset_class, ltv AS lltv, collateral_usd, borrowed_usd AS borrow_usd, utilization, borrow_apy,
    'legacy_worker' AS origin
FROM legacy_closes
WHERE series = 'market' AND day NOT IN (SELECT day FROM market_daily WHERE day >= '2026-09-05')
