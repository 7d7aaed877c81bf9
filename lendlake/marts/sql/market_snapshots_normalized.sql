SELECT * EXCLUDE (fee, payload)
    REPLACE (
        lower(collateral_address) AS collateral_address, lower(loan_address) AS loan_address, lltv / 1e18 AS lltv,
        100 * utilization AS utilization, 100 * supply_apy AS supply_apy, 100 * borrow_apy AS borrow_apy,
        100 * net_supply_apy AS net_supply_apy
    ),
    100 * fee AS fee_pct, timezone('UTC', fetched_at)::DATE AS day
FROM market_snapshots
