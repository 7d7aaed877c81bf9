-- uses: response_items
SELECT response_id, item_no, run_id, fetched_at, chain_id,
    item ->> '$.marketId' AS market_id,
    (item ->> '$.listed')::BOOLEAN AS listed,
    item ->> '$.collateralAsset.symbol' AS collateral_symbol,
    item ->> '$.collateralAsset.address' AS collateral_address,
    item ->> '$.loanAsset.symbol' AS loan_symbol,
    item ->> '$.loanAsset.address' AS loan_address,
    TRY_CAST(item ->> '$.loanAsset.decimals' AS INT) AS loan_decimals,
    TRY_CAST(item ->> '$.lltv' AS DECIMAL(38, 0)) AS lltv,
    TRY_CAST(item ->> '$.state.supplyAssetsUsd' AS DOUBLE) AS supply_assets_usd,
    TRY_CAST(item ->> '$.state.borrowAssetsUsd' AS DOUBLE) AS borrow_assets_usd,
    TRY_CAST(item ->> '$.state.collateralAssetsUsd' AS DOUBLE) AS collateral_assets_usd,
    TRY_CAST(item ->> '$.state.liquidityAssetsUsd' AS DOUBLE) AS liquidity_assets_usd,
    TRY_CAST(item ->> '$.state.utilization' AS DOUBLE) AS utilization,
    TRY_CAST(item ->> '$.state.supplyApy' AS DOUBLE) AS supply_apy,
    TRY_CAST(item ->> '$.state.borrowApy' AS DOUBLE) AS borrow_apy,
    TRY_CAST(item ->> '$.state.netSupplyApy' AS DOUBLE) AS net_supply_apy,
    TRY_CAST(item ->> '$.state.fee' AS DOUBLE) AS fee,
    TRY_CAST(item ->> '$.badDebt.usd' AS DOUBLE) AS bad_debt_usd,
    to_timestamp(nullif(TRY_CAST(item ->> '$.state.timestamp' AS BIGINT), 0)) AS state_timestamp,
    is_sweep AND listed IS TRUE AS has_payload
FROM response_items
WHERE endpoint = 'markets' AND market_id IS NOT NULL AND (is_sweep OR listed)
