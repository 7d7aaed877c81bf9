-- uses: response_items, reserve_market_ingest
SELECT response_id, market_no, reserve_no, run_id, fetched_at, version, chain_id, chain_name, market_name,
    market_address,
    lower(coalesce(reserve ->> '$.underlyingToken.address', '')) AS underlying_address,
    reserve ->> '$.underlyingToken.symbol' AS symbol,
    TRY_CAST(reserve ->> '$.underlyingToken.decimals' AS INT) AS decimals,
    TRY_CAST(reserve ->> '$.size.usdPerToken' AS DOUBLE) AS price_usd,
    TRY_CAST(reserve ->> '$.supplyInfo.total.value' AS DOUBLE) AS supply_amount,
    TRY_CAST(reserve ->> '$.size.usd' AS DOUBLE) AS supply_usd,
    TRY_CAST(reserve ->> '$.supplyInfo.apy.value' AS DOUBLE) AS supply_apy,
    TRY_CAST(reserve ->> '$.supplyInfo.liquidationThreshold.value' AS DOUBLE) AS liquidation_threshold,
    TRY_CAST(reserve ->> '$.borrowInfo.total.amount.value' AS DOUBLE) AS borrow_amount,
    TRY_CAST(reserve ->> '$.borrowInfo.total.usd' AS DOUBLE) AS borrow_usd,
    TRY_CAST(reserve ->> '$.borrowInfo.apy.value' AS DOUBLE) AS borrow_apy,
    TRY_CAST(reserve ->> '$.borrowInfo.utilizationRate.value' AS DOUBLE) AS utilization
FROM reserve_market_ingest
JOIN (
    SELECT response_id, item_no AS market_no, json_extract(item, '$.reserves[*]') AS reserves,
        unnest(reserves) AS reserve, generate_subscripts(reserves, 1)::INT AS reserve_no
    FROM response_items
) USING (response_id, market_no)
