-- uses: response_items
SELECT response_id, item_no AS reserve_no, run_id, fetched_at, 'v4' AS version, chain_id,
    item ->> '$.chain.name' AS chain_name,
    'V4Spoke' AS market_name,
    lower(string_split(TRY(decode(from_base64(item ->> '$.id'))), '::')[2]) AS market_address,
    lower(coalesce(nullif(item ->> '$.asset.underlying.address', ''), item ->> '$.id', '')) AS underlying_address,
    item ->> '$.asset.underlying.info.symbol' AS symbol,
    TRY_CAST(item ->> '$.asset.underlying.info.decimals' AS INT) AS decimals,
    supply_usd / nullif(supply_amount, 0) AS price_usd, supply_amount, supply_usd,
    TRY_CAST(item ->> '$.summary.supplyApy.value' AS DOUBLE) AS supply_apy,
    NULL::DOUBLE AS liquidation_threshold,
    TRY_CAST(item ->> '$.summary.borrowed.amount.value' AS DOUBLE) AS borrow_amount,
    TRY_CAST(item ->> '$.summary.borrowed.exchange.value' AS DOUBLE) AS borrow_usd,
    TRY_CAST(item ->> '$.summary.borrowApy.value' AS DOUBLE) AS borrow_apy,
    NULL::DOUBLE AS utilization
FROM (
    SELECT *,
        TRY_CAST(item ->> '$.summary.supplied.amount.value' AS DOUBLE) AS supply_amount,
        TRY_CAST(item ->> '$.summary.supplied.exchange.value' AS DOUBLE) AS supply_usd
    FROM response_items
    WHERE endpoint = 'reserves_v4'
)
