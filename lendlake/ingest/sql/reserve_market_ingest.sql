-- uses: response_items
SELECT response_id, item_no AS market_no, run_id, fetched_at, 'v3' AS version,
    (item ->> '$.chain.chainId')::BIGINT AS chain_id,
    item ->> '$.chain.name' AS chain_name,
    item ->> '$.name' AS market_name,
    lower(coalesce(item ->> '$.address', '')) AS market_address,
    TRY_CAST(item ->> '$.totalMarketSize' AS DOUBLE) AS total_market_size_usd,
    coalesce(json_array_length(item, '$.reserves'), 0)::INT AS reserve_count
FROM response_items
WHERE endpoint = 'reserves_v3' AND (item ->> '$.chain.chainId') IS NOT NULL
