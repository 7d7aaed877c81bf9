-- uses: response_items, fund_pool_ingest
SELECT response_id, pool_no, token_no, run_id, fetched_at, pool_id,
    token ->> '$.id' AS token_id,
    token ->> '$.symbol' AS symbol,
    token ->> '$.name' AS token_name,
    TRY_CAST(token ->> '$.decimals' AS INT) AS decimals,
    (token ->> '$.isActive')::BOOLEAN AS is_active,
    TRY_CAST(token ->> '$.totalIssuance' AS DECIMAL(38, 0)) AS total_issuance,
    TRY_CAST(token ->> '$.tokenPrice' AS DECIMAL(38, 0)) AS token_price,
    token ->> '$.tokenInstances.items' AS instances,
    coalesce(json_array_length(token, '$.tokenInstances.items'), 0)::INT AS instance_count
FROM fund_pool_ingest
JOIN (
    SELECT response_id, item_no AS pool_no, json_extract(item, '$.tokens.items[*]') AS tokens,
        unnest(tokens) AS token, generate_subscripts(tokens, 1)::INT AS token_no
    FROM response_items
) USING (response_id, pool_no)
WHERE token_id IS NOT NULL
