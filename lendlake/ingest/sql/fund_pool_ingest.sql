-- uses: response_items
SELECT response_id, item_no AS pool_no, run_id, fetched_at,
    item ->> '$.id' AS pool_id,
    item ->> '$.name' AS pool_name,
    item ->> '$.currency' AS currency,
    TRY_CAST(item ->> '$.decimals' AS INT) AS decimals,
    item ->> '$.metadata' AS metadata,
    coalesce(json_array_length(item, '$.tokens.items'), 0)::INT AS token_count
FROM response_items
WHERE endpoint = 'fund_pools' AND pool_id IS NOT NULL AND (item ->> '$.isActive') = 'true'
