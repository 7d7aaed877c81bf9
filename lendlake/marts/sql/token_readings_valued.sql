-- uses: newest_tokens
SELECT reading_id, kind, ts, timezone('UTC', ts)::DATE AS day, token_id, pool_id, symbol,
    total_issuance / pow(10, decimals) AS supply, token_price / 1e18 AS price_usd, supply * price_usd AS tvl_usd
FROM (
    SELECT * FROM token_readings WHERE kind = 'snapshot'
    UNION ALL BY NAME
    SELECT newest_tokens.*, reading_id, kind, ts, total_issuance, token_price
    FROM token_readings JOIN newest_tokens USING (token_id)
    WHERE kind = 'api_history'
)
