-- uses: investor_transaction_ingest, newest_tokens, newest_fund_pools
SELECT *, token_amount * price_usd AS value_usd
FROM (
    SELECT event_key, tx_type, account, sent.pool_id, token_id, symbol, created_at,
        timezone('UTC', created_at)::DATE AS day,
            if(contains(tx_type, 'DEPOSIT'), 'deposit', 'redemption') AS direction,
        token_amount / pow(10, coalesce(decimals, 18)) AS token_amount,
        currency_amount / pow(10, coalesce(pool_decimals, 6)) AS currency_amount,
        token_price / 1e18 AS price_usd
    FROM investor_transaction_ingest AS sent
    LEFT JOIN newest_fund_pools USING (pool_id)
    LEFT JOIN newest_tokens USING (token_id)
)
