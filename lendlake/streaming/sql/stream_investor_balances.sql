-- uses: investor_transaction_ingest
SELECT lower(account) AS account, token_id, count(*) AS transactions,
    TRY_CAST(sum(coalesce(if(contains(tx_type, 'DEPOSIT'), token_amount, -token_amount), 0)::TEXT::BIGNUM)::TEXT
        AS DECIMAL(38, 0)) AS net_token_amount,
    max(created_at) AS last_created_at
FROM investor_transaction_ingest
WHERE account IS NOT NULL AND token_id IS NOT NULL
GROUP BY ALL
