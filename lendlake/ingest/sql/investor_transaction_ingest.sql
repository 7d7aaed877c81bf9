-- uses: response_items
SELECT DISTINCT ON (event_key)
    md5(array_to_string([coalesce(field, 'None') FOR field IN key_fields], '|')) AS event_key,
    run_id, fetched_at,
    item ->> '$.createdAtTxHash' AS tx_hash,
    item ->> '$.type' AS tx_type,
    item ->> '$.account' AS account,
    item ->> '$.poolId' AS pool_id,
    item ->> '$.tokenId' AS token_id,
    TRY_CAST(item ->> '$.blockchain.chainId' AS BIGINT) AS chain_id,
    item ->> '$.blockchain.name' AS chain_name,
    TRY_CAST(item ->> '$.currencyAmount' AS DECIMAL(38, 0)) AS currency_amount,
    TRY_CAST(item ->> '$.tokenAmount' AS DECIMAL(38, 0)) AS token_amount,
    TRY_CAST(item ->> '$.tokenPrice' AS DECIMAL(38, 0)) AS token_price,
    timezone('UTC', epoch_ms(if(sent > 1e11, sent, sent * 1000))) AS created_at
FROM (
    SELECT *, TRY_CAST(item ->> '$.createdAt' AS BIGINT) AS sent,
        item ->> ['createdAtTxHash', 'type', 'account', 'tokenId', 'tokenAmount', 'currencyAmount', 'createdAt']
            AS key_fields
    FROM response_items
    WHERE endpoint = 'fund_transactions'
)
WHERE tx_type IN ('SYNC_DEPOSIT', 'DEPOSIT_CLAIMED', 'DEPOSIT_REQUEST_EXECUTED',
                  'SYNC_REDEEM', 'REDEEM_CLAIMED', 'REDEEM_REQUEST_EXECUTED')
ORDER BY fetched_at, response_id, item_no
