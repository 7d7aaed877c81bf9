-- uses: response_items
SELECT DISTINCT ON (token_id, ts)
    subject AS token_id,
    timezone('UTC', epoch_ms(if(sent > 1e11, sent, sent * 1000))) AS ts,
    TRY_CAST(item ->> '$.totalIssuance' AS DECIMAL(38, 0)) AS total_issuance,
    TRY_CAST(item ->> '$.tokenPrice' AS DECIMAL(38, 0)) AS token_price,
    fetched_at, run_id
FROM (SELECT *, TRY_CAST(item ->> '$.timestamp' AS BIGINT) AS sent FROM response_items)
WHERE endpoint = 'fund_history' AND subject IS NOT NULL AND sent IS NOT NULL
ORDER BY fetched_at, response_id, item_no
