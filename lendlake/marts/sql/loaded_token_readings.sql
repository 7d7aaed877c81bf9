-- uses: fund_token_ingest, fund_pool_ingest, fund_history_ingest
SELECT token.* EXCLUDE (response_id, pool_no, token_no, instance_count), 'snapshot' AS kind, token.fetched_at AS ts,
    pool_name, pool.decimals AS pool_decimals
FROM fund_token_ingest AS token JOIN fund_pool_ingest AS pool USING (response_id, pool_no)
UNION ALL BY NAME
SELECT *, 'api_history' AS kind FROM fund_history_ingest
