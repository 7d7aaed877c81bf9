-- uses: fund_token_daily, newest_fund_pools
SELECT day, pool_id, pool_name, count(*) AS tokens, sum(tvl_usd) AS tvl_usd, max(as_of) AS as_of
FROM fund_token_daily LEFT JOIN newest_fund_pools USING (pool_id)
GROUP BY ALL
