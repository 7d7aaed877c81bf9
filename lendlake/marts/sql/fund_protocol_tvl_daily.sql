-- uses: fund_token_daily, newest_tvl
SELECT day, sum(own) AS own_tvl_usd, sum(remote) AS remote_tvl_usd,
    if(sum(remote) > 0, sum(own) / sum(remote) - 1, NULL) AS divergence, max(as_of) AS as_of
FROM (
    SELECT day, tvl_usd AS own, as_of FROM fund_token_daily
    UNION ALL BY NAME
    SELECT day, tvl_net_usd AS remote FROM newest_tvl WHERE slug = 'fundaria'
)
GROUP BY day
