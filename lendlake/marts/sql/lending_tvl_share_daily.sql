-- uses: newest_tvl
SELECT * EXCLUDE (as_of),
    tvl_net_usd / nullif(sum(tvl_net_usd) OVER (PARTITION BY chain, day), 0) AS share_of_tracked_lending
FROM newest_tvl
WHERE slug IN ('isolane', 'pondera-v2', 'pondera-v3', 'brasklend', 'accrua-v2', 'accrua-v3', 'rivulo', 'lattix',
               'duskmere', 'halvane', 'tessary-v1', 'tessary-v2')
