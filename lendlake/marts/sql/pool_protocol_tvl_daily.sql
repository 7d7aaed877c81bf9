-- uses: pool_daily, pool_remote_tvl
WITH own AS (
    SELECT protocol, day, sum(total_supply_usd) AS gross, sum(total_borrows_usd) AS debt, max(as_of) AS own_as_of
    FROM pool_daily
    WHERE is_lending_pool
    GROUP BY ALL
), sides AS (
    SELECT *, protocol IN ('kelpa', 'tidelend', 'orrin') AS summed
    FROM own FULL JOIN pool_remote_tvl USING (protocol, day)
)
SELECT protocol, day, if(summed, 'net', 'remote') AS method, if(summed, gross - debt, remote_tvl_usd) AS tvl_net_usd,
    if(summed, gross, NULL) AS tvl_gross_usd, if(summed, debt, NULL) AS borrows_usd, remote_tvl_usd,
    if(remote_tvl_usd > 0, (gross - debt - remote_tvl_usd) / remote_tvl_usd, NULL) AS divergence,
    coalesce(own_as_of, fetched_at) AS as_of
FROM sides
WHERE (summed OR protocol IN ('murexa', 'cisterna')) AND tvl_net_usd IS NOT NULL
