-- uses: rwa_asset_aum_daily, rwa_market_daily, cluster_pair_daily
SELECT day, issuer, aum_usd, coalesce(in_markets, 0) AS market_debt_usd, coalesce(in_clusters, 0) AS cluster_debt_usd,
    if(aum_usd > 0, (market_debt_usd + cluster_debt_usd) / aum_usd, NULL) AS debt_to_aum
FROM (SELECT day, issuer, sum(aum_usd) AS aum_usd FROM rwa_asset_aum_daily WHERE is_stablecoin IS FALSE GROUP BY ALL)
FULL JOIN (SELECT day, issuer, sum(borrow_usd) AS in_markets FROM rwa_market_daily GROUP BY ALL) USING (day, issuer)
FULL JOIN (
    SELECT day, collateral_issuer AS issuer, sum(debt_backed_usd) AS in_clusters FROM cluster_pair_daily GROUP BY ALL
) USING (day, issuer)
WHERE issuer IS NOT NULL
