-- uses: legacy_closes, rwa_asset_aum_daily
SELECT DISTINCT ON (day)
    day, as_of, if(rwa_assets > 0, restated, rwa_aum) AS rwa_aum_usd, stablecoin_aum AS stablecoin_aum_usd,
    aum AS total_aum_usd, supplied_usd, nullif(holders, 0) AS holders, active_addresses, actions, issuers, rwa_assets,
    rwa_issuers
FROM legacy_closes
LEFT JOIN (
    SELECT day, sum(aum_usd) AS restated, count(*) AS rwa_assets, count(DISTINCT issuer) AS rwa_issuers
    FROM rwa_asset_aum_daily
    WHERE is_stablecoin IS FALSE
    GROUP BY day
) USING (day)
WHERE series = 'totals'
ORDER BY ts DESC, entity DESC
