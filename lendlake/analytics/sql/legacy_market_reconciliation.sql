-- uses: legacy_closes, market_daily
WITH legacy AS (
    SELECT day, entity AS market_id, ts AS legacy_as_of, borrowed_usd AS legacy_borrow_usd,
        collateral_usd AS legacy_collateral_usd
    FROM legacy_closes
    WHERE series = 'market'
), platform AS (
    SELECT DISTINCT ON (day, market_id) day, market_id, chain_id, as_of AS platform_as_of,
        borrow_assets_usd AS platform_borrow_usd, collateral_assets_usd AS platform_collateral_usd
    FROM market_daily SEMI JOIN legacy USING (market_id)
    ORDER BY chain_id
)
SELECT *,
    CASE WHEN chain_id IS NULL THEN 'legacy_only' WHEN legacy_as_of IS NULL THEN 'platform_only' ELSE 'both' END
        AS presence,
    if(legacy_borrow_usd > 0, (platform_borrow_usd - legacy_borrow_usd) / legacy_borrow_usd, NULL) AS borrow_divergence,
    if(legacy_collateral_usd > 0, (platform_collateral_usd - legacy_collateral_usd) / legacy_collateral_usd, NULL)
        AS collateral_divergence
FROM legacy FULL JOIN platform USING (day, market_id)
