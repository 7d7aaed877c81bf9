-- uses: registered_assets, legacy_closes, supply_asof_daily, fund_token_daily
WITH navs AS (
    SELECT DISTINCT ON (day, ticker) timezone('UTC', ts)::DATE AS day, symbol AS ticker, nav
    FROM legacy_history
    WHERE series = 'reserve' AND nav > 0
    ORDER BY ts DESC, entity DESC
), figures AS (
    SELECT 1 AS choice, day, as_of, asset_id, supply * nav AS aum_usd, 'chain_rpc_x_nav' AS aum_source, chains
    FROM supply_asof_daily JOIN navs USING (day, ticker) JOIN registered_assets USING (ticker)
    UNION ALL BY NAME
    SELECT 2 AS choice, day, as_of, asset_id, tvl_usd AS aum_usd, 'fund_api' AS aum_source, token_id
    FROM fund_token_daily JOIN registered_assets ON symbol = ticker
    WHERE symbol IN ('HTBIL', 'HCLOA')
    UNION ALL BY NAME
    SELECT 3 AS choice, day, as_of, entity AS asset_id, aum AS aum_usd, aum_source
    FROM legacy_closes
    WHERE series = 'aum'
)
SELECT DISTINCT ON (day, asset_id)
    day, as_of, asset_id, ticker, asset_name, issuer, aum_usd, aum_source, asset_class, is_stablecoin,
    if(choice < 3, 'all_chains', if(aum_scope = 'issuer_api', 'issuer_api', 'home_chain')) AS aum_scope, chains
FROM figures LEFT JOIN registered_assets USING (asset_id)
ORDER BY choice, token_id
