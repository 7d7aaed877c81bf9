-- uses: lending_data_tests, rwa_data_tests, pool_reserve_data_tests
-- uses: reserve_protocol_tvl_daily, fund_pool_daily, fund_protocol_tvl_daily, pool_dimension
WITH RECURSIVE models (model, upstream, n) AS (VALUES
    ('market_daily', NULL, (SELECT count(*) FROM market_daily)),
    ('vault_daily', NULL, (SELECT count(*) FROM vault_daily)),
    ('position_daily', NULL, (SELECT count(*) FROM position_daily)),
    ('lending_tvl_share_daily', NULL, (SELECT count(*) FROM lending_tvl_share_daily)),
    ('reserve_daily', NULL, (SELECT count(*) FROM reserve_daily)),
    ('reserve_protocol_tvl_daily', NULL, (SELECT count(*) FROM reserve_protocol_tvl_daily)),
    ('fund_token_daily', NULL, (SELECT count(*) FROM fund_token_daily)),
    ('fund_flows_daily', NULL, (SELECT count(*) FROM fund_flows_daily)),
    ('rwa_reserve_daily', NULL, (SELECT count(*) FROM rwa_reserve_daily)),
    ('cluster_vault_daily', NULL, (SELECT count(*) FROM cluster_vault_daily)),
    ('liquidation_facts', NULL, (SELECT count(*) FROM liquidation_facts)),
    ('pool_snapshots_normalized', NULL, (SELECT count(*) FROM pool_snapshots_normalized)),
    ('curator_daily', 'vault_daily', (SELECT count(*) FROM curator_daily)),
    ('market_health_daily', 'position_daily', (SELECT count(*) FROM market_health_daily)),
    ('reserve_market_daily', 'reserve_daily', (SELECT count(*) FROM reserve_market_daily)),
    ('fund_pool_daily', 'fund_token_daily', (SELECT count(*) FROM fund_pool_daily)),
    ('fund_protocol_tvl_daily', 'fund_token_daily', (SELECT count(*) FROM fund_protocol_tvl_daily)),
    ('rwa_asset_aum_daily', 'fund_token_daily', (SELECT count(*) FROM rwa_asset_aum_daily)),
    ('rwa_totals_daily', 'rwa_asset_aum_daily', (SELECT count(*) FROM rwa_totals_daily)),
    ('rwa_market_daily', 'market_daily', (SELECT count(*) FROM rwa_market_daily)),
    ('cluster_pair_daily', 'cluster_vault_daily', (SELECT count(*) FROM cluster_pair_daily)),
    ('pool_dimension', 'pool_snapshots_normalized', (SELECT count(*) FROM pool_dimension)),
    ('pool_daily', 'pool_snapshots_normalized', (SELECT count(*) FROM pool_daily)),
    ('pool_protocol_tvl_daily', 'pool_daily', (SELECT count(*) FROM pool_protocol_tvl_daily))
), tested AS (
    SELECT model, upstream, n, count(*) FILTER (failures > 0) AS failing, coalesce(sum(failures), 0)::BIGINT AS total,
        if(failing > 0, 'failed', 'passed') AS own_status
    FROM models
    LEFT JOIN (FROM lending_data_tests UNION ALL FROM rwa_data_tests UNION ALL FROM pool_reserve_data_tests)
        USING (model)
    GROUP BY model, upstream, n
), built (model, status) AS (
    SELECT model, own_status FROM tested WHERE upstream IS NULL
    UNION ALL
    SELECT tested.model, if(status = 'passed', own_status, 'skipped') FROM tested JOIN built ON upstream = built.model
)
SELECT model, status, if(status = 'skipped', NULL, n) AS candidate_rows,
    if(status = 'skipped', NULL, failing) AS failed_tests, if(status = 'skipped', NULL, total) AS failures,
    if(status = 'passed', n, 0) AS published_rows, if(bool_or(status = 'failed') OVER (), 'error', 'ok') AS build_status
FROM built JOIN tested USING (model)
