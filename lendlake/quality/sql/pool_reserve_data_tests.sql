-- uses: pool_snapshots_normalized, pool_daily, pool_protocol_tvl_daily, liquidation_facts
-- uses: reserve_daily, reserve_market_daily, fund_token_daily, fund_flows_daily
SELECT * FROM (VALUES
    ('pool_snapshots_normalized', 'accepted_values', 'protocol',
        (SELECT count(*) FROM pool_snapshots_normalized
            WHERE protocol NOT IN ('kelpa', 'tidelend', 'orrin', 'murexa', 'cisterna'))),
    ('pool_daily', 'not_null', 'total_supply_usd',
        (SELECT count(*) FROM pool_daily WHERE is_lending_pool AND total_supply_usd IS NULL)),
    ('pool_daily', 'range', 'utilization',
        (SELECT count(*) FROM pool_daily WHERE is_lending_pool AND utilization NOT BETWEEN 0 AND 100.5)),
    ('pool_daily', 'range', 'ltv',
        (SELECT count(*) FROM pool_daily WHERE ltv NOT BETWEEN 0 AND 100)),
    ('pool_protocol_tvl_daily', 'range', 'tvl_net_usd',
        (SELECT count(*) FROM pool_protocol_tvl_daily WHERE tvl_net_usd NOT BETWEEN 0 AND 1e11)),
    ('liquidation_facts', 'unique', 'key',
        (SELECT count(*) FROM (SELECT 1 FROM liquidation_facts GROUP BY event_id HAVING count(*) > 1))),
    ('liquidation_facts', 'range', 'collateral_usd',
        (SELECT count(*) FROM liquidation_facts WHERE collateral_usd NOT BETWEEN 0 AND 1e9)),
    ('reserve_daily', 'range', 'supply_usd',
        (SELECT count(*) FROM reserve_daily WHERE supply_usd NOT BETWEEN 0 AND 1e11)),
    ('reserve_daily', 'range', 'utilization',
        (SELECT count(*) FROM reserve_daily WHERE utilization NOT BETWEEN 0 AND 100.5)),
    ('reserve_daily', 'range', 'supply_apy',
        (SELECT count(*) FROM reserve_daily WHERE supply_apy NOT BETWEEN 0 AND 500)),
    ('reserve_market_daily', 'unique', 'key',
        (SELECT count(*) FROM (SELECT 1 FROM reserve_market_daily
            GROUP BY day, version, chain_id, market_key HAVING count(*) > 1))),
    ('reserve_market_daily', 'not_null', 'supply_usd',
        (SELECT count(*) FROM reserve_market_daily WHERE supply_usd IS NULL)),
    ('fund_token_daily', 'range', 'tvl_usd',
        (SELECT count(*) FROM fund_token_daily WHERE tvl_usd NOT BETWEEN 0 AND 2e10)),
    ('fund_flows_daily', 'unique', 'key',
        (SELECT count(*) FROM (SELECT 1 FROM fund_flows_daily GROUP BY day, token_id HAVING count(*) > 1)))
) AS tests (model, test, column_name, failures)
