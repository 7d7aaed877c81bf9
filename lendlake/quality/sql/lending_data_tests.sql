-- uses: market_daily, vault_daily, position_daily, market_health_daily, curator_daily, lending_tvl_share_daily
SELECT * FROM (VALUES
    ('market_daily', 'unique', 'key',
        (SELECT count(*) FROM (SELECT 1 FROM market_daily GROUP BY day, chain_id, market_id HAVING count(*) > 1))),
    ('market_daily', 'not_null', 'market_id',
        (SELECT count(*) FROM market_daily WHERE market_id IS NULL)),
    ('market_daily', 'range', 'lltv',
        (SELECT count(*) FROM market_daily WHERE lltv NOT BETWEEN 0 AND 1)),
    ('market_daily', 'range', 'utilization',
        (SELECT count(*) FROM market_daily WHERE listed AND utilization NOT BETWEEN 0 AND 100.5)),
    ('vault_daily', 'unique', 'key',
        (SELECT count(*) FROM (SELECT 1 FROM vault_daily GROUP BY day, chain_id, vault_address HAVING count(*) > 1))),
    ('vault_daily', 'not_null', 'vault_address',
        (SELECT count(*) FROM vault_daily WHERE vault_address IS NULL)),
    ('vault_daily', 'range', 'total_assets_usd',
        (SELECT count(*) FROM vault_daily WHERE listed AND total_assets_usd NOT BETWEEN 0 AND 5e10)),
    ('position_daily', 'unique', 'key',
        (SELECT count(*) FROM (SELECT 1 FROM position_daily
            GROUP BY day, chain_id, market_id, side, user_address HAVING count(*) > 1))),
    ('position_daily', 'not_null', 'user_address',
        (SELECT count(*) FROM position_daily WHERE user_address IS NULL)),
    ('position_daily', 'accepted_values', 'side',
        (SELECT count(*) FROM position_daily WHERE side NOT IN ('supply', 'borrow'))),
    ('position_daily', 'range', 'health_factor',
        (SELECT count(*) FROM position_daily WHERE health_factor < 0)),
    ('position_daily', 'range', 'share_of_market_pct',
        (SELECT count(*) FROM position_daily WHERE share_of_market_pct NOT BETWEEN 0 AND 100.5)),
    ('market_health_daily', 'unique', 'key',
        (SELECT count(*) FROM (SELECT 1 FROM market_health_daily
            GROUP BY day, chain_id, market_id HAVING count(*) > 1))),
    ('market_health_daily', 'range', 'borrow_coverage_pct',
        (SELECT count(*) FROM market_health_daily WHERE borrow_coverage_pct NOT BETWEEN 0 AND 100.5)),
    ('market_health_daily', 'range', 'top5_supply_share_pct',
        (SELECT count(*) FROM market_health_daily WHERE top5_supply_share_pct NOT BETWEEN 0 AND 100.5)),
    ('curator_daily', 'unique', 'key',
        (SELECT count(*) FROM (SELECT 1 FROM curator_daily GROUP BY day, curator HAVING count(*) > 1))),
    ('curator_daily', 'range', 'share_of_vault_tvl',
        (SELECT count(*) FROM curator_daily WHERE share_of_vault_tvl NOT BETWEEN 0 AND 1.0001)),
    ('lending_tvl_share_daily', 'unique', 'key',
        (SELECT count(*) FROM (SELECT 1 FROM lending_tvl_share_daily GROUP BY slug, chain, day HAVING count(*) > 1))),
    ('lending_tvl_share_daily', 'not_null', 'tvl_net_usd',
        (SELECT count(*) FROM lending_tvl_share_daily WHERE tvl_net_usd IS NULL)),
    ('lending_tvl_share_daily', 'range', 'tvl_net_usd',
        (SELECT count(*) FROM lending_tvl_share_daily WHERE tvl_net_usd NOT BETWEEN 0 AND 2e11))
) AS tests (model, test, column_name, failures)
