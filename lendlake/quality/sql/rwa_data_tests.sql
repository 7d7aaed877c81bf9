-- uses: rwa_totals_daily, rwa_reserve_daily, rwa_market_daily, rwa_asset_aum_daily
-- uses: cluster_vault_daily, cluster_pair_daily
SELECT * FROM (VALUES
    ('rwa_totals_daily', 'not_null', 'total_aum_usd',
        (SELECT count(*) FROM rwa_totals_daily WHERE total_aum_usd IS NULL)),
    ('rwa_totals_daily', 'range', 'rwa_aum_usd',
        (SELECT count(*) FROM rwa_totals_daily WHERE rwa_aum_usd NOT BETWEEN 5e8 AND 2e10)),
    ('rwa_reserve_daily', 'range', 'supplied_usd',
        (SELECT count(*) FROM rwa_reserve_daily WHERE supplied_usd NOT BETWEEN 0 AND 5e9)),
    ('rwa_reserve_daily', 'range', 'utilization',
        (SELECT count(*) FROM rwa_reserve_daily WHERE utilization NOT BETWEEN 0 AND 100.5)),
    ('rwa_reserve_daily', 'range', 'emode_ltv',
        (SELECT count(*) FROM rwa_reserve_daily WHERE emode_ltv NOT BETWEEN 0 AND 100)),
    ('rwa_market_daily', 'range', 'utilization',
        (SELECT count(*) FROM rwa_market_daily WHERE listed AND utilization NOT BETWEEN 0 AND 1.05)),
    ('rwa_market_daily', 'range', 'borrow_usd',
        (SELECT count(*) FROM rwa_market_daily WHERE borrow_usd NOT BETWEEN 0 AND 5e9)),
    ('rwa_market_daily', 'range', 'collateral_usd',
        (SELECT count(*) FROM rwa_market_daily WHERE collateral_usd NOT BETWEEN 0 AND 5e9)),
    ('rwa_asset_aum_daily', 'range', 'aum_usd',
        (SELECT count(*) FROM rwa_asset_aum_daily WHERE aum_usd NOT BETWEEN 0 AND 5e11)),
    ('cluster_vault_daily', 'unique', 'key',
        (SELECT count(*) FROM (SELECT 1 FROM cluster_vault_daily GROUP BY day, chain_id, vault HAVING count(*) > 1))),
    ('cluster_vault_daily', 'accepted_values', 'vault_role',
        (SELECT count(*) FROM cluster_vault_daily WHERE vault_role NOT IN ('collateral', 'borrowable', 'candidate'))),
    ('cluster_vault_daily', 'range', 'supply_usd',
        (SELECT count(*) FROM cluster_vault_daily WHERE supply_usd NOT BETWEEN 0 AND 5e9)),
    ('cluster_vault_daily', 'not_null', 'asset_class',
        (SELECT count(*) FROM cluster_vault_daily WHERE vault_role = 'collateral' AND asset_class IS NULL)),
    ('cluster_pair_daily', 'unique', 'key',
        (SELECT count(*) FROM (SELECT 1 FROM cluster_pair_daily
            GROUP BY day, chain_id, borrow_vault, collateral_vault HAVING count(*) > 1))),
    ('cluster_pair_daily', 'range', 'liquidation_ltv',
        (SELECT count(*) FROM cluster_pair_daily WHERE liquidation_ltv NOT BETWEEN 0 AND 1)),
    ('cluster_pair_daily', 'range', 'debt_backed_usd',
        (SELECT count(*) FROM cluster_pair_daily WHERE debt_backed_usd < 0))
) AS tests (model, test, column_name, failures)
