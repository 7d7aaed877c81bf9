-- Every element of each endpoint's main list.
-- uses: good_responses
SELECT * EXCLUDE (body, items), unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
FROM (
    SELECT *,
        CASE endpoint
            WHEN 'markets' THEN json_extract(body, '$.data.markets.items[*]')
            WHEN 'vaults_v1' THEN json_extract(body, '$.data.vaults.items[*]')
            WHEN 'vaults_v2' THEN json_extract(body, '$.data.vaultV2s.items[*]')
            WHEN 'curators' THEN json_extract(body, '$.data.curators.items[*]')
            WHEN 'reserves_v3' THEN json_extract(body, '$.data.markets[*]')
            WHEN 'reserves_v4' THEN json_extract(body, '$.data.reserves[*]')
            WHEN 'fund_pools' THEN json_extract(body, '$.data.pools.items[*]')
            WHEN 'fund_history' THEN json_extract(body, '$.data.tokenSnapshots.items[*]')
            WHEN 'fund_transactions' THEN json_extract(body, '$.data.investorTransactions.items[*]')
            ELSE json_extract(body, '$.data[*]')
        END AS items
    FROM good_responses
)
