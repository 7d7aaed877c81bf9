-- uses: response_items
SELECT response_id, item_no, run_id, fetched_at, chain_id,
    if(is_v1, 1, 2) AS vault_version,
    item ->> '$.address' AS vault_address,
    item ->> '$.name' AS vault_name,
    item ->> '$.symbol' AS symbol,
    (item ->> '$.listed')::BOOLEAN AS listed,
    item ->> '$.asset.symbol' AS asset_symbol,
    item ->> '$.asset.address' AS asset_address,
    TRY_CAST(state ->> '$.totalAssetsUsd' AS DOUBLE) AS total_assets_usd,
    TRY_CAST(state ->> '$.apy' AS DOUBLE) AS apy,
    TRY_CAST(state ->> '$.netApy' AS DOUBLE) AS net_apy,
    TRY_CAST(state ->> '$.netApyExcludingRewards' AS DOUBLE) AS net_apy_excl_rewards,
    TRY_CAST(state ->> if(is_v1, '$.fee', '$.performanceFee') AS DOUBLE) AS fee,
    TRY_CAST(state ->> if(is_v1, '$.sharePriceUsd', '$.sharePrice') AS DOUBLE) AS share_price_usd,
    if(is_v1, NULL, TRY_CAST(item ->> '$.managementFee' AS DOUBLE)) AS management_fee,
    if(is_v1, NULL, TRY_CAST(item ->> '$.idleAssetsUsd' AS DOUBLE)) AS idle_assets_usd,
    state ->> if(is_v1, '$.curator', '$.curator.address') AS curator_address,
    [json_extract_string(curator, '$.id') FOR curator IN curators] AS curator_ids,
    [json_extract_string(curator, '$.name') FOR curator IN curators] AS curator_names,
    if(is_v1, to_timestamp(nullif(TRY_CAST(state ->> '$.timestamp' AS BIGINT), 0)), NULL) AS state_timestamp
FROM (
    SELECT *, endpoint = 'vaults_v1' AS is_v1,
        if(is_v1, json_extract(item, '$.state'), item) AS state,
        if(is_v1, json_extract(item, '$.state.curators[*]'), json_extract(item, '$.curators.items[*]')) AS curators
    FROM response_items
    WHERE endpoint IN ('vaults_v1', 'vaults_v2')
)
WHERE vault_address IS NOT NULL AND (is_sweep OR listed)
