-- uses: response_items, chain_states
WITH vaults AS (
    SELECT DISTINCT ON (run_id, chain_id, vault)
        run_id, chain_id, lower(item ->> '$.address') AS vault, endpoint = 'custody_vaults' AS in_custody, item
    FROM response_items
    WHERE endpoint IN ('vault_list', 'custody_vaults') AND vault IS NOT NULL
    ORDER BY in_custody DESC, response_id DESC, item_no DESC
), lookups AS (
    SELECT DISTINCT ON (run_id, endpoint, on_chain, id)
        run_id, endpoint, (item ->> '$.chainId')::BIGINT AS on_chain,
        if(endpoint = 'vault_labels', lower(item ->> '$.address'), item ->> '$.id') AS id,
        item ->> '$.name' AS name,
        item ->> '$.productId' AS product_id,
        (item ->> '$.isDeprecated') IS NOT DISTINCT FROM 'true' AS deprecated,
        (item ->> '$.entityId') NOT IN ('', '[]') AS has_entity,
        if(json_type(item, '$.entityId') = 'ARRAY', item ->> '$.entityId[0]', item ->> '$.entityId') AS entity_id
    FROM response_items
    WHERE endpoint IN ('vault_labels', 'products', 'entities')
    ORDER BY response_id DESC, item_no DESC
)
SELECT vaults.run_id, chain_id, vault,
    coalesce(item ->> '$.vaultType', 'evk') AS vault_type,
    lower(item ->> if(json_type(item, '$.asset') = 'OBJECT', '$.asset.address', '$.asset')) AS asset_address,
    item ->> '$.asset.symbol' AS asset_symbol,
    item ->> '$.asset.name' AS asset_name,
    CASE
        WHEN NOT in_custody THEN TRY_CAST(item ->> '$.totalSupplyUsd' AS DOUBLE)
        WHEN TRY_CAST(item ->> '$.totalAssets' AS DOUBLE) = 0 THEN 0
    END AS supply_usd,
    if(in_custody, 0, TRY_CAST(item ->> '$.totalBorrowsUsd' AS DOUBLE)) AS borrow_usd,
    label.product_id,
    if(label.deprecated OR product.deprecated, NULL, product.name) AS cluster_name,
    coalesce(entity.name, if(product.has_entity, product.entity_id, label.entity_id)) AS curator
FROM vaults
JOIN chain_states USING (run_id, chain_id)
LEFT JOIN lookups AS label
    ON label.endpoint = 'vault_labels' AND label.run_id = vaults.run_id AND label.on_chain = chain_id
        AND label.id = vault
LEFT JOIN lookups AS product
    ON product.endpoint = 'products' AND product.run_id = vaults.run_id AND product.on_chain = chain_id
    AND product.id = label.product_id
LEFT JOIN lookups AS entity
    ON entity.endpoint = 'entities' AND entity.run_id = vaults.run_id
    AND entity.id = if(product.has_entity, product.entity_id, label.entity_id)
WHERE served
