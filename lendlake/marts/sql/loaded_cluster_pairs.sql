-- uses: response_items, cluster_vault_ingest, cluster_collateral_ingest, registered_addresses
WITH pages AS (
    SELECT DISTINCT ON (run_id, chain_id, vault) run_id, chain_id, lower(item ->> '$.address') AS vault, fetched_at
    FROM response_items
    WHERE endpoint IN ('vault_list', 'custody_vaults')
    ORDER BY endpoint = 'custody_vaults' DESC, response_id DESC, item_no DESC
), vaults AS (
    SELECT DISTINCT timezone('UTC', fetched_at)::DATE AS day, run_id, chain_id, vault, cluster_name, asset_class, issuer
    FROM cluster_vault_ingest
    JOIN pages USING (run_id, chain_id, vault)
    LEFT JOIN registered_addresses
        ON kind = 'vault_asset' AND registered_chain_id = chain_id AND address = asset_address
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY day)
)
SELECT lender.day, pair.* EXCLUDE (run_id, item_no) REPLACE (coalesce(debt_backed_usd, 0) AS debt_backed_usd),
    lender.cluster_name, lender.asset_class AS borrow_class, held.asset_class AS collateral_class,
    held.issuer AS collateral_issuer
FROM cluster_collateral_ingest AS pair
JOIN vaults AS lender ON (lender.run_id, lender.chain_id, lender.vault) = (pair.run_id, pair.chain_id, borrow_vault)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (run_id, cluster_name) FROM vaults) AS held
    ON (held.day, held.chain_id, held.vault) = (lender.day, pair.chain_id, collateral_vault)
WHERE coalesce(lender.asset_class, held.asset_class) IS NOT NULL
