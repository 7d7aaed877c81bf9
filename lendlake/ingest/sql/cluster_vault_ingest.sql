-- uses: cluster_vault_labels, cluster_open_interest
WITH vaults AS (
    SELECT *, EXISTS (
        SELECT 1 FROM asset_registry AS entry
        WHERE kind = 'vault_asset' AND entry.chain_id = labelled.chain_id AND address = asset_address
    ) AS seeded
    FROM cluster_vault_labels AS labelled
), active AS (
    SELECT * FROM vaults WHERE cluster_name <> ''
), reasons AS (
    SELECT *, seeded OR cluster_name ILIKE '%rwa%' OR EXISTS (
        SELECT 1 FROM cluster_open_interest AS edge JOIN active AS held USING (run_id, chain_id)
        WHERE held.vault = collateral_vault AND held.seeded
            AND edge.run_id = member.run_id AND edge.chain_id = member.chain_id AND borrow_vault = member.vault
    ) AS qualifies
    FROM active AS member
)
SELECT run_id, chain_id, vault, vault_role, vault_role = 'candidate' AS discovered, vault_type, asset_address,
    asset_symbol, supply_usd, borrow_usd, cluster_name, curator
FROM (
    SELECT *, if(seeded, 'collateral', 'borrowable') AS vault_role
    FROM reasons
    QUALIFY bool_or(qualifies) OVER (PARTITION BY run_id, chain_id, product_id)
    UNION ALL BY NAME
    SELECT *, 'candidate' AS vault_role
    FROM vaults
    WHERE NOT seeded AND supply_usd >= 1000 AND regexp_matches(asset_name, 'Tokenized|Treasury|T-Bill')
)
