-- uses: last_cluster_polls, registered_addresses
SELECT row_id, day, fetched_at AS as_of, chain_id, vault, asset_address, asset_symbol, asset_class, issuer,
    cluster_name,
    curator, vault_role, supply_usd, borrow_usd, utilization, supply_apy, borrow_apy
FROM last_cluster_polls
LEFT JOIN registered_addresses ON kind = 'vault_asset' AND registered_chain_id = chain_id AND address = asset_address
