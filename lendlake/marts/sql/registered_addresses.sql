-- The oldest registry entry of each kind, chain and address.
SELECT DISTINCT ON (kind, chain_id, address) kind, chain_id AS registered_chain_id, address, asset_class, issuer
FROM asset_registry
ORDER BY entry_id
