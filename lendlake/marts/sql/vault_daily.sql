-- uses: vault_closes
SELECT day, fetched_at AS as_of, chain_id, lower(vault_address) AS vault_address, vault_version::INT AS vault_version,
    vault_name, symbol, listed, asset_symbol, total_assets_usd, 100 * apy AS apy, 100 * net_apy AS net_apy,
    100 * net_apy_excl_rewards AS net_apy_excl_rewards, 100 * fee AS fee_pct,
        100 * management_fee AS management_fee_pct,
    idle_assets_usd, share_price_usd, curator, curator_ids, curator_names
FROM vault_closes
