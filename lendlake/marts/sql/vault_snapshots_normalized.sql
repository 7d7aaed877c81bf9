SELECT * EXCLUDE (fee, management_fee, payload)
    REPLACE (
        lower(vault_address) AS vault_address, lower(asset_address) AS asset_address,
        lower(curator_address) AS curator_address, vault_version::INT AS vault_version, 100 * apy AS apy,
        100 * net_apy AS net_apy, 100 * net_apy_excl_rewards AS net_apy_excl_rewards
    ),
    100 * fee AS fee_pct, 100 * management_fee AS management_fee_pct, timezone('UTC', fetched_at)::DATE AS day,
    coalesce(curator_names[1], 'UNATTRIBUTED') AS curator
FROM vault_snapshots
