-- Each vault's last raw snapshot of the day.
SELECT DISTINCT ON (day, chain_id, lower(vault_address))
    *, timezone('UTC', fetched_at)::DATE AS day, coalesce(curator_names[1], 'UNATTRIBUTED') AS curator
FROM vault_snapshots
ORDER BY fetched_at DESC, snapshot_id DESC
