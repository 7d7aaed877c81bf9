-- The rows of each day's last poll of the clusters.
SELECT * REPLACE (lower(vault) AS vault, lower(asset_address) AS asset_address),
    timezone('UTC', fetched_at)::DATE AS day
FROM cluster_vaults
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY day)
