WITH readings AS (
    SELECT DISTINCT ON (chain_id, lower(vault_address), fetched_at) chain_id, lower(vault_address) AS vault, fetched_at,
        {listed: listed, curator: coalesce(curator_names[1], 'UNATTRIBUTED'), fee: fee, other: management_fee} AS terms
    FROM vault_snapshots ORDER BY snapshot_id DESC
), compared AS (
    SELECT *, terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY chain_id, vault ORDER BY fetched_at) AS is_change
    FROM readings
), numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY chain_id, vault ORDER BY fetched_at)::INT AS version_no
    FROM compared
)
SELECT chain_id, vault AS vault_address, version_no, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY chain_id, vault ORDER BY version_no) AS valid_to,
    max(fetched_at) AS last_seen_at, count(*) AS readings, terms.listed AS listed, terms.curator AS curator,
    terms.fee * 100 AS fee_pct, terms.other * 100 AS management_fee_pct
FROM numbered
GROUP BY chain_id, vault, version_no, terms
