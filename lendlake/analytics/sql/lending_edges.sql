-- Each day's edges from a vault to the collateral that it accepts.
-- uses: last_cluster_polls
SELECT DISTINCT day, chain_id, vault, lower(terms.collateral_vault) AS collateral
FROM (SELECT *, unnest(collaterals) AS terms FROM last_cluster_polls)
WHERE collateral IS NOT NULL
