-- uses: response_items, cluster_vault_ingest, cluster_open_interest
WITH accepted AS (
    SELECT run_id, chain_id, lower(subject) AS borrow_vault, item_no,
        lower(item ->> '$.collateral') AS collateral_vault,
        coalesce(TRY_CAST(item ->> '$.borrowLTV' AS DOUBLE), 0) / 10000 AS borrow_ltv,
        coalesce(TRY_CAST(item ->> '$.liquidationLTV' AS DOUBLE), 0) / 10000 AS liquidation_ltv
    FROM response_items
    WHERE endpoint = 'collaterals'
    QUALIFY response_id = min(response_id) OVER (PARTITION BY run_id, chain_id, borrow_vault)
)
SELECT accepted.*, debt_backed_usd
FROM accepted
SEMI JOIN (
    SELECT run_id, chain_id, vault AS borrow_vault FROM cluster_vault_ingest WHERE NOT discovered AND vault_type = 'evk'
) USING (run_id, chain_id, borrow_vault)
LEFT JOIN cluster_open_interest USING (run_id, chain_id, borrow_vault, collateral_vault)
WHERE accepted.collateral_vault IS NOT NULL AND NOT (borrow_ltv = 0 AND liquidation_ltv = 0)
