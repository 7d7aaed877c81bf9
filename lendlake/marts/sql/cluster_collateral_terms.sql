SELECT row_id, item_no, fetched_at, timezone('UTC', fetched_at)::DATE AS day, chain_id, lower(vault) AS borrow_vault,
    lower(terms.collateral_vault) AS collateral_vault, terms.borrow_ltv, terms.liquidation_ltv, terms.debt_backed_usd
FROM (SELECT *, unnest(collaterals) AS terms, generate_subscripts(collaterals, 1)::INT AS item_no FROM cluster_vaults)
WHERE terms.collateral_vault IS NOT NULL
