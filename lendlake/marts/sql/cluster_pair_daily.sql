-- uses: cluster_vault_daily
SELECT lender.row_id, item_no, lender.day, lender.as_of, lender.chain_id, lender.cluster_name, lender.curator,
    lender.vault AS borrow_vault, lender.asset_symbol AS borrow_symbol, lender.asset_class AS borrow_class,
    lower(terms.collateral_vault) AS collateral_vault, terms.borrow_ltv, terms.liquidation_ltv,
    coalesce(terms.debt_backed_usd, 0) AS debt_backed_usd,
    held.asset_symbol AS collateral_symbol, held.asset_class AS collateral_class, held.issuer AS collateral_issuer,
    held.supply_usd AS collateral_vault_supply_usd
FROM cluster_vault_daily AS lender
JOIN (
    SELECT row_id, unnest(collaterals) AS terms, generate_subscripts(collaterals, 1)::INT AS item_no FROM cluster_vaults
) USING (row_id)
LEFT JOIN (SELECT DISTINCT ON (day, chain_id, vault) * FROM cluster_vault_daily ORDER BY row_id) AS held
    ON held.day = lender.day AND held.chain_id = lender.chain_id AND held.vault = lower(terms.collateral_vault)
WHERE terms.collateral_vault IS NOT NULL AND coalesce(lender.asset_class, held.asset_class) IS NOT NULL
