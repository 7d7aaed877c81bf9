-- uses: good_responses
SELECT DISTINCT ON (run_id, chain_id, borrow_vault, collateral_vault)
    run_id, chain_id, lower(vault.key) AS borrow_vault, lower(edge.key) AS collateral_vault,
    TRY_CAST(edge.value ->> '$' AS DOUBLE) AS debt_backed_usd
FROM (SELECT * FROM good_responses WHERE endpoint = 'open_interest' AND chain_id IS NOT NULL),
    json_each(body, '$.data') AS vault,
    json_each(vault.value) AS edge
WHERE edge.key IS NOT NULL
ORDER BY response_id DESC, vault.id DESC, edge.id DESC
