-- uses: vault_closes
SELECT *, tvl_usd / nullif(sum(tvl_usd) OVER (PARTITION BY day), 0) AS share_of_vault_tvl
FROM (
    SELECT day, curator, count(*) AS vaults, count(if(vault_version = 2, 1, NULL)) AS v2_vaults,
        count(DISTINCT chain_id) AS chains, sum(total_assets_usd) AS tvl_usd,
        sum(total_assets_usd * (coalesce(fee * apy, 0) + coalesce(management_fee, 0))) AS est_annual_fee_revenue_usd
    FROM vault_closes
    WHERE listed
    GROUP BY ALL
)
