-- uses: liquidation_facts
SELECT *, seized_usd / nullif(sum(seized_usd) OVER (PARTITION BY protocol), 0) AS share_of_seized
FROM (
    SELECT protocol, liquidator, count(*) AS events, count(DISTINCT borrower) AS borrowers,
        sum(coalesce(collateral_usd, 0)) AS seized_usd, sum(gross_margin_usd - coalesce(gas_usd, 0)) AS net_margin_usd,
        min(ts) AS first_at, max(ts) AS last_at
    FROM liquidation_facts
    WHERE liquidator IS NOT NULL
    GROUP BY ALL
)
