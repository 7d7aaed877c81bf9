-- uses: liquidation_facts
WITH marked AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY protocol, collateral_asset ORDER BY ts) AS pause
    FROM liquidation_facts
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY protocol, collateral_asset ORDER BY ts) AS number
    FROM marked
)
SELECT protocol, collateral_asset, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
    count(DISTINCT tx_digest) AS transactions, count(DISTINCT borrower) AS borrowers,
    count(DISTINCT liquidator) AS liquidators, sum(collateral_usd) AS collateral_usd, sum(debt_usd) AS debt_usd
FROM numbered
GROUP BY protocol, collateral_asset, number
