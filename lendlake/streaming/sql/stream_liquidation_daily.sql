-- uses: liquidation_facts
SELECT day, protocol, count(*) FILTER (timely) AS events, count(*) FILTER (NOT timely) AS late_events,
    coalesce(sum(collateral_usd) FILTER (timely), 0) AS collateral_usd,
    coalesce(sum(debt_usd) FILTER (timely), 0) AS debt_usd
FROM (SELECT *, timezone('UTC', as_of)::DATE - day <= 3 AS timely FROM liquidation_facts)
GROUP BY ALL
