-- uses: legacy_closes, token_supply_ingest
SELECT day, ticker, sum(total_supply) AS supply, count(*) AS chains, fetched_at AS as_of
FROM (
    SELECT *
    FROM (SELECT DISTINCT day FROM legacy_closes WHERE series = 'aum')
    JOIN token_supply_ingest ON timezone('UTC', fetched_at)::DATE <= day
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY day)
)
GROUP BY ALL
