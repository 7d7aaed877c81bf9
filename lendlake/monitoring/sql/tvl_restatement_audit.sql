-- uses: numbered_tvl_versions
SELECT *, if(first_tvl_usd > 0, (latest_tvl_usd - first_tvl_usd) / first_tvl_usd, NULL) AS revision
FROM (
    SELECT slug, chain, day, count(*) AS versions, count(*) FILTER (place > 1 AND differs) AS restatements,
        first(tvl_usd ORDER BY place) AS first_tvl_usd, last(tvl_usd ORDER BY place) AS latest_tvl_usd,
        max(fetched_at) FILTER (differs) AS last_restated_at
    FROM numbered_tvl_versions
    GROUP BY ALL
)
WHERE restatements > 0
