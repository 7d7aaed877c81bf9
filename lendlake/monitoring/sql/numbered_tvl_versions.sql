-- Every TVL version with its place among its key's versions, and whether it differs from the one before.
SELECT slug, chain, tvl_date AS day, run_id, fetched_at, tvl_usd, borrowed_usd, row_number() OVER in_time AS place,
    tvl_usd IS DISTINCT FROM lag(tvl_usd) OVER in_time OR borrowed_usd IS DISTINCT FROM lag(borrowed_usd) OVER in_time
        AS differs
FROM tvl_versions
WINDOW in_time AS (PARTITION BY slug, chain, tvl_date ORDER BY fetched_at, run_id)
