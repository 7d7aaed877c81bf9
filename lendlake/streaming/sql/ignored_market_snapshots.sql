WITH judged AS (
    SELECT *, max(day) OVER (ORDER BY snapshot_id) >= day + 4 AS ignored
    FROM (SELECT *, timezone('UTC', fetched_at)::DATE AS day FROM market_snapshots)
)
SELECT day, chain_id, market_id, count(*) FILTER (ignored) AS ignored_snapshots,
    count(*) FILTER (NOT ignored) AS accepted_snapshots, max(fetched_at) FILTER (ignored) AS ignored_as_of,
    max(fetched_at) FILTER (NOT ignored) AS accepted_as_of,
    last(ignored ORDER BY fetched_at, snapshot_id) AS needs_backfill
FROM judged
GROUP BY day, chain_id, market_id
HAVING ignored_snapshots > 0
