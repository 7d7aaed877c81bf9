WITH present AS (
    SELECT DISTINCT chain_id, market_id, timezone('UTC', fetched_at)::DATE AS day FROM market_snapshots
), gaps AS (
    SELECT chain_id, market_id, day + 1 AS gap_start,
        lead(day) OVER (PARTITION BY chain_id, market_id ORDER BY day) - 1 AS gap_end
    FROM present
)
SELECT *, (gap_end - gap_start + 1)::INT AS missing_days,
    (missing_days - (SELECT count(DISTINCT day) FROM present WHERE day BETWEEN gap_start AND gap_end))::INT
        AS outage_days
FROM gaps
WHERE gap_end >= gap_start
