WITH finishes AS (
    SELECT DISTINCT ON (run_id) run_id, logged_at AS finished_at, outcome, rows_written, error_text
    FROM run_events
    WHERE phase = 'finish'
    ORDER BY logged_at DESC, event_id DESC
), runs AS (
    SELECT DISTINCT ON (run_id) run_id, job, product, min(logged_at) OVER (PARTITION BY run_id) AS started_at
    FROM run_events
    ORDER BY event_id
)
SELECT * EXCLUDE (outcome),
    if(
        finished_at IS NULL, 'running',
        coalesce(MAP {'success': 'ok', 'failure': 'error', 'cancelled': 'skipped'}[outcome], outcome)
    ) AS status
FROM runs LEFT JOIN finishes USING (run_id)
