-- uses: run_ledger, source_status
SELECT finding, subject,
    if(list_has_any(['fund', 'rwa.clusters', 'rwa/legacy'], [subject, owner]), 'warning', 'error') AS severity,
    detail, age_hours
FROM (
    SELECT 'failed_job' AS finding, job AS subject, split_part(job, '.', 1) AS owner, error_text[:160] AS detail
    FROM run_ledger
    WHERE run_id IN (SELECT max(run_id) FROM run_ledger GROUP BY job)
        AND status = 'error' AND started_at > TIMESTAMPTZ '2026-09-30 22:00:00+00'
    UNION ALL BY NAME
    SELECT 'stale_source' AS finding, product || '/' || source_id AS subject, product AS owner, last_status AS detail,
        (epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00') - epoch_us(last_seen_at)) / 3.6e9 AS age_hours
    FROM source_status
    WHERE last_status = 'broken' OR age_hours > expected_hours
    UNION ALL BY NAME
    SELECT 'no_build' AS finding, 'marts.build' AS subject
    WHERE NOT EXISTS (
        FROM run_ledger WHERE job = 'marts.build' AND status = 'ok'
            AND finished_at > TIMESTAMPTZ '2026-09-30 22:00:00+00'
    )
)
