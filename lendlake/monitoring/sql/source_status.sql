SELECT DISTINCT ON (product, source_id)
    product, source_id, expected_hours, logged_at AS last_seen_at,
    if(outcome IN ('ok', 'success'), 'ok', 'broken') AS last_status
FROM run_events
WHERE phase = 'finish' AND product IS NOT NULL AND source_id IS NOT NULL
ORDER BY logged_at DESC, event_id DESC
