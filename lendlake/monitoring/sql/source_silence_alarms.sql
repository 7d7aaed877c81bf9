-- uses: response_triage
WITH watched AS (
    SELECT source_id, CASE source_id WHEN 'tvl_api' THEN 36 WHEN 'lend_positions' THEN 14 ELSE 3 END AS hours
    FROM unnest(['tvl_api', 'lend_positions', 'lend_api', 'reserve_v3_api', 'reserve_v4_api', 'fund_api', 'emode_rpc',
        'chain_rpc', 'cluster_api']) AS sources(source_id)
), answers AS (
    SELECT source_id, fetched_at FROM position_snapshots
    UNION SELECT source_id, fetched_at FROM api_responses JOIN response_triage USING (response_id) WHERE verdict = 'good'
), stretches AS (
    SELECT *, lead(fetched_at) OVER (PARTITION BY source_id ORDER BY fetched_at) AS cleared_at
    FROM answers WHERE fetched_at <= TIMESTAMPTZ '2026-10-01 00:00:00+00'
)
SELECT source_id, fetched_at AS last_answer_at, hours::DOUBLE AS expected_hours,
    fetched_at + to_hours(hours) AS raised_at, cleared_at,
    (epoch_us(coalesce(cleared_at, '2026-10-01 00:00:00+00')) - epoch_us(fetched_at)) / 3600e6 AS silent_hours,
    cleared_at IS NULL AS is_open
FROM watched LEFT JOIN stretches USING (source_id)
WHERE fetched_at IS NULL OR silent_hours > hours
