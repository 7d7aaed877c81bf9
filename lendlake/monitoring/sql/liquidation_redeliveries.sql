SELECT event_id, count(*) AS deliveries, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    count(DISTINCT ts) > 1 AS retimed, count(DISTINCT (collateral_usd, debt_usd)) > 1 AS repriced
FROM liquidation_events
GROUP BY event_id
HAVING deliveries > 1 AND last_fetched_at >= TIMESTAMPTZ '2026-09-27 00:00:00+00'
