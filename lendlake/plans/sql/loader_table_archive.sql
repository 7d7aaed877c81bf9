-- uses: reserve_v3_ingest, reserve_v4_ingest, fund_token_ingest, position_sample_ingest, reserve_daily
WITH days AS (
    SELECT table_name, timezone('UTC', fetched_at)::DATE AS day, count(*) AS n
    FROM (
        SELECT 'api_responses' AS table_name, fetched_at FROM api_responses
        UNION ALL SELECT 'reserve_v3_ingest', fetched_at FROM reserve_v3_ingest
        UNION ALL SELECT 'reserve_v4_ingest', fetched_at FROM reserve_v4_ingest
        UNION ALL SELECT 'fund_token_ingest', fetched_at FROM fund_token_ingest
        UNION ALL SELECT 'position_sample_ingest', fetched_at FROM position_sample_ingest
    )
    GROUP BY ALL
), closes AS (
    SELECT 'reserve_' || version || '_ingest' AS table_name, day, count(*) AS closes, sum(supply_usd) AS supply
    FROM reserve_daily
    GROUP BY ALL
)
SELECT table_name, day, if(day < DATE '2026-09-30', n, 0) AS archived_rows, n - archived_rows AS hot_rows,
    if(table_name LIKE 'reserve%', coalesce(closes.closes, 0), NULL) AS rebuilt_closes, supply AS rebuilt_supply_usd
FROM days LEFT JOIN closes USING (table_name, day)
