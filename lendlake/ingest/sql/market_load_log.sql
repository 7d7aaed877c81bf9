-- uses: response_triage, market_ingest
WITH attempts AS (
    SELECT run_id, max(fetched_at) AS at_last, count(*) AS tries, count(*) FILTER (verdict <> 'good') AS misses,
        concat_ws(' ', 'no usable answer from markets', chain_id,
            if(page_no IS NULL, 'response ' || response_id, 'page ' || page_no)) AS page
    FROM api_responses
    JOIN response_triage USING (response_id, run_id, endpoint)
    LEFT JOIN api_requests USING (response_id)
    WHERE endpoint = 'markets'
    GROUP BY run_id, page
)
SELECT run_id, max(at_last) AS fetched_at, sum(tries)::BIGINT AS responses, sum(misses)::BIGINT AS rejected,
    count(*) AS pages, count(*) FILTER (misses = tries) AS failed_pages,
    coalesce(any_value(written), 0) AS rows_written,
    if(failed_pages > 0, 'error', 'ok') AS status,
    min(page) FILTER (misses = tries)
        || if(failed_pages > 1, ' (and ' || (failed_pages - 1) || ' more)', '') AS error_text
FROM attempts LEFT JOIN (SELECT run_id, count(*) AS written FROM market_ingest GROUP BY run_id) USING (run_id)
GROUP BY run_id
