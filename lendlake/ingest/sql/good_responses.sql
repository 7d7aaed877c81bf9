-- uses: response_triage
SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body), hour(timezone('UTC', fetched_at)) = 0 AS is_sweep
FROM api_responses
WHERE response_id IN (SELECT response_id FROM response_triage WHERE verdict = 'good')
