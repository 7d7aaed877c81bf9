SELECT response_id, run_id, endpoint,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN list_contains(json_keys(parsed), 'errors') THEN 'api_error'
        WHEN (endpoint IN ('reserve_list', 'reserve_symbol', 'token_supply') OR starts_with(endpoint, 'emode_'))
            AND (parsed ->> '$.result') IS NULL THEN 'no_result'
        ELSE 'good'
    END AS verdict
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM api_responses)
