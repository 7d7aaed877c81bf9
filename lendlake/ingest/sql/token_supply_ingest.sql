-- uses: good_responses
WITH reads AS (
    SELECT DISTINCT ON (run_id, entry_id) run_id, fetched_at, deployment.*, body, body ->> '$.result' AS result
    FROM asset_registry AS deployment
    JOIN good_responses AS response ON response.chain_id = deployment.chain_id AND subject = address
    WHERE kind = 'deployment' AND endpoint = 'token_supply'
    ORDER BY response_id
), decoded AS (
    SELECT *,
        CASE WHEN regexp_full_match(result, '0x[0-9a-fA-F]+') THEN
            list_sum([('0x' || result[-place])::INT * pow(16, place - 1) FOR place IN range(1, length(result) - 1)])
        END AS base_units,
        coalesce(
            if(base_units < 1e38, base_units / pow(10, decimals), NULL),
            TRY_CAST(body ->> '$.result.value.uiAmountString' AS DOUBLE)
        ) AS total_supply
    FROM reads
)
SELECT run_id, entry_id, max(fetched_at) OVER run AS fetched_at, ticker, chain_id, address, total_supply
FROM decoded
WINDOW run AS (PARTITION BY run_id)
QUALIFY count(total_supply) OVER run = (SELECT count(*) FROM asset_registry WHERE kind = 'deployment')
