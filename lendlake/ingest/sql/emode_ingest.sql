-- uses: good_responses
WITH results AS (
    SELECT DISTINCT ON (run_id, endpoint, subject, category)
        run_id, fetched_at, endpoint, subject, category, regexp_extract_all((body ->> '$.result')[3:], '.{64}') AS words
    FROM good_responses
    ORDER BY response_id
), calls AS (
    SELECT *, [TRY_CAST('0x0' || ltrim(word, '0') AS BIGINT) FOR word IN words] AS numbers,
        CASE WHEN endpoint IN ('reserve_symbol', 'emode_label')
            THEN regexp_extract_all(coalesce(array_to_string(words[3:], ''), ''), '..')[:numbers[2]]
        END AS bytes,
        -- DuckDB turns bad bytes into question marks, so real ones pass through as byte 1.
        unhex(coalesce(array_to_string([if(byte = '3f', '01', byte) FOR byte IN bytes], ''), '')) AS masked,
        if(bytes IS NULL, NULL, translate(decode(masked, 'replace'), '?' || chr(1), chr(65533) || '?')) AS text
    FROM results
), reserves AS (
    SELECT listed.*, named.text AS symbol
    FROM (
        SELECT run_id, fetched_at, subject AS pool, place::INT AS reserve_no, '0x' || words[place + 3][25:] AS reserve
        FROM calls, unnest(range(if(endpoint = 'reserve_list', numbers[2], 0))) AS places (place)
    ) AS listed
    LEFT JOIN calls AS named ON (named.run_id, named.subject, named.endpoint) = (listed.run_id, reserve,
        'reserve_symbol')
), categories AS (
    SELECT run_id, subject AS pool, category, named.text AS label, config.numbers AS terms,
        min(category) FILTER (config.numbers[1:2] = [0, 0] AND named.text = '') OVER (PARTITION BY run_id, subject)
            AS ending
    FROM calls AS config JOIN calls AS named USING (run_id, subject, category)
    WHERE config.endpoint = 'emode_config' AND named.endpoint = 'emode_label' AND category >= 1
), bitmaps AS (
    SELECT categories.*, replace(endpoint, 'emode_', '') AS reserve_role, unhex(words[1])::BIT AS bits
    FROM categories JOIN calls ON (calls.run_id, subject, calls.category) = (categories.run_id, pool,
        categories.category)
    WHERE endpoint IN ('emode_collateral', 'emode_borrowable') AND categories.category < ending
    QUALIFY count(*) OVER (PARTITION BY categories.run_id, pool) = 2 * (ending - 1)
)
SELECT run_id, fetched_at, pool, category, label, terms[1] / 100 AS ltv_pct,
    terms[2] / 100 AS liquidation_threshold_pct,
    (nullif(terms[3], 0) - 10000) / 100 AS liquidation_bonus_pct, reserve_no, reserve, symbol, reserve_role
FROM bitmaps
JOIN (SELECT * FROM reserves QUALIFY bool_and(symbol IS NOT NULL) OVER (PARTITION BY run_id, pool)) USING (run_id, pool)
WHERE get_bit(bits, 255 - reserve_no) = 1
