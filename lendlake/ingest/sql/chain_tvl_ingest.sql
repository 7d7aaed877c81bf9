-- uses: good_responses
WITH series AS (
    SELECT response_id, run_id, fetched_at, subject AS slug, entry.key, json_extract(entry.value, '$.tvl[*]') AS list
    FROM good_responses, json_each(body, '$.chainTvls') AS entry
    WHERE endpoint = 'chain_tvl' AND subject IS NOT NULL
), points AS (
    SELECT * EXCLUDE (point), TRY_CAST(point ->> '$.date' AS BIGINT) AS seconds,
        TRY_CAST(point ->> '$.totalLiquidityUSD' AS DOUBLE) AS usd
    FROM (SELECT * EXCLUDE (list), unnest(list) AS point, generate_subscripts(list, 1) AS place FROM series)
), kept AS (
    SELECT *, lower(key) AS chain, timezone('UTC', to_timestamp(seconds))::DATE AS day,
        '(borrowed|staking|pool2|vesting|offers|treasury|doublecounted|liquidstaking)' AS side_total
    FROM points
    WHERE to_timestamp(seconds) >= fetched_at - INTERVAL 9600 HOURS
        AND NOT regexp_full_match(lower(key), side_total) AND NOT regexp_matches(key, '-' || side_total || '$')
    QUALIFY place < max(place) OVER (PARTITION BY response_id, key)
), borrowed AS (
    SELECT DISTINCT ON (response_id, key, seconds) response_id, key, seconds, usd FROM points ORDER BY place DESC
), versions AS (
    SELECT DISTINCT ON (slug, chain, day, run_id)
        slug, chain, day, run_id, fetched_at, kept.usd AS tvl_usd, borrowed.usd AS borrowed_usd
    FROM kept
    LEFT JOIN borrowed ON borrowed.response_id = kept.response_id AND borrowed.seconds = kept.seconds
        AND borrowed.key = kept.key || '-borrowed'
    ORDER BY kept.response_id, kept.key, place
)
SELECT * FROM versions
WINDOW in_time AS (PARTITION BY slug, chain, day ORDER BY fetched_at, run_id)
QUALIFY (tvl_usd, borrowed_usd) IS DISTINCT FROM lag((tvl_usd, borrowed_usd)) OVER in_time
