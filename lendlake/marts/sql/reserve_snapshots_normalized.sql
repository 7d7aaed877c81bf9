-- uses: reserve_v3_ingest, reserve_v4_ingest
SELECT * EXCLUDE (market_address)
    REPLACE (
        100 * supply_apy AS supply_apy, 100 * liquidation_threshold AS liquidation_threshold,
        100 * borrow_apy AS borrow_apy, 100 * utilization AS utilization
    ),
    market_address AS market_key, timezone('UTC', fetched_at)::DATE AS day
FROM (FROM reserve_v3_ingest UNION ALL BY NAME FROM reserve_v4_ingest WHERE market_address IS NOT NULL)
WHERE underlying_address <> ''
