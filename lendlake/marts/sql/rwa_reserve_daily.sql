-- uses: legacy_closes, emode_ingest
WITH closes AS (
    SELECT DISTINCT ON (day, reserve)
        day, as_of, lower(entity) AS reserve, symbol, supplied_usd, borrowed_usd, supply_apy, borrow_apy, utilization,
            ltv,
        liquidation_threshold, oracle_price, nav
    FROM legacy_closes
    WHERE series = 'reserve'
    ORDER BY ts DESC, entity DESC
), members AS (
    SELECT * REPLACE (lower(reserve) AS reserve), timezone('UTC', fetched_at)::DATE AS day,
        list(symbol) FILTER (reserve_role = 'borrowable') OVER (PARTITION BY fetched_at, pool, category) AS borrowable
    FROM emode_ingest
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY day)
), best AS (
    SELECT DISTINCT ON (day, reserve)
        day, reserve, category AS emode_category, label AS emode_label, ltv_pct AS emode_ltv,
        liquidation_threshold_pct AS emode_liquidation_threshold, liquidation_bonus_pct AS emode_liquidation_bonus,
        array_to_string(list_sort(borrowable), ', ') AS emode_borrowable
    FROM members
    WHERE reserve_role = 'collateral'
    ORDER BY ltv_pct DESC, category, pool
)
SELECT * FROM closes LEFT JOIN best USING (day, reserve)
