SELECT snapshot_id, fetched_at, timezone('UTC', fetched_at)::DATE AS day, lower(protocol) AS protocol, symbol,
    total_supply_usd, total_borrows_usd,
    coalesce(utilization, if(total_supply_usd > 0, 100 * total_borrows_usd / total_supply_usd, NULL)) AS utilization,
    ltv * pow(100, (ltv <= 1)::INT - (ltv > 100)::INT) AS ltv,
    liquidation_threshold * pow(100, (liquidation_threshold <= 1)::INT - (liquidation_threshold > 100)::INT)
        AS liquidation_threshold,
    NOT regexp_matches(symbol, '^(PSM-|V1-|V1PSM-|BKT-PSM-|BKT-SAVE-|BKT-SCOIN-|BKT-AF-|BKT-KRIYA-|SAVING-)')
        AS is_lending_pool
FROM pool_snapshots
