-- uses: closing_positions
WITH placed AS (
    SELECT *,
        CASE WHEN is_loan AND health_factor IS NOT NULL
            THEN len([cut FOR cut IN [1.05, 1.25, 1.5, 2] IF cut <= health_factor])
        END AS band,
        row_number() OVER (PARTITION BY day, chain_id, market_id, is_deposit ORDER BY shares DESC, user_address)
            AS place
    FROM closing_positions
), markets AS (
    SELECT day, fetched_at AS as_of, chain_id, market_id,
        max(market_supply_usd) AS market_supply_usd, max(market_borrow_usd) AS market_borrow_usd,
        count(*) FILTER (is_loan) AS borrowers_tracked,
        coalesce(sum(borrow_assets_usd) FILTER (is_loan), 0) AS borrow_tracked_usd,
        coalesce(sum(collateral_usd) FILTER (is_loan), 0) AS collateral_tracked_usd,
        coalesce(sum(collateral_usd) FILTER (band = 0), 0) AS hf_below_1_05_usd,
        coalesce(sum(collateral_usd) FILTER (band = 1), 0) AS hf_1_05_to_1_25_usd,
        coalesce(sum(collateral_usd) FILTER (band = 2), 0) AS hf_1_25_to_1_5_usd,
        coalesce(sum(collateral_usd) FILTER (band = 3), 0) AS hf_1_5_to_2_usd,
        coalesce(sum(collateral_usd) FILTER (band = 4), 0) AS hf_above_2_usd,
        min(health_factor) FILTER (is_loan) AS min_health_factor,
        count(*) FILTER (is_deposit) AS suppliers_tracked,
        coalesce(sum(supply_assets_usd) FILTER (is_deposit), 0) AS supply_tracked_usd,
        coalesce(sum(supply_assets_usd) FILTER (is_deposit AND place <= 5), 0) AS top5_usd
    FROM placed
    GROUP BY ALL
)
SELECT * EXCLUDE (top5_usd),
    if(market_borrow_usd > borrow_tracked_usd, 100 * borrow_tracked_usd / market_borrow_usd, 100)
        AS borrow_coverage_pct,
    if(market_supply_usd > supply_tracked_usd, 100 * supply_tracked_usd / market_supply_usd, 100)
        AS supply_coverage_pct,
    if(market_supply_usd > top5_usd, 100 * top5_usd / market_supply_usd, 100) AS top5_supply_share_pct
FROM markets
