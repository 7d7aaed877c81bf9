-- Each holder's row in its market's last poll of the day.
-- uses: position_snapshots_normalized
SELECT DISTINCT ON (day, chain_id, market_id, side, user_address)
    *, side = 'borrow' AND borrow_assets_usd > 0 AS is_loan, side = 'supply' AND supply_assets_usd > 0 AS is_deposit
FROM position_snapshots_normalized
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY day, chain_id, market_id)
ORDER BY snapshot_id DESC
