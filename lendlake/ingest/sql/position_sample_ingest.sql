WITH states AS (
    SELECT DISTINCT ON (poll.fetched_at, chain_id, market_id)
        poll.fetched_at, chain_id, market_id, listed, supply_assets_usd
    FROM (SELECT DISTINCT fetched_at FROM position_snapshots) AS poll
    JOIN market_snapshots AS seen ON seen.fetched_at BETWEEN poll.fetched_at - INTERVAL 24 HOURS AND poll.fetched_at
    ORDER BY seen.fetched_at DESC, snapshot_id DESC
), chosen AS (
    SELECT * FROM states
    WHERE listed
    QUALIFY row_number() OVER (PARTITION BY fetched_at ORDER BY supply_assets_usd DESC, chain_id, market_id) <= 100
), holders AS (
    SELECT DISTINCT ON (fetched_at, chain_id, market_id, side, wallet) *, lower(user_address) AS wallet,
        CASE side WHEN 'supply' THEN supply_shares WHEN 'borrow' THEN borrow_shares END AS shares
    FROM position_snapshots SEMI JOIN chosen USING (fetched_at, chain_id, market_id)
    ORDER BY snapshot_id DESC
)
SELECT fetched_at, chain_id, market_id, side, wallet AS user_address,
    row_number() OVER (PARTITION BY fetched_at, chain_id, market_id, side ORDER BY shares DESC, wallet)::INT
        AS holder_rank,
    shares, supply_assets_usd, borrow_assets_usd, collateral_usd, health_factor, price_to_liquidation,
    market_supply_usd, market_borrow_usd
FROM holders
WHERE shares > 0
QUALIFY holder_rank <= if(side = 'supply', 20, 40)
