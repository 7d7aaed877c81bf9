SELECT * REPLACE (lower(user_address) AS user_address), timezone('UTC', fetched_at)::DATE AS day,
    if(side = 'supply', supply_shares, borrow_shares) AS shares
FROM position_snapshots
