-- uses: vault_daily
WITH priced AS (
    FROM vault_daily WHERE share_price_usd > 0
), spans AS (
    SELECT later.day, chain_id, vault_address, window_days, earlier.day AS start_day, later.curator, later.listed,
        100 * (pow(later.share_price_usd / earlier.share_price_usd,
            365 / ((epoch_us(later.as_of) - epoch_us(earlier.as_of)) / 86400e6)) - 1) AS yearly
    FROM (SELECT *, unnest([7, 30]) AS window_days FROM priced) AS later
    JOIN priced AS earlier USING (chain_id, vault_address)
    WHERE earlier.day <= later.day - window_days
    QUALIFY earlier.day = max(earlier.day) OVER (PARTITION BY later.day, chain_id, vault_address, window_days)
)
SELECT spans.* EXCLUDE (yearly), if(isfinite(yearly), yearly, NULL) AS realized_apy,
    avg(net_apy_excl_rewards) AS reported_apy, count(net_apy_excl_rewards) AS reported_days
FROM spans JOIN vault_daily AS closes USING (chain_id, vault_address)
WHERE closes.day > start_day AND closes.day <= spans.day
GROUP BY ALL
