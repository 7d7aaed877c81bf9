-- uses: fund_token_daily, fund_flows_daily
WITH valued AS (
    FROM fund_token_daily WHERE supply IS NOT NULL AND price_usd IS NOT NULL
), spans AS (
    SELECT later.token_id, later.day, earlier.day AS previous_day, later.tvl_usd, earlier.tvl_usd AS previous_tvl_usd,
        (later.supply - earlier.supply) * later.price_usd AS issuance_usd,
        (later.price_usd - earlier.price_usd) * earlier.supply AS price_effect_usd,
        coalesce(sum(flow.net_flow_usd), 0) AS net_flow_usd, coalesce(sum(flow.transactions), 0)::BIGINT AS transactions
    FROM valued AS later
    ASOF JOIN valued AS earlier ON later.token_id = earlier.token_id AND later.day > earlier.day
    LEFT JOIN fund_flows_daily AS flow
        ON flow.token_id = later.token_id AND flow.day > earlier.day AND flow.day <= later.day
    GROUP BY ALL
)
SELECT *, issuance_usd - net_flow_usd AS unexplained_usd FROM spans
