-- uses: investor_transactions_valued
SELECT *, coalesce(deposits_usd, 0) - coalesce(redemptions_usd, 0) AS net_flow_usd
FROM (
    SELECT day, token_id, symbol, pool_id, sum(if(direction = 'deposit', value_usd, NULL)) AS deposits_usd,
        sum(if(direction = 'deposit', NULL, value_usd)) AS redemptions_usd, count(*) AS transactions
    FROM investor_transactions_valued
    GROUP BY ALL
)
