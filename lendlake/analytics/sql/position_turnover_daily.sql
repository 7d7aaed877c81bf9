-- uses: closing_positions
WITH steps AS (
    SELECT *, lag(day) OVER (PARTITION BY chain_id, market_id ORDER BY day) AS previous_day
    FROM (SELECT DISTINCT day, chain_id, market_id FROM closing_positions)
), holders AS (
    SELECT steps.*, side, user_address,
        max(shares) FILTER (held.day = steps.day) AS holds, max(shares) FILTER (held.day = previous_day) AS had
    FROM steps
    LEFT JOIN closing_positions AS held
        ON held.chain_id = steps.chain_id AND held.market_id = steps.market_id AND held.day IN (steps.day, previous_day)
        AND shares > 0 AND side IN ('supply', 'borrow')
    WHERE previous_day IS NOT NULL
    GROUP BY ALL
)
SELECT day, chain_id, market_id, previous_day,
    count(holds) FILTER (had IS NULL) AS entered, count(had) FILTER (holds IS NULL) AS exited,
    count(*) FILTER (holds > had) AS increased, count(*) FILTER (holds < had) AS decreased,
    count(*) FILTER (holds = had) AS unchanged
FROM holders
GROUP BY ALL
