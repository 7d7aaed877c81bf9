-- Each fund token's newest snapshot.
SELECT DISTINCT ON (token_id) token_id, pool_id, symbol, decimals
FROM token_readings
WHERE kind = 'snapshot'
ORDER BY ts DESC, reading_id DESC
