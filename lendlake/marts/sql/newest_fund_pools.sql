-- Each fund pool's newest snapshot.
SELECT DISTINCT ON (pool_id) pool_id, pool_name, pool_decimals
FROM token_readings
WHERE kind = 'snapshot'
ORDER BY ts DESC, reading_id DESC
