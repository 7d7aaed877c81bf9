-- uses: token_readings_valued
SELECT DISTINCT ON (day, token_id) * EXCLUDE (reading_id, kind, ts), ts AS as_of, kind AS basis
FROM token_readings_valued
ORDER BY kind = 'snapshot' DESC, ts DESC, reading_id DESC
