SELECT DISTINCT ON (series, entity, day) *, timezone('UTC', ts)::DATE AS day, ts AS as_of
FROM legacy_history
ORDER BY ts DESC
