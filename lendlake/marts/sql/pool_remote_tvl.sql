SELECT DISTINCT ON (protocol, day) lower(slug) AS protocol, tvl_date AS day, tvl_usd AS remote_tvl_usd, fetched_at
FROM tvl_versions
WHERE chain = 'pelagia'
ORDER BY fetched_at DESC, run_id DESC, slug DESC
