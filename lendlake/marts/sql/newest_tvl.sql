-- The newest version of every third-party TVL figure.
SELECT DISTINCT ON (slug, chain, tvl_date)
    slug, chain, tvl_date AS day, tvl_usd AS tvl_net_usd, coalesce(tvl_usd + borrowed_usd, tvl_usd) AS tvl_gross_usd,
    borrowed_usd, fetched_at AS as_of
FROM tvl_versions
ORDER BY fetched_at DESC, run_id DESC
