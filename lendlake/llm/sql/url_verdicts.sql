WITH targets AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), site_rules (site, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), by_site AS (
    SELECT page_id, site || prefix AS rule, verdict
    FROM targets JOIN site_rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), by_token AS (
    SELECT page_id, '*^' || token || '^*' AS pattern
    FROM (SELECT page_id, unnest(regexp_extract_all(host, '[a-z0-9]+')) AS token FROM targets)
    ANTI JOIN by_site USING (page_id)
    WHERE token IN ('adult', 'bets', 'casino', 'pills', 'porn', 'spam', 'viagra', 'xxx')
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(token) DESC, token DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM targets LEFT JOIN by_site USING (page_id) LEFT JOIN by_token USING (page_id)
