-- uses: last_cluster_polls, lending_edges
WITH RECURSIVE links AS (
    SELECT day, chain_id, vault, collateral AS other FROM lending_edges
    UNION SELECT day, chain_id, collateral, vault FROM lending_edges
    UNION SELECT day, chain_id, vault, vault FROM last_cluster_polls
), connected AS (
    SELECT * FROM links
    UNION
    SELECT day, chain_id, connected.vault, links.other
    FROM connected JOIN links USING (day, chain_id)
    WHERE links.vault = connected.other
)
SELECT day, chain_id, vault, min(other) AS component, count(*) AS component_size
FROM connected
GROUP BY ALL
