-- uses: last_cluster_polls, lending_edges
WITH RECURSIVE reached (day, chain_id, vault, hops, nearest_source) USING KEY (day, chain_id, vault) AS (
    SELECT DISTINCT day, chain_id, vault, 0, vault FROM last_cluster_polls WHERE vault_role = 'collateral'
    UNION ALL
    SELECT edge.day, edge.chain_id, edge.vault, min(reached.hops) + 1, min(reached.nearest_source)
    FROM lending_edges AS edge
    JOIN reached ON (reached.day, reached.chain_id, reached.vault) = (edge.day, edge.chain_id, edge.collateral)
    ANTI JOIN recurring.reached AS known
        ON (known.day, known.chain_id, known.vault) = (edge.day, edge.chain_id, edge.vault)
    GROUP BY ALL
)
SELECT * FROM reached
