-- uses: good_responses, chain_states
SELECT run_id, chain_id, served IS TRUE AS served
FROM (
    SELECT DISTINCT run_id, unnest([1, 271, 906, 1187, 3140, 22050, 40961])::BIGINT AS chain_id
    FROM good_responses
    WHERE endpoint = 'chains'
)
LEFT JOIN chain_states USING (run_id, chain_id)
