-- The last word of each run on each chain that it mentions.
-- uses: response_items
SELECT DISTINCT ON (run_id, item ->> '$.id')
    run_id, (item ->> '$.id')::BIGINT AS chain_id, coalesce(item ->> '$.status', 'active') = 'active' AS served
FROM response_items
WHERE endpoint = 'chains'
ORDER BY response_id DESC, item_no DESC
