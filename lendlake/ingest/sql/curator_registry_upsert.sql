-- uses: response_items
SELECT DISTINCT ON (curator_id)
    item ->> '$.id' AS curator_id,
    item ->> '$.name' AS curator_name,
    (item ->> '$.verified')::BOOLEAN AS verified,
    item ->> '$.addresses' AS addresses,
    coalesce(json_array_length(item, '$.addresses'), 0)::INT AS address_count,
    TRY_CAST(item ->> '$.state.aum' AS DOUBLE) AS aum,
    fetched_at, run_id
FROM response_items
WHERE endpoint = 'curators' AND curator_id IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC, item_no DESC
