-- One registry entry per asset id and per ticker.
SELECT DISTINCT ON (ticker) *
FROM (
    SELECT DISTINCT ON (asset_id) * FROM asset_registry
    WHERE kind = 'asset' AND asset_id IS NOT NULL AND ticker IS NOT NULL
    ORDER BY entry_id
)
ORDER BY entry_id
