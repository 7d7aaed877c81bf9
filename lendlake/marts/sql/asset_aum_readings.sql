-- uses: registered_assets
SELECT ts, timezone('UTC', ts)::DATE AS day, entity AS asset_id, ticker, asset_name, issuer, aum AS aum_usd, aum_source
FROM legacy_history LEFT JOIN registered_assets ON entity = asset_id
WHERE series = 'aum'
