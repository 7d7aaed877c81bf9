SELECT DISTINCT ON (event_id)
    * EXCLUDE (run_id, source_id, fetched_at, checkpoint_no, payload)
    REPLACE (lower(protocol) AS protocol, gas_used_mist::DOUBLE AS gas_used_mist),
    timezone('UTC', ts)::DATE AS day, collateral_usd - debt_usd AS gross_margin_usd, fetched_at AS as_of
FROM liquidation_events
ORDER BY fetched_at, source_id
