WITH sources (source_name, warn_hours, error_hours, newest_at) AS (
    VALUES
        ('market_snapshots', 3, 12, (SELECT max(fetched_at) FROM market_snapshots)),
        ('vault_snapshots', 3, NULL, (SELECT max(fetched_at) FROM vault_snapshots)),
        ('position_snapshots', 14, 30, (SELECT max(fetched_at) FROM position_snapshots)),
        ('token_readings', 3, 12, (SELECT max(fetched_at) FROM token_readings WHERE kind = 'snapshot')),
        ('pool_snapshots', 26, 50, (SELECT max(fetched_at) FROM pool_snapshots)),
        ('liquidation_events', 26, NULL, (SELECT max(fetched_at) FROM liquidation_events)),
        ('tvl_versions', 36, NULL, (SELECT max(fetched_at) FROM tvl_versions)),
        ('cluster_vaults', 3, NULL, (SELECT max(fetched_at) FROM cluster_vaults)),
        ('legacy_totals', 3, 12, (SELECT max(ts) FROM legacy_history WHERE series = 'totals')),
        ('legacy_reserve', 3, NULL, (SELECT max(ts) FROM legacy_history WHERE series = 'reserve')),
        ('legacy_market', 3, NULL, (SELECT max(ts) FROM legacy_history WHERE series = 'market'))
)
SELECT source_name, newest_at,
    (epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00') - epoch_us(newest_at)) / 3.6e9 AS age_hours,
    CASE
        WHEN newest_at IS NULL THEN if(error_hours IS NULL, 'warn', 'error')
        WHEN age_hours > error_hours THEN 'error'
        WHEN age_hours > warn_hours THEN 'warn'
        ELSE 'pass'
    END AS status
FROM sources
