-- A replay delivers snapshots in order of time, so none is too late to count.
-- uses: stream_market_daily_close
SELECT *, max(day) OVER () - day > 3 AS is_final FROM stream_market_daily_close
