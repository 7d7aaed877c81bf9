-- uses: market_ingest
SELECT * FROM market_ingest
