"""Platform monitoring: job runs, source availability and gaps in the raw data."""
