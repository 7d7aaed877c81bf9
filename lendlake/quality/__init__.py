"""Data quality tests, freshness checks, and publishing gated on their results."""
