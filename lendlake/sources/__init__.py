"""Data sources and sinks: raw table definitions, saved responses, CSV registries and Parquet tables."""
