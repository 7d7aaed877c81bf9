"""Spark analytics for on-chain lending markets and tokenized real-world assets (RWA).

Saved source responses are loaded into raw tables (`ingest`), transformed into daily fact tables (`marts`), validated
(`quality`), monitored (`monitoring`) and moved to cold storage as they age (`archive`). `plans` orchestrates these
steps as hourly and nightly runs, and `streaming` keeps some of the same tables up to date between runs.
"""

from lendlake.settings import Settings
from lendlake.sources.lake import Lake

__all__ = ["Lake", "Settings"]
