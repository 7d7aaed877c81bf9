"""Deployment settings: the reference time, retention windows and tracked venues."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from pathlib import Path


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. Jobs never read the wall clock, so runs are reproducible for a given `now`."""

    now: datetime = datetime(2026, 10, 1, tzinfo=UTC)

    # An incremental build recomputes today and this many days before it.
    lookback_days: int = 3
    # Raw day partitions older than `hot_days` are archived, up to `max_archive_days` per table per nightly run.
    hot_days: int = 60
    max_archive_days: int = 400
    # Target file size for compaction.
    compacted_file_bytes: int = 256 * 2**20

    # Sources (token_readings, cluster_vaults) that the marts read from loader tables instead of from a feed.
    loaded_feeds: Sequence[str] = ()
    # Treat every run as the daily sweep, which also stores unlisted markets and vaults.
    full_sweep: bool = False
    # Size of the position sample per poll.
    sampled_markets: int = 100
    sampled_suppliers: int = 20
    sampled_borrowers: int = 40
    # When the balance stream merges its changes, it rewrites the buckets of the affected accounts.
    balance_buckets: int = 1024
    # Minimum time the transaction stream retains a key after it arrives.
    recent_key_hours: float = 6.0

    # Protocols covered by each third-party TVL mart, identified by the TVL aggregator's slug.
    lending_slugs: Sequence[str] = (
        "isolane",
        "pondera-v2",
        "pondera-v3",
        "brasklend",
        "accrua-v2",
        "accrua-v3",
        "rivulo",
        "lattix",
        "duskmere",
        "halvane",
        "tessary-v1",
        "tessary-v2",
    )
    reserve_slugs: Sequence[str] = ("pondera-v2", "pondera-v3", "pondera-v4")
    fund_slug: str = "fundaria"
    tvl_history_days: int = 400

    # The pool protocols' chain, and each protocol's TVL method: summed internally (net) or from the aggregator (remote).
    pool_chain: str = "pelagia"
    pool_tvl_methods: Mapping[str, str] = field(
        default_factory=lambda: {
            "kelpa": "net",
            "tidelend": "net",
            "orrin": "net",
            "murexa": "remote",
            "cisterna": "remote",
        }
    )

    # Chains expected from the cluster source, the product name pattern for RWA clusters, and candidate asset keywords.
    cluster_chains: Sequence[int] = (1, 271, 906, 1187, 3140, 22050, 40961)
    cluster_name_pattern: str = "(?i)rwa"
    candidate_keywords: Sequence[str] = ("Tokenized", "Treasury", "T-Bill")
    candidate_min_supply_usd: float = 1000.0

    # Cutover date from the legacy series to our own market data, and funds valued by their own protocol's TVL.
    market_cutover: date = date(2026, 9, 5)
    fund_valued_tickers: Sequence[str] = ("HTBIL", "HCLOA")

    # Lookback window for the health check, and the jobs, products or sources whose findings are only warnings.
    health_window_hours: float = 2.0
    warn_only: Sequence[str] = ("fund", "rwa.clusters", "rwa/legacy")

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise ValueError("now must carry a time zone")

    @property
    def today(self) -> date:
        """The UTC reporting date. Midnight counts as the end of the previous day."""
        return (self.now.astimezone(UTC) - timedelta(microseconds=1)).date()

    @property
    def lookback_start(self) -> date:
        """The first day that an incremental build recomputes."""
        return self.today - timedelta(days=self.lookback_days)

    @property
    def first_hot_day(self) -> date:
        """The oldest day that is not yet eligible for archiving."""
        return self.today - timedelta(days=self.hot_days)

    @classmethod
    def from_toml(cls, path: str, **overrides) -> Settings:
        """Read settings from a TOML file whose keys are the fields of this class."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")) | overrides)


DEFAULTS = Settings()
