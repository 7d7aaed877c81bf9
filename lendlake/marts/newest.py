"""Materialize the latest raw records per entity so that a refresh does not have to scan the full history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from lendlake.archive.tiers import get_hot_table, read_all_tiers
from lendlake.ingest.tvl import TVL_KEYS
from lendlake.operators.joins import union_all
from lendlake.operators.latest import latest_per_key
from lendlake.operators.versions import VERSION_ORDER
from lendlake.session import run_concurrently
from lendlake.sources.arrivals import FileCursor
from lendlake.sources.lake import Lake
from lendlake.sources.table import TableSpec


@dataclass(frozen=True)
class LatestRecords:
    """Cache of the latest records in raw table `source` that match `where`, per value of each key in `keys`."""

    name: str
    source: str
    keys: Sequence[Sequence[str]]
    recency: Sequence[str]
    where: str = "true"

    def read(self, lake: Lake) -> DataFrame:
        """Return a superset of the latest records: cached plus new rows, or all raw rows if there is no valid cache."""
        table = lake.table(self._spec)
        if table.exists() and self._holds(
            lake, cursor := FileCursor(lake, self.source, self.name)
        ):
            return union_all([table.read(), cursor.rows()])
        return read_all_tiers(lake, self.source)

    def store(self, lake: Lake) -> None:
        """Merge new rows into the cache. This speeds up later reads without changing any results."""
        cursor = FileCursor(lake, self.source, self.name)
        if (
            cursor.is_idle
            and self._holds(lake, cursor)
            and lake.table(self._spec).exists()
        ):
            return
        candidates = self.read(lake).filter(self.where)
        cursor.forget()
        lake.table(self._spec).overwrite(
            union_all(
                latest_per_key(candidates, key, self.recency) for key in self.keys
            )
        )
        cursor.advance(get_hot_table(lake, self.source).retirement_mark())

    def _holds(self, lake: Lake, cursor: FileCursor) -> bool:
        """Return whether the cache is valid. A file retired since the last write may have contained a cached row."""
        return (
            cursor.is_known
            and cursor.remembered == get_hot_table(lake, self.source).retirement_mark()
        )

    @property
    def _spec(self) -> TableSpec:
        return TableSpec(self.name, partition=None, layer="ops")


FUND_DESCRIPTORS = LatestRecords(
    "fund_descriptors",
    "token_readings",
    [["token_id"], ["pool_id"]],
    ["ts", "reading_id"],
    "kind = 'snapshot'",
)
# Models declared `newest_only` read these caches instead of the raw tables.
LATEST_RECORDS_BY_SOURCE = {
    cache.source: cache
    for cache in (
        LatestRecords(
            "newest_pool_snapshots",
            "pool_snapshots",
            [["protocol", "symbol"]],
            ["fetched_at", "snapshot_id"],
        ),
        LatestRecords("newest_tvl_versions", "tvl_versions", [TVL_KEYS], VERSION_ORDER),
    )
}


def store_latest_records(lake: Lake) -> None:
    run_concurrently(
        lake.spark,
        [
            partial(cache.store, lake)
            for cache in (FUND_DESCRIPTORS, *LATEST_RECORDS_BY_SOURCE.values())
        ],
    )
