"""Import data from the legacy databases. A source can be any DataFrame, such as a JDBC read, and is read-only.

The legacy databases are still live, so each import reads its source once and builds its receipt from metrics
observed while those same rows are written.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_json,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from lendlake.archive.tiers import read_all_tiers
from lendlake.functions import ColumnOrName
from lendlake.functions.times import SECONDS_PER_DAY, utc_day
from lendlake.functions.units import normalize_to_percent
from lendlake.ingest.tvl import TVL_KEYS
from lendlake.operators.joins import join_dimension, union_all
from lendlake.operators.latest import first_per_key
from lendlake.session import run_concurrently
from lendlake.sources.folder import Folder
from lendlake.sources.lake import Lake
from lendlake.sources.literals import create_literal_df
from lendlake.sources.schemas import LEGACY_HISTORY, RAW_TABLES
from lendlake.sources.seeds import get_registry_entries
from lendlake.sources.table import TableSpec, rebalance_by_partition

logger = logging.getLogger(__name__)

LEGACY_SOURCE = "legacy"
# Rows in the pool database from before this cutoff are not imported.
IMPORT_START = datetime(2025, 1, 1, tzinfo=UTC)

ASSETS = TableSpec("assets", ["asset_id"], partition=None)
TOKENS = TableSpec("tokens", ["chain_id", "address"], partition=None)
ISSUERS = TableSpec("issuers", ["issuer"], partition=None)
# Maps each dimension to its table spec and a function that selects its registry entries.
DIMENSIONS: Mapping[str, tuple[TableSpec, Callable[[DataFrame], DataFrame]]] = {
    "asset": (ASSETS, lambda registry: get_registry_entries(registry, "asset")),
    "token": (TOKENS, lambda registry: get_registry_entries(registry, "deployment")),
    "issuer": (ISSUERS, lambda registry: registry.select("entry_id", "issuer")),
}

HISTORY, DIMENSION = "history", "dimension"
RECEIPTS = TableSpec(
    "import_receipts",
    ["run_id", "table_kind", "source_table"],
    None,
    layer="ops",
    defaults={"table_kind": HISTORY},
)

# Multiple source tables combined in one DataFrame, or a function that reads a source table by name.
type Tables = DataFrame | Callable[[str], DataFrame]


class ImportReceipt(NamedTuple):
    """Import metrics for one source table. The timestamps bound the rows read, in epoch microseconds."""

    source_table: str
    rows_read: int = 0
    rows_written: int = 0
    min_ts: int | None = None
    max_ts: int | None = None
    target_rows: int | None = None
    error_text: str | None = None
    table_kind: str = HISTORY


_RECEIPT_SCHEMA = """
    source_table STRING, rows_read BIGINT, rows_written BIGINT, min_ts TIMESTAMP, max_ts TIMESTAMP, target_rows BIGINT,
    error_text STRING, table_kind STRING
"""


def import_pool_snapshots(
    lake: Lake, source: DataFrame, run_id: int, start: datetime = IMPORT_START
) -> ImportReceipt:
    """Import pool snapshots, deduplicated by protocol, symbol and time. Only earlier imports count as existing rows.

    Legacy loan-to-value limits are converted from fractions to percentages. The payload keeps the original values.
    """
    keys = ["protocol", "symbol", "fetched_at"]
    filtered_df = source.filter(col("fetched_at") >= start).drop("day")
    imported_df = read_all_tiers(lake, "pool_snapshots").filter(
        col("source_id") == LEGACY_SOURCE
    )
    normalized_df = _flag_new_rows(
        _deduplicate_with_stats(filtered_df, keys, ["snapshot_id"], col("fetched_at")),
        imported_df,
        keys,
    ).withColumns(
        {
            "source_id": lit(LEGACY_SOURCE),
            "payload": to_json(struct(*filtered_df.columns), {"timeZone": "UTC"}),
            **{
                name: normalize_to_percent(name, basis_points=False)
                for name in ("ltv", "liquidation_threshold")
            },
        }
    )
    return _import_table(lake, "pool_snapshots", normalized_df, run_id)


def import_liquidations(
    lake: Lake, source: DataFrame, run_id: int, start: datetime = IMPORT_START
) -> ImportReceipt:
    """Import liquidations, deduplicated by event ID.

    The legacy database numbered events differently, so transactions already decoded by a live feed are skipped entirely.
    """
    filtered_df = source.filter(col("ts") >= start)
    target_df = read_all_tiers(lake, "liquidation_events")
    live_df = target_df.filter(col("source_id") != LEGACY_SOURCE)
    flagged_df = _flag_new_rows(filtered_df, live_df, ["tx_digest"]).withColumnRenamed(
        "_new", "_undecoded"
    )
    deduplicated_df = _deduplicate_with_stats(
        flagged_df, ["event_id"], [~col("_undecoded"), "fetched_at"], col("ts")
    )
    events_df = _flag_new_rows(deduplicated_df, target_df, ["event_id"]).withColumns(
        {"_new": expr("_new AND _undecoded"), "source_id": lit(LEGACY_SOURCE)}
    )
    return _import_table(
        lake, "liquidation_events", events_df.drop("_undecoded"), run_id
    )


def import_tvl(lake: Lake, source: DataFrame, run_id: int) -> ImportReceipt:
    """Import daily TVL as one new version stamped with the current time, so it supersedes only earlier fetches."""
    current_run_df = read_all_tiers(lake, "tvl_versions").filter(
        col("run_id") == run_id
    )
    event_time = timestamp_seconds(
        unix_date("tvl_date").cast("bigint") * SECONDS_PER_DAY
    )
    version_df = _flag_new_rows(
        _deduplicate_with_stats(source, TVL_KEYS, [-col("run_id")], event_time),
        current_run_df,
        TVL_KEYS,
    ).withColumns(
        {
            "run_id": lit(run_id).cast("bigint"),
            "fetched_at": lit(lake.settings.now),
            "source_id": lit(LEGACY_SOURCE),
        }
    )
    return _import_table(lake, "tvl_versions", version_df, run_id)


def list_history_series(history_df: DataFrame) -> list[str]:
    """Return the sorted names of the legacy history tables."""
    return sorted(
        row.series for row in history_df.select("series").distinct().collect()
    )


def sync_history(
    lake: Lake, source: Tables, series: Sequence[str], run_id: int, full: bool = False
) -> list[ImportReceipt]:
    """Incrementally sync the legacy RWA database's history tables, one per series.

    Each series is read after its high-water mark (the latest stored timestamp), which misses late-arriving rows. Set
    `full` to rescan all rows and backfill them. A failed series gets an error receipt and does not block the others.
    """

    def sync_batch(series_batch: Sequence[str]) -> list[ImportReceipt]:
        try:
            source_df = (
                union_all(map(source, series_batch)) if callable(source) else source
            )
            return _copy_series(lake, source_df, series_batch, run_id, full)
        except Exception as error:
            if len(series_batch) > 1:
                return [
                    receipt for name in series_batch for receipt in sync_batch([name])
                ]
            logger.exception("could not sync series %s", series_batch[0])
            return [ImportReceipt(series_batch[0], error_text=str(error))]

    return _write_receipts(lake, sync_batch(series) if series else [], run_id)


def sync_dimensions(lake: Lake, registry: Tables, run_id: int) -> list[ImportReceipt]:
    """Upsert all registry assets, tokens and issuers, using the oldest entry per key and dropping null keys.

    A failed dimension keeps its existing rows, gets an error receipt and does not block the others.
    """

    def refresh_dimension(name: str) -> ImportReceipt:
        (spec, select_entries), receipt, observation = (
            DIMENSIONS[name],
            ImportReceipt(name, table_kind=DIMENSION),
            Observation(),
        )
        table = lake.table(spec)
        try:
            entries_df = select_entries(
                registry(name) if callable(registry) else registry
            ).dropna(subset=list(spec.keys))
            dimension_df = first_per_key(
                entries_df, spec.keys, ["entry_id"]
            ).withColumn("imported_at", lit(lake.settings.now))
            with Folder.scratch(lake.spark, "dimension") as folder:
                table.merge(
                    folder.store(
                        dimension_df.observe(observation, count("*").alias("keys"))
                    )
                )
            receipt = receipt._replace(
                rows_read=observation.get["keys"], rows_written=observation.get["keys"]
            )
        except Exception as error:
            logger.exception("could not refresh the %s dimension", name)
            receipt = receipt._replace(error_text=f"{type(error).__name__}: {error}")
        return receipt._replace(
            target_rows=table.read().count() if table.exists() else 0
        )

    return _write_receipts(
        lake,
        run_concurrently(
            lake.spark, [partial(refresh_dimension, name) for name in DIMENSIONS]
        ),
        run_id,
    )


def _copy_series(
    lake: Lake, source: DataFrame, series: Sequence[str], run_id: int, full: bool
) -> list[ImportReceipt]:
    keys = list(LEGACY_HISTORY.spec.keys)
    target_df = read_all_tiers(lake, "legacy_history").filter(
        col("series").isin(*series)
    )
    series_stats = (
        target_df.groupBy("series").agg(count("*"), unix_micros(F.max("ts"))).collect()
    )
    existing_counts = {name: row_count for name, row_count, _ in series_stats}
    high_water_marks = (
        {} if full else {name: max_ts for name, _, max_ts in series_stats}
    )

    # The high-water marks are literals, so the predicates can be pushed down to the source.
    predicates = [
        (col("series") == name) & (col("ts") > timestamp_micros(lit(max_ts)))
        for name, max_ts in high_water_marks.items()
    ]
    predicates.append(
        col("series").isin([name for name in series if name not in high_water_marks])
    )
    # Rows with the same key are duplicates and count as one row read.
    deduplicated_df = _deduplicate_with_stats(
        source.filter(reduce(or_, predicates)), keys, ["written_at"], col("ts")
    ).withColumns(
        {
            "_read": lit(1),
            "run_id": lit(run_id).cast("bigint"),
            "imported_at": lit(lake.settings.now),
        }
    )
    # Rows past the high-water mark cannot be in the target yet, so only a full sync needs the lookup.
    flagged_df = (
        _flag_new_rows(deduplicated_df, target_df, keys)
        if full
        else deduplicated_df.withColumn("_new", lit(True))
    )
    receipts = _append_new_rows(
        lake,
        "legacy_history",
        flagged_df,
        {name: col("series") == name for name in series},
    )
    return [
        receipt._replace(
            target_rows=existing_counts.get(receipt.source_table, 0)
            + receipt.rows_written
        )
        for receipt in receipts
    ]


def _deduplicate_with_stats(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    event_time: Column,
) -> DataFrame:
    """Return the first row per key, with the key's row count (`_read`) and time range (`_first`, `_last`)."""
    aggregated_df = df.groupBy(*keys).agg(
        min_by(struct(*df.columns), struct(*order_by)).alias("_row"),
        count("*").alias("_read"),
        F.min(unix_micros(event_time)).alias("_first"),
        F.max(unix_micros(event_time)).alias("_last"),
    )
    return aggregated_df.select("_row.*", "_read", "_first", "_last")


def _flag_new_rows(df: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return join_dimension(
        df, stored.select(*keys).distinct().withColumn("_new", lit(False)), keys
    ).fillna(True, "_new")


def _import_table(
    lake: Lake, table_name: str, df: DataFrame, run_id: int
) -> ImportReceipt:
    return _write_receipts(
        lake, _append_new_rows(lake, table_name, df, {table_name: lit(True)}), run_id
    )[0]


def _append_new_rows(
    lake: Lake, table_name: str, df: DataFrame, source_predicates: Mapping[str, Column]
) -> list[ImportReceipt]:
    """Append rows flagged `_new` and return a receipt per source table, covering the rows that match its predicate.

    Metrics are observed after the last shuffle, the only place where Spark counts each task once even if it is rerun.
    """
    raw_table = RAW_TABLES[table_name]
    observation = Observation()
    metrics = [
        struct(
            zeroifnull(F.sum(when(predicate, col("_read")))),
            count(when(predicate & col("_new"), 1)),
            F.min(when(predicate, col("_first"))),
            F.max(when(predicate, col("_last"))),
        ).alias(name)
        for name, predicate in source_predicates.items()
    ]
    rebalanced_df = rebalance_by_partition(
        df.withColumn("day", utc_day(raw_table.time)), "day"
    ).observe(observation, *metrics)
    new_df = rebalanced_df.filter("_new").drop("_read", "_first", "_last", "_new")
    lake.table(replace(raw_table.spec, rebalance=False)).append(new_df)
    return [ImportReceipt(name, *observation.get[name]) for name in source_predicates]


def _write_receipts(
    lake: Lake, receipts: list[ImportReceipt], run_id: int
) -> list[ImportReceipt]:
    receipts_df = create_literal_df(lake.spark, receipts, _RECEIPT_SCHEMA).withColumns(
        {
            "status": expr("IF(error_text IS NULL, 'ok', 'error')"),
            "run_id": lit(run_id).cast("bigint"),
            "imported_at": lit(lake.settings.now),
        }
    )
    lake.table(RECEIPTS).merge(receipts_df, _merge_retry_receipts)
    return receipts


def _merge_retry_receipts(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Accumulate history receipts across retries, which skip rows already written. Overwrite dimension receipts."""
    previous_metrics = struct("rows_read", "rows_written", "min_ts", "max_ts").alias(
        "before"
    )
    previous_df = stored.filter(col("table_kind") == HISTORY).select(
        *RECEIPTS.keys, previous_metrics
    )
    rows_written = col("rows_written") + zeroifnull("before.rows_written")
    rows_read = greatest("rows_read", "before.rows_read", rows_written)
    totals = {
        "rows_read": rows_read,
        "rows_written": rows_written,
        "rows_skipped": rows_read - rows_written,
    }
    time_range = {
        "min_ts": least("min_ts", "before.min_ts"),
        "max_ts": greatest("max_ts", "before.max_ts"),
    }
    return (
        latest.join(previous_df, list(RECEIPTS.keys), "left")
        .withColumns(totals | time_range)
        .drop("before")
    )
