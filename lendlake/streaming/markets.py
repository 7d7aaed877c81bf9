"""Streaming jobs for isolated lending markets: ingest API pages and maintain daily closes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lit, struct, window

from lendlake.functions.times import utc_day
from lendlake.ingest.loaders import MARKETS
from lendlake.marts import staging
from lendlake.marts.lending import MARKET_KEY, MARKET_DAY_KEY
from lendlake.monitoring.stream_log import read_stream_runs, stream_health
from lendlake.session import cached, checkpoint_df
from lendlake.sources.lake import Lake
from lendlake.sources.schemas import API_RESPONSES, MARKET_SNAPSHOTS
from lendlake.sources.table import TableSpec
from lendlake.streaming.runner import Stream, merge_aggregates, log_batch

CLOSES = TableSpec("market_closes", MARKET_DAY_KEY, layer="streams")
WATERMARKED_CLOSES = TableSpec(
    "watermarked_market_closes", MARKET_DAY_KEY, layer="streams"
)
IGNORED_SNAPSHOTS = TableSpec(
    "ignored_market_snapshots", MARKET_DAY_KEY, partition=None, layer="streams"
)


def _load_pages(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    pages = batch.filter(col("endpoint").isin(*MARKETS.endpoints))
    with cached(MARKETS.parse(MARKETS.set_aside(lake, pages), lake)) as parsed_df:
        MARKETS.store(lake, MARKETS.table, parsed_df, pages)
        rows_read = lit(pages.count()).cast("bigint").alias("rows_read")
        log_batch(
            lake.table(MARKET_INGEST.log),
            parsed_df.agg(rows_read, count("*").alias("rows_written")),
            batch_id,
        )


def _candidate_close() -> Column:
    """Pack a staged snapshot into a struct ordered by recency, so that `max` selects the closing snapshot."""
    measures = [
        "listed",
        "supply_assets_usd",
        "borrow_assets_usd",
        "utilization",
        "borrow_apy",
    ]
    return struct(col("fetched_at").alias("as_of"), "snapshot_id", *measures)


def _accumulate_closes(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    candidates_df = staging.markets(batch).select(
        *MARKET_DAY_KEY, _candidate_close().alias("close"), lit(1).alias("snapshots")
    )
    agg_exprs = [F.max("close").alias("close"), F.sum("snapshots").alias("snapshots")]
    merge_aggregates(lake.table(CLOSES), candidates_df, batch_id, agg_exprs)


def _aggregate_windowed_closes(lake: Lake, snapshots: DataFrame) -> DataFrame:
    return (
        staging.markets(snapshots)
        .withColumn("close", _candidate_close())
        .withWatermark("fetched_at", f"{lake.settings.lookback_days} days")
        .groupBy(window("fetched_at", "1 day"), *MARKET_KEY)
        .agg(F.max("close").alias("close"), count("*").alias("snapshots"))
        .select(utc_day("window.start").alias("day"), *MARKET_KEY, "close", "snapshots")
    )


def _merge_closes(lake: Lake, changed: DataFrame, batch_id: int) -> None:
    lake.table(WATERMARKED_CLOSES).merge(changed)


# Appends market pages to the raw table, using the same steps as the hourly loader.
MARKET_INGEST = Stream("market_ingest", API_RESPONSES, _load_pages)
# Maintains each market's daily close, including snapshots that arrive arbitrarily late.
MARKET_CLOSES = Stream("market_closes", MARKET_SNAPSHOTS, _accumulate_closes)
# Keeps state only for open daily windows. A day is final once the watermark, delayed by the lookback, passes it.
WATERMARKED_MARKET_CLOSES = Stream(
    "watermarked_market_closes",
    MARKET_SNAPSHOTS,
    _merge_closes,
    _aggregate_windowed_closes,
)


def get_ingest_health(lake: Lake) -> DataFrame:
    """Return a one-row health report for the ingest stream as of `settings.now`, based on its stored log and sink."""
    runs = read_stream_runs(lake).filter(col("job").endswith(f".{MARKET_INGEST.name}"))
    sink_row_count = (
        MARKETS.stored(lake).count() if lake.table(MARKETS.table).exists() else 0
    )
    report = stream_health(runs, lake.settings.now).select(
        lit(lake.settings.now).alias("checked_at"),
        col("status").alias("run_status"),
        col("rows_read").alias("responses"),
        "rows_written",
        lit(sink_row_count).cast("bigint").alias("sink_rows"),
        "last_progress_at",
        "health",
    )
    return checkpoint_df(report)


def read_closes(lake: Lake, table: TableSpec = CLOSES) -> DataFrame:
    """Read the daily closes written by a stream, with the snapshot count for each."""
    return (
        lake.table(table)
        .read()
        .select(*MARKET_DAY_KEY, "close.*", "snapshots")
        .drop("snapshot_id")
    )


def read_watermarked_closes(lake: Lake) -> DataFrame:
    """Read the watermarked stream's closes, with `is_final` marking days that no longer accept snapshots."""
    closes = read_closes(lake, WATERMARKED_CLOSES)
    latest_day = max(lake.table(WATERMARKED_CLOSES).days(), default=None)
    return closes.withColumn(
        "is_final", date_add("day", lake.settings.lookback_days) < lit(latest_day)
    )


def record_ignored_snapshots(lake: Lake, landed_df: DataFrame) -> DataFrame:
    """Write the count of late snapshots dropped per market and day. Call after the watermarked stream has caught up."""
    negated_counts_df = (
        lake.table(WATERMARKED_CLOSES)
        .read()
        .select(*MARKET_DAY_KEY, (-col("snapshots")).alias("ignored"))
    )
    deltas_df = landed_df.select(*MARKET_DAY_KEY, lit(1).alias("ignored")).union(
        negated_counts_df
    )
    table = lake.table(IGNORED_SNAPSHOTS)
    table.overwrite(
        deltas_df.groupBy(*MARKET_DAY_KEY)
        .agg(F.sum("ignored").alias("ignored"))
        .filter("ignored > 0")
    )
    return table.read()
