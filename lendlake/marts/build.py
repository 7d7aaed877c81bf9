"""Build marts in a lake: a full build on the first run, then incremental builds of recent days."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from lendlake.archive.tiers import (
    get_archive_table,
    has_archive,
    read_all_tiers,
    read_by_key,
)
from lendlake.ingest.loaders import LOADERS
from lendlake.ingest.loading import ResponseLoader
from lendlake.marts.catalog import (
    HOURLY_MARTS,
    MARTS,
    STAGES,
    VIEWS,
    Mart,
    Model,
    WriteMode,
)
from lendlake.marts.flow_sums import FLOW_SUMS, read_flow_sums
from lendlake.marts.newest import FUND_DESCRIPTORS, LATEST_RECORDS_BY_SOURCE
from lendlake.session import checkpoint_df, run_concurrently
from lendlake.sources.lake import Lake, filter_since_day
from lendlake.sources.schemas import RAW_TABLES

_LOADERS_BY_TABLE = {
    loader.table.name: loader
    for loader in LOADERS
    if isinstance(loader, ResponseLoader)
}


def read_model(
    lake: Lake, name: str, since: date | None = None, newest_only: bool = False
) -> DataFrame:
    """Read a raw table, loaded table, view or mart from `since` onward, computing it if it is not yet materialized.

    With `newest_only`, raw rows superseded by a newer row for the same entity may be omitted.
    """
    if newest_only and name in LATEST_RECORDS_BY_SOURCE:
        return filter_since_day(LATEST_RECORDS_BY_SOURCE[name].read(lake), since)
    if name == FLOW_SUMS.name:
        return filter_since_day(read_flow_sums(lake), since)
    if name == FUND_DESCRIPTORS.name:
        use_loaded_feed = "token_readings" in lake.settings.loaded_feeds
        return (
            read_model(lake, "token_readings")
            if use_loaded_feed
            else FUND_DESCRIPTORS.read(lake)
        )
    if name in lake.settings.loaded_feeds:
        name = f"loaded_{name}"
    if name in RAW_TABLES or has_archive(lake, name):
        return read_all_tiers(lake, name, since)
    if name in VIEWS:
        return compute(
            lake,
            replace(VIEWS[name], newest_only=True) if newest_only else VIEWS[name],
            since,
        )
    table = lake.table(
        MARTS[name].table if name in MARTS else _LOADERS_BY_TABLE[name].table
    )
    if table.is_complete():
        return filter_since_day(table.read(), since)
    if name in MARTS:
        return compute(lake, MARTS[name].model, since)
    return filter_since_day(_LOADERS_BY_TABLE[name].view(lake), since)


def is_loaded(lake: Lake, name: str) -> bool:
    """Return whether a model is read exclusively from a table materialized by a loader."""
    return (
        name in _LOADERS_BY_TABLE
        and name not in RAW_TABLES
        and lake.table(_LOADERS_BY_TABLE[name].table).is_complete()
    )


def create_views(lake: Lake, names: Collection[str] = HOURLY_MARTS) -> None:
    """Register the current state of each model as a temp view of the same name, for use in `spark.sql`."""
    for name in names:
        read_model(lake, name).createOrReplaceTempView(name)


def compute(
    lake: Lake, model: Model, since: date | None = None, **options
) -> DataFrame:
    """Compute a model's rows from `since` onward. The result matches a full build for those days."""
    if model.narrows:
        options["since"] = since
    return filter_since_day(
        model.compute(*_resolve_model_args(lake, model, since), **options), since
    )


def compute_for_validation(
    lake: Lake, mart: Mart, since: date | None = None
) -> DataFrame:
    """Compute a mart's rows, including any extra columns needed by the pre-publish tests."""
    return compute(
        lake,
        mart.model,
        since,
        **({"evidence": mart.evidence} if mart.evidence else {}),
    )


def first_day_to_build(
    lake: Lake, mart: Mart, since: date | None = None, full: bool = False
) -> date | None:
    """Return a build's start day: `since` for a backfill, otherwise the lookback start. None means a full build."""
    if (
        full
        or mart.write is WriteMode.REBUILD
        or not lake.table(mart.table).is_complete()
    ):
        return None
    return since or lake.settings.lookback_start


def build_mart(
    lake: Lake, mart: Mart, since: date | None = None, full: bool = False
) -> DataFrame:
    """Refresh a mart and return the full table.

    Late-arriving rows dated before the lookback window are excluded until a backfill from `since` or a `full` build.
    """
    start_day = first_day_to_build(lake, mart, since, full)
    if full and mart.write is WriteMode.MERGE:
        # A merge would retain stale keys that the full build no longer produces.
        mart = replace(mart, write=WriteMode.REPLACE_DAYS)
    return store_mart(lake, mart, compute(lake, mart.model, start_day), start_day)


def build_marts[T](
    lake: Lake,
    names: Collection[str] = HOURLY_MARTS,
    build_fn: Callable[[Lake, Mart], T] = build_mart,
) -> dict[str, T]:
    """Run `build_fn` on the named marts, concurrently within each stage, and return the results by mart name."""
    results = {}
    for stage in STAGES:
        marts = [mart for mart in stage if mart.name in names]
        stage_results = run_concurrently(
            lake.spark, [partial(build_fn, lake, mart) for mart in marts]
        )
        results |= {mart.name: result for mart, result in zip(marts, stage_results)}
    return results


def backfill_mart(lake: Lake, mart: Mart, since: date) -> DataFrame:
    """Backfill a materialized mart of daily closes from `since` and return the full table with an `effect` column.

    `effect` is `added` for a new key, `corrected` if the row's `as_of` changed, and `unchanged` otherwise.
    """
    key = struct(*mart.keys).alias("key")
    stored_df = filter_since_day(lake.table(mart.table).read(), since)
    before_df = checkpoint_df(
        stored_df.select(
            key, col("as_of").alias("old_as_of"), lit(True).alias("was_stored")
        )
    )
    after_df = build_mart(lake, mart, since)
    effect = "CASE WHEN was_stored IS NULL THEN 'added' WHEN as_of <=> old_as_of THEN 'unchanged' ELSE 'corrected' END"
    rebuilt_df = (
        filter_since_day(after_df, since)
        .select("*", key)
        .join(before_df, "key", "left")
    )
    unchanged_df = after_df.filter(col("day") < since).withColumn(
        "effect", lit("unchanged")
    )
    return unchanged_df.unionByName(
        rebuilt_df.selectExpr(*after_df.columns, f"{effect} AS effect")
    )


def backfill_assets(lake: Lake, since: date) -> DataFrame:
    """Backfill the per-asset mart from `since` onward and use it to restate the stored headline totals.

    Only totals in the lookback window are recomputed. Returns all totals alongside their previous RWA metrics.
    """
    totals_mart = MARTS["rwa_totals_daily"]
    previous_cols = [
        col(name).alias(f"previous_{name}") for name in ("rwa_aum_usd", "rwa_assets")
    ]
    before_df = checkpoint_df(
        lake.table(totals_mart.table).read().select("day", *previous_cols)
    )
    build_mart(lake, MARTS["rwa_asset_aum_daily"], since)
    return build_mart(lake, totals_mart).join(before_df, "day", "left")


def store_mart(
    lake: Lake, mart: Mart, df: DataFrame, start_day: date | None = None
) -> DataFrame:
    """Write the rows computed from `start_day` onward using the mart's write mode, and return the full table."""
    mark_rewritten(lake, mart, start_day)
    table = lake.table(mart.table)
    table_existed = table.exists()
    match mart.write:
        case WriteMode.MERGE:
            table.merge(df)
        case WriteMode.REPLACE_DAYS:
            table.replace_partitions(df)
        case WriteMode.REBUILD:
            table.overwrite(df)
    if table_existed:
        repair_mart(lake, mart)
    return table.read().select(*df.columns)


def repair_mart(lake: Lake, mart: Mart) -> set[date]:
    """Apply the mart's repair model, if any, to all stored days and return the days that changed."""
    if mart.repair is None:
        return set()
    args = _resolve_model_args(lake, mart.repair, None)
    return lake.table(mart.table).repair(
        lambda stored_df: mart.repair.compute(stored_df, *args)
    )


def mark_rewritten(lake: Lake, mart: Mart, start_day: date | None) -> None:
    """Mark a mart's days from `start_day` onward (all days if None) as untested. Call this before writing them."""
    if untested_since := first_untested_day(lake, mart.name):
        start_day = None if mart.repair else start_day
        lake.set_note(
            f"untested-{mart.name}", start_day and str(min(start_day, untested_since))
        )


def mark_tested(lake: Lake, name: str) -> None:
    """Mark all days of a materialized mart as tested. Other models are skipped, as they can change between reads."""
    if name in MARTS and lake.table(MARTS[name].table).is_complete():
        lake.set_note(f"untested-{name}", str(date.max))


def first_untested_day(lake: Lake, name: str) -> date | None:
    """Return the earliest day that may have changed since the model was last tested. None means all days."""
    watermark = lake.note(f"untested-{name}")
    return watermark and date.fromisoformat(watermark)


def _resolve_model_args(lake: Lake, model: Model, since: date | None) -> list:
    def read_input(name: str) -> DataFrame:
        start_day = (
            _latest_partition_as_of(lake, name, since)
            if name in model.carried
            else since
        )
        df = read_model(
            lake, name, None if name in model.whole else start_day, model.newest_only
        )
        return (
            read_by_key(lake, name, df.select(model.by_key[name]))
            if since and name in model.by_key
            else df
        )

    return [
        *map(read_input, model.inputs),
        *(getattr(lake.settings, name) for name in model.settings),
    ]


def _latest_partition_as_of(lake: Lake, name: str, since: date | None) -> date | None:
    """Return a loaded table's latest day partition on or before `since`, by directory listing. None means all days."""
    if since is None or not is_loaded(lake, name):
        return None
    days = lake.table(_LOADERS_BY_TABLE[name].table).days()
    if has_archive(lake, name):
        days += get_archive_table(lake, name).days()
    return max((day for day in days if day <= since), default=since)
