"""Loader execution: quarantine invalid responses, write valid data idempotently and log every run."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    lit,
    when,
    zeroifnull,
)

from lendlake.archive.tiers import has_archive, exclude_archived_rows, read_all_tiers
from lendlake.functions.times import utc_day
from lendlake.ingest.positions import summarize_poll_inputs, sample_positions
from lendlake.operators.joins import (
    broadcast_if_small,
    anti_join,
    deduplicate_by_source_priority,
    union_all,
)
from lendlake.session import checkpoint_df, run_concurrently
from lendlake.sources.arrivals import FileCursor
from lendlake.sources.folder import Folder
from lendlake.sources.lake import Lake, filter_since_day
from lendlake.sources.literals import create_literal_df
from lendlake.sources.responses import (
    VALID_VERDICT,
    get_rejected_responses,
    store_graded,
)
from lendlake.sources.table import TableSpec

logger = logging.getLogger(__name__)

# Columns that identify a request. A request may have multiple attempts.
REQUEST_KEYS = ("endpoint", "chain_id", "subject", "category")
FAULT_SCHEMA = "loader STRING, run_id BIGINT, fetched_at TIMESTAMP, fault STRING, rows_written BIGINT"

# Write strategy, called with the lake, the table spec, the parsed rows and their source responses.
type Store = Callable[[Lake, TableSpec, DataFrame, DataFrame], None]


@dataclass(frozen=True)
class Source:
    """An external data source and its freshness threshold in hours."""

    source_id: str
    expected_hours: float


def insert_absent(
    lake: Lake, spec: TableSpec, rows: DataFrame, responses: DataFrame
) -> None:
    """Insert rows with new keys (first write wins). Use when each row is derived from a single response."""
    lake.table(spec).insert_absent(
        exclude_archived_rows(lake, spec.name, rows, spec.keys)
    )


def replace_runs(
    lake: Lake, spec: TableSpec, rows: DataFrame, responses: DataFrame
) -> None:
    """Replace each run's rows. Use when rows depend on multiple responses and may change or disappear as more arrive."""
    lake.table(spec).replace_groups(responses.select("run_id", "day").distinct(), rows)


@dataclass(frozen=True, kw_only=True)
class Loader(ABC):
    """A job that populates one raw table. `job` is its name in the run log, in the form `<product>.<name>`."""

    name: str
    job: str
    source: Source
    table: TableSpec

    @property
    def product(self) -> str:
        return self.job.partition(".")[0]

    @property
    @abstractmethod
    def log(self) -> TableSpec:
        """The log table that records completed loads and their `rows_written`."""

    @abstractmethod
    def run(self, lake: Lake, reload: bool = False) -> None:
        """Load input not yet logged as loaded, or reprocess all input if `reload` is set. Writes are idempotent."""

    def stored(self, lake: Lake) -> DataFrame:
        """Read this loader's rows from all tiers, excluding rows that other writers added to a shared table."""
        stored_df = lake.table(self.table).read()
        if has_archive(lake, self.table.name):
            stored_df = read_all_tiers(
                replace(lake, data_dir=None), self.table.name
            ).select(*stored_df.columns)
        return (
            stored_df.filter("response_id IS NOT NULL")
            if "response_id" in stored_df.columns
            else stored_df
        )

    def rows_logged(self, lake: Lake) -> int:
        """Return the total `rows_written` in the log. Its increase over a load is that load's row count."""
        log_table = lake.table(self.log)
        log_table.recover()
        return (
            log_table.read().agg(zeroifnull(F.sum("rows_written"))).first()[0]
            if log_table.exists()
            else 0
        )

    def last_error(self, lake: Lake) -> str | None:
        """Return the source error from the latest loaded run, if any."""
        return None


@dataclass(frozen=True, kw_only=True)
class ResponseLoader(Loader):
    """Loads saved responses. Rows that `parse` flags with a `fault` are logged against their run and not stored."""

    endpoints: Sequence[str]
    parse: Callable[[DataFrame, Lake], DataFrame]
    store: Store = insert_absent
    # Whether each chain's results are paginated, with every numbered page requiring a valid response.
    paged: bool = False
    # Whether a run's rows depend on earlier runs, so a late-arriving run triggers a reload of the runs after it.
    in_order: bool = False

    @property
    def quarantine(self) -> TableSpec:
        """The table of rejected responses, including their body and verdict."""
        return TableSpec(
            self.name, ["response_id"], partition=None, layer="ops/quarantine"
        )

    @property
    def open_runs(self) -> TableSpec:
        """The table of runs started by the latest load."""
        return TableSpec(self.name, ["run_id"], partition=None, layer="ops/open_runs")

    @property
    def log(self) -> TableSpec:
        """The load log: one row per loaded run, with its status and its response, page, row and failure counts."""
        return TableSpec(self.name, ["run_id"], partition=None, layer="ops/load_log")

    @property
    def faults(self) -> TableSpec:
        """The fault table: one row per run and `fault` (a page with no valid response, or data missing at parse time)."""
        return TableSpec(
            self.name, ["run_id", "fault"], partition=None, layer="ops/load_faults"
        )

    def responses(self, lake: Lake) -> DataFrame:
        """Return the saved responses for this loader's endpoints, including invalid ones."""
        return self._own(read_saved_responses(lake))

    def view(self, lake: Lake) -> DataFrame:
        """Return the valid parsed rows that a load would pass to `store`, without writing them."""
        return _filter_valid_rows(self.parse(self.responses(lake), lake))

    def run(
        self, lake: Lake, reload: bool = False, until: datetime | None = None
    ) -> None:
        """Load new runs and logged runs that have new responses, or all runs if `reload` is set.

        Responses fetched at or after `until` are deferred to a later load. A run is marked complete only after its
        rows are written, so an interrupted load is resumed.
        """
        cursor = FileCursor(lake, "api_responses", self.name)
        is_incremental = lake.table(self.log).exists() and not reload
        if is_incremental and cursor.is_idle:
            lake.table(self.log).recover()
            return
        responses = self.responses(lake)
        if until:
            responses = responses.filter(col("fetched_at") < until)
        if not is_incremental:
            self._load(lake, responses, lit(True))
        elif pending := self._pending(lake, responses, cursor):
            self._load(lake, *pending)
        if not until:
            cursor.advance()

    def read_log(self, lake: Lake) -> DataFrame:
        """Read the load log, reporting started but unfinished runs as `running`."""
        log_table = lake.table(self.log)
        started_df = (
            lake.table(self.open_runs).read().withColumn("status", lit("running"))
        )
        if not log_table.exists():
            return started_df
        running_df = anti_join(started_df, log_table.read(), ["run_id", "responses"])
        return deduplicate_by_source_priority(
            [running_df, log_table.read()], ["run_id"]
        ).select(*log_table.read().columns)

    def last_error(self, lake: Lake) -> str | None:
        latest_run = lake.table(self.log).read().orderBy(desc("run_id")).first()
        return latest_run and latest_run.error_text

    def set_aside(
        self, lake: Lake, responses: DataFrame, run_filter: Column | None = None
    ) -> DataFrame:
        """Quarantine rejected responses and return all responses with their `verdict`, so no body is validated twice."""
        quarantine_table = lake.table(self.quarantine)
        quarantine_table.insert_absent(get_rejected_responses(responses))
        if "verdict" in responses.columns:
            return responses
        rejected_df = (
            quarantine_table.read()
            if run_filter is None
            else quarantine_table.read().filter(run_filter)
        )
        return responses.join(
            rejected_df.select("response_id", "verdict"), "response_id", "left"
        ).fillna(VALID_VERDICT, "verdict")

    def _own(self, responses: DataFrame) -> DataFrame:
        return responses.filter(col("endpoint").isin(*self.endpoints))

    def _pending(
        self, lake: Lake, responses: DataFrame, cursor: FileCursor
    ) -> tuple[DataFrame, Column] | None:
        """Return all responses for pending runs, if any, and a run ID filter that lets scans skip older files."""
        log_table = lake.table(self.log)
        unchecked_df = responses
        log_table.recover()
        if cursor.is_known:
            if (
                min_run_id := self._own(cursor.rows()).agg(F.min("run_id")).first()[0]
            ) is None:
                return None
            unchecked_df = responses.filter(col("run_id") >= min_run_id)
        log_df = log_table.read()
        pending_df = checkpoint_df(
            anti_join(_summarize_runs(unchecked_df), log_df, ["run_id", "responses"])
        )
        pending_count, min_run_id, first_day = pending_df.agg(
            count("*"), F.min("run_id"), F.min(utc_day("began_at"))
        ).first()
        if not pending_count:
            return None
        if self.in_order and "fetched_at" in log_df.columns:
            pending_df = union_all(
                [
                    pending_df,
                    log_df.filter(
                        col("fetched_at") >= pending_df.agg(F.min("began_at")).scalar()
                    ),
                ]
            )
            (pending_count, min_run_id), first_day = (
                pending_df.agg(count("*"), F.min("run_id")).first(),
                None,
            )
        run_filter = col("run_id") >= min_run_id
        candidates_df = filter_since_day(responses, first_day).filter(run_filter)
        return (
            candidates_df.join(
                broadcast_if_small(pending_df, pending_count), "run_id", "left_semi"
            ),
            run_filter,
        )

    def _load(self, lake: Lake, responses: DataFrame, run_filter: Column) -> None:
        open_runs_table = lake.table(self.open_runs)
        faults_table = lake.table(self.faults)
        validated_df, _ = run_concurrently(
            lake.spark,
            [
                lambda: self.set_aside(lake, responses, run_filter),
                lambda: open_runs_table.overwrite(_summarize_runs(responses)),
            ],
        )
        parsed_df = self.parse(validated_df, lake)
        if "fault" in parsed_df.columns:
            parsed_df = checkpoint_df(parsed_df)

        def record_faults() -> DataFrame:
            pages_df = checkpoint_df(self._pages(lake, validated_df))
            faults_df = pages_df.select("run_id", "fault")
            if "fault" in parsed_df.columns:
                faults_df = faults_df.union(
                    parsed_df.select("run_id", "fault").distinct()
                )
            faults_table.replace_groups(
                open_runs_table.read().select("run_id"),
                faults_df.filter("fault IS NOT NULL"),
            )
            return pages_df

        write_rows = partial(
            self.store, lake, self.table, _filter_valid_rows(parsed_df), responses
        )
        _, pages_df = run_concurrently(lake.spark, [write_rows, record_faults])
        lake.table(self.log).merge(
            _run_log(
                pages_df,
                faults_table.read().filter(run_filter),
                self.stored(lake).filter(run_filter),
            )
        )

    def _pages(self, lake: Lake, validated_df: DataFrame) -> DataFrame:
        """Aggregate request attempts by run and page, setting `fault` if no attempt returned a valid response.

        For paginated endpoints, a response without a page number is treated as a separate page.
        """
        page_keys = REQUEST_KEYS
        if self.paged:
            page_label = expr(
                "coalesce('page ' || page_no, 'response ' || response_id)"
            )
            validated_df = validated_df.join(
                lake.raw("api_requests"), "response_id", "left"
            ).withColumn("page", page_label)
            page_keys = ("endpoint", "chain_id", "page")
        has_valid_response = bool_or(col("verdict") == VALID_VERDICT)
        return validated_df.groupBy("run_id", *page_keys).agg(
            F.max("fetched_at").alias("fetched_at"),
            count("*").alias("responses"),
            count_if(col("verdict") != VALID_VERDICT).alias("rejected"),
            when(
                ~has_valid_response,
                concat_ws(" ", lit("no usable answer from"), *page_keys),
            ).alias("fault"),
        )


@dataclass(frozen=True, kw_only=True)
class PositionSampler(Loader):
    """Samples positions from each poll of the position feed."""

    @property
    def log(self) -> TableSpec:
        """The sample log: one row per sampled poll, summarizing its input positions and market snapshots."""
        return TableSpec(
            self.name, ["fetched_at"], partition=None, layer="ops/sample_log"
        )

    def run(self, lake: Lake, reload: bool = False) -> None:
        """Sample new polls and resample those with late-arriving positions or market snapshots.

        Archived samples are never recomputed.
        """
        log_table = lake.table(self.log)
        settings = lake.settings
        log_table.recover()
        is_incremental = log_table.exists() and not reload
        since = None
        cursors = [
            FileCursor(lake, table_name, self.name)
            for table_name in ("position_snapshots", "market_snapshots")
        ]
        if is_incremental and all(cursor.is_known for cursor in cursors):
            if (
                since := union_all(cursor.rows().select("day") for cursor in cursors)
                .agg(F.min("day"))
                .first()[0]
            ) is None:
                return
        positions_df = read_all_tiers(lake, "position_snapshots", since)
        markets_df = read_all_tiers(
            lake, "market_snapshots", since and since - timedelta(days=1)
        )
        polls_df = exclude_archived_rows(
            lake,
            self.table.name,
            summarize_poll_inputs(positions_df, markets_df),
            ["fetched_at"],
        )
        pending_df = checkpoint_df(
            anti_join(polls_df, log_table.read(), polls_df.columns)
            if is_incremental
            else polls_df
        )
        first_day = pending_df.agg(F.min("day")).first()[0]
        if first_day or not is_incremental:
            sample_df = sample_positions(
                filter_since_day(positions_df, first_day),
                filter_since_day(
                    markets_df, first_day and first_day - timedelta(days=1)
                ),
                settings.sampled_markets,
                settings.sampled_suppliers,
                settings.sampled_borrowers,
                polls=pending_df,
            )
            table = lake.table(self.table)
            table.replace_groups(pending_df.select("fetched_at", "day"), sample_df)
            row_counts_df = (
                filter_since_day(table.read(), first_day)
                .groupBy("fetched_at")
                .agg(count("*").alias("rows_written"))
            )
            log_table.merge(
                pending_df.join(row_counts_df, "fetched_at", "left").fillna(
                    0, "rows_written"
                )
            )
        for cursor in cursors:
            cursor.advance()


def read_saved_responses(lake: Lake) -> DataFrame:
    """Read responses from all tiers, including their `verdict` if the lake has already validated them."""
    return (
        read_all_tiers(lake, "api_responses")
        if lake.graded_responses is None
        else lake.graded_responses
    )


@contextmanager
def sharing_responses(lake: Lake, loaders: Iterable[Loader]) -> Iterator[Lake]:
    """Yield a lake in which the initial load reads and validates each response once for all of these loaders.

    Files mix all endpoints, so each loader would otherwise decode every historical response body several times.
    Incremental loads read only the runs that changed, so they get the original lake.
    """
    response_loaders = [
        loader for loader in loaders if isinstance(loader, ResponseLoader)
    ]
    if not response_loaders or any(
        lake.table(loader.log).exists() for loader in response_loaders
    ):
        yield lake
        return
    endpoints = sorted(
        {endpoint for loader in response_loaders for endpoint in loader.endpoints}
    )
    with Folder.scratch(lake.spark, "responses") as folder:
        try:
            lake = replace(
                lake,
                graded_responses=store_graded(
                    read_saved_responses(lake), endpoints, folder
                ),
            )
        except Exception:
            logger.exception(
                "could not share the responses, so each loader reads them itself"
            )
        yield lake


def read_faults(lake: Lake, loaders: Iterable[Loader]) -> DataFrame:
    """Return every `fault` for these loaders, with the run's fetch time and the rows written despite the fault.

    A fault is cleared once a later response resolves it. Loaders that have not run have no faults.
    """
    fault_dfs = [create_literal_df(lake.spark, [], FAULT_SCHEMA)]
    for loader in loaders:
        if (
            isinstance(loader, ResponseLoader)
            and (log_table := lake.table(loader.log)).exists()
        ):
            runs_df = log_table.read().select(
                lit(loader.name).alias("loader"), "run_id", "fetched_at", "rows_written"
            )
            fault_dfs.append(lake.table(loader.faults).read().join(runs_df, "run_id"))
    return union_all(fault_dfs)


def _summarize_runs(responses: DataFrame) -> DataFrame:
    return responses.groupBy("run_id").agg(
        F.min("fetched_at").alias("began_at"),
        F.max("fetched_at").alias("fetched_at"),
        count("*").alias("responses"),
    )


def _filter_valid_rows(rows: DataFrame) -> DataFrame:
    return (
        rows.filter("fault IS NULL").drop("fault") if "fault" in rows.columns else rows
    )


def _run_log(
    pages_df: DataFrame, faults_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Build one log row per run. Any fault marks the run as an error; `error_text` shows the first and counts the rest."""
    input_dfs = [
        pages_df.withColumnRenamed("fault", "failed"),
        faults_df,
        stored_df.selectExpr("run_id", "1 AS written"),
    ]
    error_suffix_sql = (
        "IF(count(fault) > 1, format_string(' (and %d more)', count(fault) - 1), '')"
    )
    return (
        union_all(input_dfs)
        .groupBy("run_id")
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            F.sum("responses").alias("responses"),
            F.sum("rejected").alias("rejected"),
            count("responses").alias("pages"),
            count("failed").alias("failed_pages"),
            count("written").alias("rows_written"),
            expr("IF(count(fault) = 0, 'ok', 'error') AS status"),
            expr(f"min(fault) || {error_suffix_sql} AS error_text"),
        )
        .filter("pages > 0")
    )
