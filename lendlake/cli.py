"""The command line: `python -m lendlake --help`. A command exits with 1 if something needs a human."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame

from lendlake.analytics import jobs as analytics_jobs
from lendlake.archive import jobs as archive_jobs
from lendlake.archive.repair import repair_archive
from lendlake.archive.tiers import ARCHIVED_TABLES, LOADER_TABLES, get_hot_table
from lendlake.ingest import jobs as ingest_jobs
from lendlake.ingest import legacy
from lendlake.ingest.loaders import LOADERS
from lendlake.marts import jobs as mart_jobs
from lendlake.marts.build import build_mart, build_marts
from lendlake.marts.catalog import HOURLY_MARTS, MARTS
from lendlake.monitoring import jobs as monitoring_jobs
from lendlake.monitoring.drift import (
    latest_schema_changes,
    schema_drift,
    store_profiles,
)
from lendlake.monitoring.gate import check_lake_health
from lendlake.monitoring.stream_log import EXPECTED_HOURS, run_stream
from lendlake.plans import hourly, nightly
from lendlake.plans.legacy_sync import OldDatabase
from lendlake.quality import jobs as quality_jobs
from lendlake.quality.freshness import check_lake_freshness
from lendlake.quality.runner import build_if_valid, run_checks
from lendlake.quality.suites import all_checks
from lendlake.session import get_spark
from lendlake.settings import Settings
from lendlake.sources.compaction import CLUSTERING_COLUMNS, compact_table
from lendlake.sources.lake import Lake, read_input
from lendlake.sources.seeds import load_seeds
from lendlake.streaming import jobs as streaming_jobs


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The modules' own public functions that take a session and an input folder."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


JOBS = discover_jobs(
    hourly,
    nightly,
    ingest_jobs,
    mart_jobs,
    quality_jobs,
    monitoring_jobs,
    archive_jobs,
    analytics_jobs,
    streaming_jobs,
)
LOADERS_BY_NAME = {loader.name: loader for loader in LOADERS}
ONE_TIME_IMPORTS = {
    "pool_snapshots": legacy.import_pool_snapshots,
    "liquidation_events": legacy.import_liquidations,
    "tvl_versions": legacy.import_tvl,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("lendlake").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments) or 0


def _hourly(arguments: argparse.Namespace) -> int:
    """Run every loader, build and test all marts, and end with the health gate."""
    if arguments.plan:
        print("\n".join(hourly.describe_hourly(_load_settings(arguments))))
        return 0
    lake, built = _lake(arguments), True
    old_database = arguments.sync and partial(
        OldDatabase.exported_to, lake.spark, arguments.sync
    )
    try:
        report = hourly.run_hourly(
            lake, _clock(arguments), arguments.strict, old_database
        )
    except hourly.BuildFailed as failure:
        report, built = failure.report, False
    for step in report.steps:
        print(
            f"{step.stage:<5} {step.name:<30} {'FAILED' if step.error else step.row_count:>12}"
        )
    _show_report(report.tests.filter("failures IS DISTINCT FROM 0").orderBy("model"))
    _show_report(report.freshness.filter("status <> 'pass'").orderBy("source_name"))
    _show_report(report.health.findings.orderBy("severity", "subject"))
    return 0 if built and report.health.passed else 1


def _nightly(arguments: argparse.Namespace) -> int:
    """Archive, verify and purge the raw days that have left the hot window."""
    tables = dict.fromkeys(
        [
            *(arguments.table or ARCHIVED_TABLES),
            *(LOADER_TABLES if arguments.loaded else ()),
        ]
    )
    try:
        receipts = nightly.run_nightly(
            _lake(arguments),
            list(tables),
            arguments.dry_run,
            _clock(arguments),
            not arguments.keep_late_rows,
        )
    except nightly.ArchiveMismatch as mismatch:
        print(f"stopped before a purge, as these days did not verify: {mismatch}")
        return 1
    _show_report(
        receipts.groupBy("table_name", "state")
        .sum("row_count")
        .toDF("table", "state", "rows")
        .orderBy("table")
    )
    return 0


def _compact(arguments: argparse.Namespace) -> None:
    """Merge the small files of the raw days before today into a few ordered ones."""
    lake = _lake(arguments)
    for name in arguments.table or CLUSTERING_COLUMNS:
        if get_hot_table(lake, name).exists():
            before, after = (
                compact_table(lake, name)
                .groupBy()
                .sum("files_before", "files_after")
                .first()
            )
            print(f"{name}: {before or 0} files, now {after or 0}")


def _repair(arguments: argparse.Namespace) -> None:
    """Show the rows in which the days that are due differ from their archive, and write those days again."""
    lake = replace(_lake(arguments), data_dir=None)
    repair_archive(lake, arguments.table, lake.settings.first_hot_day).orderBy(
        "day"
    ).show(truncate=80)


def _drift(arguments: argparse.Namespace) -> int:
    """Profile new responses, and show the fields that appeared, vanished or changed type in each newest run."""
    changes = latest_schema_changes(schema_drift(store_profiles(_lake(arguments))))
    _show_report(changes.orderBy("endpoint", "path"))
    return 0 if changes.filter("drift <> 'new'").isEmpty() else 1


def _load(arguments: argparse.Namespace) -> int:
    """Run one loader, and report what was wrong with its newest run, if anything."""
    lake = _lake(arguments)
    loader = LOADERS_BY_NAME[arguments.loader]
    loader.run(lake, reload=arguments.reload)
    error = loader.last_error(lake)
    print(f"{loader.name}: {error or 'ok'}")
    return 1 if error else 0


def _test(arguments: argparse.Namespace) -> int:
    """Run all data tests and show those that fail. Their offending rows are stored under ops/violations."""
    lake = _lake(arguments)
    failed = run_checks(lake, "manual", all_checks(lake.settings)).filter(
        "failures > 0"
    )
    _show_report(failed.orderBy("model"))
    return 0 if failed.isEmpty() else 1


def _health(arguments: argparse.Namespace) -> int:
    """Grade the sources' freshness and run the health gate, without loading or building anything."""
    lake = _lake(arguments)
    health = check_lake_health(lake, not arguments.no_build_needed)
    _show_report(check_lake_freshness(lake).orderBy("source_name"))
    _show_report(health.findings.orderBy("severity", "subject"))
    return 0 if health.passed else 1


def _build(arguments: argparse.Namespace) -> int:
    """Build marts outside the hourly run: to backfill them, rebuild them in full or publish them behind their tests."""
    build = partial(
        build_if_valid if arguments.gate else build_mart,
        since=arguments.since,
        full=arguments.full,
    )
    results = build_marts(_lake(arguments), arguments.mart or HOURLY_MARTS, build)
    for name, result in results.items():
        print(
            f"{name:<30} {result:>12} violations"
            if arguments.gate
            else f"{name:<30} {result.count():>12} rows"
        )
    return 1 if arguments.gate and any(results.values()) else 0


def _import(arguments: argparse.Namespace) -> int:
    """Import a table of an old database, given as Parquet, and print the receipts."""
    lake = _lake(arguments)
    if arguments.table == "legacy_history":
        receipts = OldDatabase.exported_to(lake.spark, arguments.source).sync(
            lake, arguments.run_id, arguments.full
        )
    else:
        source = read_input(lake.spark, arguments.source, arguments.table)
        receipts = [ONE_TIME_IMPORTS[arguments.table](lake, source, arguments.run_id)]
    for receipt in receipts:
        outcome = (
            receipt.error_text
            or f"read {receipt.rows_read} rows, wrote {receipt.rows_written}"
        )
        print(f"{receipt.source_table}: {outcome}")
    return 1 if any(receipt.error_text for receipt in receipts) else 0


def _adopt(arguments: argparse.Namespace) -> None:
    """Copy raw tables into the lake, where the nightly run can archive them."""
    nightly.copy_inputs(
        _lake(arguments), arguments.source, arguments.table or ARCHIVED_TABLES
    )


def _seeds(arguments: argparse.Namespace) -> None:
    """Replace the lake's registries by CSV files, and show the entries that repeat a key."""
    registry = load_seeds(
        _lake(arguments), arguments.folder, "\r\n" if arguments.crlf else "\n"
    )
    _show_report(
        registry.filter("repeated_key").select(
            "entry_id", "kind", "ticker", "chain_id", "address"
        )
    )


def _retired(arguments: argparse.Namespace) -> None:
    """List the files of purged, compacted or emptied partitions that are still in storage and may be deleted."""
    for row in _lake(arguments).retired_files().toLocalIterator():
        print(row.path)


def _stream(arguments: argparse.Namespace) -> int:
    """Run a stream over the Parquet files that land in a folder, as a job that the health gate watches."""
    lake = _lake(arguments)
    stream = streaming_jobs.STREAMS[arguments.name]
    options = {"every": arguments.every, "files_per_batch": arguments.files_per_batch}
    run = run_stream(
        lake,
        stream,
        arguments.landing,
        arguments.expected_hours,
        _clock(arguments),
        **options,
    )
    print(f"{run.job}: {run.error_text or 'ok'}")
    return 1 if run.error_text else 0


def _run(arguments: argparse.Namespace) -> None:
    """Run one job on its own, and write its result or show its first rows."""
    job = JOBS[arguments.job]
    options = (
        {"settings": _load_settings(arguments)}
        if "settings" in inspect.signature(job).parameters
        else {}
    )
    rows = job(get_spark(arguments.master), arguments.data, **options)
    if arguments.output:
        rows.write.parquet(arguments.output)
    else:
        rows.show()


def _list(arguments: argparse.Namespace) -> None:
    """List the jobs that `run` takes."""
    for name, job in JOBS.items():
        print(f"{name:<30} {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument("--master", help="Spark master, if not given to spark-submit")
    session.add_argument(
        "--settings", metavar="FILE", help="TOML file that overrides default settings"
    )
    session.add_argument(
        "--now",
        type=_instant,
        help="run as of this ISO time (UTC unless it says otherwise)",
    )
    lake = argparse.ArgumentParser(add_help=False, parents=[session])
    lake.add_argument(
        "--lake", required=True, help="folder that holds everything the jobs write"
    )
    lake.add_argument(
        "--data", help="folder of delivered raw tables, which is only read"
    )

    parser = argparse.ArgumentParser(
        prog="lendlake", description="Lending and tokenized-asset analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        added = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        added.set_defaults(command=command)
        return added

    archivable = ARCHIVED_TABLES + LOADER_TABLES
    table = {
        "action": "append",
        "choices": archivable,
        "metavar": "TABLE",
        "help": "only this table",
    }
    command = add(_hourly, lake)
    command.add_argument("--plan", action="store_true", help="only print the steps")
    command.add_argument(
        "--strict",
        action="store_true",
        help="let a failing test block its model and fail the run",
    )
    command.add_argument(
        "--sync", metavar="FOLDER", help="first sync the old database, given as Parquet"
    )
    command = add(_nightly, lake)
    command.add_argument(
        "--loaded",
        action="store_true",
        help="also saved responses and the loaders' snapshots",
    )
    command.add_argument("--table", **table)
    command.add_argument(
        "--dry-run", action="store_true", help="export and verify, but purge nothing"
    )
    command.add_argument(
        "--keep-late-rows",
        action="store_true",
        help="leave rows that came for purged days hot",
    )
    add(_compact, lake).add_argument(
        "--table", **table | {"choices": CLUSTERING_COLUMNS}
    )
    add(_repair, lake).add_argument("table", choices=ARCHIVED_TABLES, metavar="table")
    add(_drift, lake)
    command = add(_load, lake)
    command.add_argument("loader", choices=LOADERS_BY_NAME, metavar="loader")
    command.add_argument(
        "--reload",
        action="store_true",
        help="also go over the runs that are already logged",
    )
    add(_test, lake)
    add(_health, lake).add_argument(
        "--no-build-needed", action="store_true", help="do not expect a recent build"
    )
    command = add(_build, lake)
    command.add_argument(
        "--mart", action="append", choices=MARTS, metavar="MART", help="only this mart"
    )
    command.add_argument(
        "--since",
        type=date.fromisoformat,
        help="recompute from this day instead of the lookback",
    )
    command.add_argument(
        "--full",
        action="store_true",
        help="recompute all days, from hot and archived rows",
    )
    command.add_argument(
        "--gate",
        action="store_true",
        help="keep the stored rows where the new ones fail a test",
    )
    command = add(_import, lake)
    command.add_argument("table", choices=["legacy_history", *ONE_TIME_IMPORTS])
    command.add_argument("source", help="folder that holds the old table")
    command.add_argument(
        "--run-id", type=int, required=True, help="id to record the import under"
    )
    command.add_argument(
        "--full",
        action="store_true",
        help="rescan all history for rows that were written late",
    )
    command = add(_adopt, lake)
    command.add_argument("source", help="folder of raw tables to copy")
    command.add_argument("--table", **table)
    command = add(_seeds, lake)
    command.add_argument("folder", help="folder of CSV files")
    command.add_argument(
        "--crlf", action="store_true", help="the files have Windows line ends"
    )
    add(_retired, lake)
    command = add(_stream, lake)
    command.add_argument("name", choices=streaming_jobs.STREAMS)
    command.add_argument("--landing", required=True, help="folder in which files land")
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="e.g. '1 minute'; without it, catch up and stop",
    )
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--expected-hours",
        type=float,
        default=EXPECTED_HOURS,
        help="longest time without progress",
    )
    command = add(_run, session)
    command.add_argument("job", choices=JOBS, metavar="job")
    command.add_argument("--data", required=True, help="folder of raw tables")
    command.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    add(_list)
    return parser


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _load_settings(arguments: argparse.Namespace) -> Settings:
    now = arguments.now or datetime.now(UTC)
    return (
        Settings.from_toml(arguments.settings, now=now)
        if arguments.settings
        else Settings(now=now)
    )


def _clock(arguments: argparse.Namespace) -> Callable[[], datetime] | None:
    return None if arguments.now else partial(datetime.now, UTC)


def _lake(arguments: argparse.Namespace) -> Lake:
    return Lake.at(
        get_spark(arguments.master),
        arguments.lake,
        arguments.data,
        _load_settings(arguments),
    )


def _show_report(report: DataFrame) -> None:
    if rows := report.count():
        report.show(rows, truncate=80)
