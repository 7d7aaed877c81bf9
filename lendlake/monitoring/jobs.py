"""Standalone jobs that build monitoring reports from the tables in `data_dir`."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendlake.archive.tiers import read_by_key
from lendlake.functions.times import start_of_day
from lendlake.monitoring import audits, drift, ledger, silence
from lendlake.monitoring.health import check_health
from lendlake.settings import DEFAULTS, Settings
from lendlake.sources.lake import Lake, read_input

logger = logging.getLogger(__name__)


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per job run, with its timestamps and status."""
    return ledger.run_ledger(read_input(spark, data_dir, "run_events"))


def source_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the status of each source as of its latest attempt."""
    return ledger.refresh_source_status(Lake.scratch(spark, data_dir))


def health_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the health gate, log whether it passed and return its findings."""
    events = read_input(spark, data_dir, "run_events")
    report = check_health(
        ledger.run_ledger(events), ledger.source_status(events), settings
    )
    logger.log(
        logging.INFO if report.passed else logging.WARNING,
        "health gate passed: %s",
        report.passed,
    )
    return report.findings


def source_silence_alarms(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    expected_hours: Mapping[str, float] = silence.EXPECTED_HOURS,
) -> DataFrame:
    """Return each period in which a source had no valid response for longer than expected, and when it recovered."""
    return silence.refresh_alarms(
        Lake.scratch(spark, data_dir, settings), expected_hours
    )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every response field per endpoint and run, and whether it was added, removed or changed type."""
    return drift.schema_drift(drift.store_profiles(Lake.scratch(spark, data_dir)))


def liquidation_redeliveries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Use the key index to find liquidations fetched in the lookback window that were delivered more than once."""
    lake = Lake.scratch(spark, settings=settings)
    name = "liquidation_events"
    lake.add_raw(name, read_input(spark, data_dir, name))
    recent = read_input(spark, data_dir, name).filter(
        col("fetched_at") >= start_of_day(settings.lookback_start)
    )
    return audits.redeliveries(read_by_key(lake, name, recent.select("event_id")))


def partial_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows and daily closing rows written by failed or unfinished runs."""
    snapshots = {
        name: read_input(spark, data_dir, name) for name in audits.SNAPSHOT_ENTITY_KEYS
    }
    return audits.partial_runs(snapshots, run_ledger(spark, data_dir))


def market_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each market's daily history, with the number of source outage days in each."""
    return audits.market_day_gaps(read_input(spark, data_dir, "market_snapshots"))


def tvl_restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third-party TVL records that changed after they were first fetched."""
    return audits.tvl_restatements(read_input(spark, data_dir, "tvl_versions"))
