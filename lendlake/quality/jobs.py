"""Standalone jobs that run data quality suites and freshness checks on models computed from `data_dir`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendlake.marts.catalog import MARTS
from lendlake.monitoring.health import BUILD_JOB
from lendlake.monitoring.run_log import RunLog
from lendlake.quality import suites
from lendlake.quality.freshness import FEED_RULES, FreshnessRule, check_lake_freshness
from lendlake.quality.runner import run_checks
from lendlake.quality.strict import get_build_error, run_strict_build
from lendlake.settings import DEFAULTS, Settings
from lendlake.sources.lake import Lake
from lendlake.sources.literals import create_literal_df


def lending_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each check on the market, vault, position and lending TVL marts."""
    return run_checks(
        Lake.scratch(spark, data_dir), "lending", suites.lending_checks()
    ).drop("rule")


def rwa_data_tests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the failure count for each check on the tokenized-asset and cluster marts."""
    return run_checks(
        Lake.scratch(spark, data_dir, settings), "rwa", suites.rwa_checks()
    ).drop("rule")


def pool_reserve_data_tests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the failure count for each check on the pool, liquidation, reserve and fund models."""
    lake = Lake.scratch(spark, data_dir, settings)
    return run_checks(lake, "pool_reserve", suites.pool_reserve_checks(settings)).drop(
        "rule"
    )


def foundation_data_tests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rule and failure count for each check on the registries, raw tables and mart grain."""
    return run_checks(
        Lake.scratch(spark, data_dir, settings),
        "foundation",
        suites.foundation_checks(),
    )


def strict_mart_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a strict build and return each model's status: passed (published), failed, or skipped (upstream failure)."""
    lake = Lake.scratch(spark, data_dir, settings)
    run_log = RunLog(lake, [BUILD_JOB])
    run_log.start(BUILD_JOB)
    run_log.flush()
    results = run_strict_build(lake)
    error = get_build_error(results)
    run_log.finish(
        BUILD_JOB,
        sum(result.published_rows for result in results if result.model in MARTS),
        error,
    )
    run_log.flush()
    return create_literal_df(
        spark,
        [(*result[:-1], "error" if error else "ok") for result in results],
        """model STRING, status STRING, candidate_rows BIGINT, failed_tests BIGINT, failures BIGINT,
        published_rows BIGINT, build_status STRING""",
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    rules: Sequence[FreshnessRule] = FEED_RULES,
) -> DataFrame:
    """Return the age of each feed's latest row as of `settings.now`, with a status of pass, warn or error."""
    return check_lake_freshness(Lake.scratch(spark, data_dir, settings), rules)
