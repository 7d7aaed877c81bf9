"""The health gate: post-run checks for problems that need manual intervention."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from lendlake.functions.times import age_hours
from lendlake.operators.joins import union_all
from lendlake.operators.latest import latest_per_key
from lendlake.session import checkpoint_df
from lendlake.settings import DEFAULTS, Settings

BUILD_JOB = "marts.build"
# Error messages are truncated to fit one line of an alert; the ledger keeps the full text.
MAX_DETAIL_LENGTH = 160


@dataclass(frozen=True)
class HealthReport:
    """Health check findings and overall result. The gate passes unless a finding has `error` severity."""

    findings: DataFrame
    passed: bool


def check_health(
    runs: DataFrame,
    sources: DataFrame,
    settings: Settings = DEFAULTS,
    require_build: bool = True,
) -> HealthReport:
    """Check for jobs whose latest run failed recently, unhealthy or stale sources, and a missing build.

    A finding is downgraded to a warning if its subject or product is listed in `settings.warn_only`.
    """
    cutoff = lit(settings.now - timedelta(hours=settings.health_window_hours))
    failed_jobs = (
        latest_per_key(runs, ["job"], ["run_id"])
        .filter((col("status") == "error") & (col("started_at") > cutoff))
        .selectExpr(
            "'failed_job' AS finding",
            "job AS subject",
            "substring_index(job, '.', 1) AS product",
            f"left(error_text, {MAX_DETAIL_LENGTH}) AS detail",
        )
    )
    stale_sources = (
        sources.withColumn("age_hours", age_hours("last_seen_at", settings.now))
        .filter("last_status <> 'ok' OR age_hours > expected_hours")
        .selectExpr(
            "'stale_source' AS finding",
            "product || '/' || source_id AS subject",
            "product",
            "last_status AS detail",
            "age_hours",
        )
    )
    finding_dfs = [failed_jobs, stale_sources]
    if require_build:
        builds = runs.filter(
            (col("job") == BUILD_JOB)
            & (col("status") == "ok")
            & (col("finished_at") > cutoff)
        )
        missing_build = builds.groupBy().count().filter("count = 0")
        finding_dfs.append(
            missing_build.selectExpr(
                "'no_build' AS finding", f"'{BUILD_JOB}' AS subject"
            )
        )

    is_warn_only = col("subject").isin(*settings.warn_only) | col("product").isin(
        *settings.warn_only
    )
    severity = when(is_warn_only, "warning").otherwise("error").alias("severity")
    findings = checkpoint_df(
        union_all(finding_dfs).select(
            "finding", "subject", severity, "detail", "age_hours"
        )
    )
    return HealthReport(
        findings, passed=findings.filter("severity = 'error'").isEmpty()
    )
