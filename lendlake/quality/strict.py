"""Strict builds: each model is validated before publishing, and a failure blocks all downstream models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from lendlake.marts.build import (
    compute_for_validation,
    first_day_to_build,
    read_model,
    store_mart,
)
from lendlake.marts.catalog import MARTS, STAGES, VIEWS
from lendlake.quality.runner import find_failures, store_violations
from lendlake.quality.suites import pre_publish_checks, model_checks
from lendlake.session import run_concurrently
from lendlake.sources.folder import Folder
from lendlake.sources.lake import Lake

logger = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"


class ModelBuildResult(NamedTuple):
    """A model's build result. `published_rows` counts the rows visible to readers, from this or earlier builds."""

    model: str
    status: str
    candidate_rows: int | None = None
    failed_tests: int | None = None
    failures: int | None = None
    published_rows: int = 0
    error: str | None = None


def run_strict_build(lake: Lake) -> list[ModelBuildResult]:
    """Build the hourly marts and validate the views that have checks, in dependency order.

    A failed or skipped model keeps its previously published data and blocks only its downstream models. Violations
    are stored under the `strict` suite.
    """
    checks = model_checks(lake.settings)
    views = list(dict.fromkeys(check.model for check in checks if check.model in VIEWS))
    results: dict[str, ModelBuildResult] = {}
    violation_dfs: list[DataFrame] = []

    def validate_model(name: str, df: DataFrame) -> ModelBuildResult:
        failure_counts, model_violation_dfs = find_failures(
            df, pre_publish_checks(name, checks)
        )
        violation_dfs.extend(model_violation_dfs)
        failed_rules = [check.rule for check, count in failure_counts.items() if count]
        error = f"failed {'; '.join(failed_rules)}" if failed_rules else None
        return ModelBuildResult(
            name,
            FAILED if failed_rules else PASSED,
            df.count(),
            len(failed_rules),
            sum(failure_counts.values()),
            0,
            error,
        )

    def build_model(name: str) -> ModelBuildResult:
        if name in VIEWS:
            return validate_model(name, read_model(lake, name))
        mart = MARTS[name]
        first_day = first_day_to_build(lake, mart)
        with Folder.scratch(lake.spark, "candidate") as staging_dir:
            candidate_df = staging_dir.store(
                compute_for_validation(lake, mart, first_day)
            )
            if (result := validate_model(name, candidate_df)).status == PASSED:
                store_mart(lake, mart, candidate_df.drop(*mart.evidence), first_day)
        return result

    def try_build_model(name: str) -> ModelBuildResult:
        upstream_failed = any(
            results[dependency].status != PASSED
            for dependency in upstream_of(name) & results.keys()
        )
        try:
            result = (
                ModelBuildResult(name, SKIPPED)
                if upstream_failed
                else build_model(name)
            )
        except Exception as error:
            logger.exception("%s failed", name)
            result = ModelBuildResult(
                name, FAILED, error=f"{type(error).__name__}: {error}"
            )
        return result._replace(published_rows=_count_published_rows(lake, result))

    for stage in [
        views,
        *([mart.name for mart in marts if mart.hourly] for marts in STAGES),
    ]:
        results |= zip(
            stage,
            run_concurrently(
                lake.spark, [partial(try_build_model, name) for name in stage]
            ),
        )
    store_violations(lake, "strict", violation_dfs)
    return list(results.values())


def get_build_error(results: Sequence[ModelBuildResult]) -> str | None:
    """Return the combined error message of a strict build, or None if it succeeded."""
    return (
        "; ".join(
            f"{result.model}: {result.error}" for result in results if result.error
        )
        or None
    )


def upstream_of(name: str) -> set[str]:
    """Return a model's direct and transitive dependencies."""
    model = MARTS[name].model if name in MARTS else VIEWS.get(name)
    direct_dependencies = {*model.inputs, *model.sums_up} if model else set()
    return direct_dependencies.union(*map(upstream_of, direct_dependencies))


def _count_published_rows(lake: Lake, result: ModelBuildResult) -> int:
    if result.model in VIEWS:
        return result.candidate_rows if result.status == PASSED else 0
    table = lake.table(MARTS[result.model].table)
    return table.read().count() if table.exists() else 0
