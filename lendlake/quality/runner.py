"""Run data quality checks against a lake, either after a build or as a quality gate before publishing."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get_json_object, lit

from lendlake.archive.tiers import get_hot_table, read_by_key
from lendlake.marts.build import (
    compute_for_validation,
    first_day_to_build,
    first_untested_day,
    is_loaded,
    mark_rewritten,
    mark_tested,
    read_model,
    repair_mart,
    store_mart,
)
from lendlake.marts.catalog import MARTS, VIEWS, Mart, WriteMode
from lendlake.operators.joins import broadcast_if_small, semi_join, anti_join, union_all
from lendlake.quality.checks import (
    CHECK_ID_COLUMNS,
    Check,
    count_failures,
    find_duplicate_keys,
    violates_any,
    find_violations,
)
from lendlake.quality.suites import all_checks, pre_publish_checks
from lendlake.session import checkpoint_df, run_concurrently
from lendlake.sources.arrivals import FileCursor
from lendlake.sources.day_files import compute_day_digests, find_first_changed_day
from lendlake.sources.lake import Lake
from lendlake.sources.literals import create_literal_df, create_empty_df
from lendlake.sources.schemas import RAW_TABLES
from lendlake.sources.table import TableSpec

logger = logging.getLogger(__name__)

_ID_SCHEMA = ", ".join(f"{name} STRING" for name in CHECK_ID_COLUMNS)
_TESTED_RULES_KEY = "tested-rules"


def violations_table(suite: str) -> TableSpec:
    """Return the spec of the table that stores the violations from a suite's latest run."""
    return TableSpec(suite, partition=None, layer="ops/violations")


def quarantine_table(target: TableSpec) -> TableSpec:
    """Return the spec of the quarantine table for rows that blocked their day partition from being published."""
    return TableSpec(target.name, layer="ops/withheld")


def run_checks(
    lake: Lake,
    suite: str,
    checks: Sequence[Check],
    keep_going: bool = False,
    since: Mapping[str, date] | None = None,
) -> DataFrame:
    """Run a suite of checks, store its violations, and return one row per check with its `failures` count.

    With `keep_going`, an unreadable model does not stop the others, and its checks report null failures. A model listed
    in `since` is checked from that day onward, and the suite's stored violations for earlier days are retained.
    """
    table, since = lake.table(violations_table(suite)), since or {}
    table.recover()

    def validate_model(model: str) -> tuple[dict[Check, int], list[DataFrame]]:
        model_checks = [check for check in checks if check.model == model]
        try:
            if model in since:
                return _rerun_model_checks(
                    lake, model, model_checks, since[model], table.read()
                )
            return find_failures(read_model(lake, model), model_checks)
        except Exception:
            if not keep_going:
                raise
            logger.exception("could not test %s", model)
            return {}, []

    failure_counts, violation_dfs = {}, []
    models = dict.fromkeys(check.model for check in checks)
    for model_counts, model_violation_dfs in run_concurrently(
        lake.spark, [partial(validate_model, model) for model in models]
    ):
        failure_counts |= model_counts
        violation_dfs += model_violation_dfs
    store_violations(lake, suite, violation_dfs)
    results = [(*check.id, failure_counts.get(check)) for check in checks]
    return create_literal_df(lake.spark, results, f"{_ID_SCHEMA}, failures BIGINT")


def run_checks_incrementally(lake: Lake, checks: Sequence[Check]) -> DataFrame:
    """Return `run_checks` results for all days, rechecking only the mart days rewritten since the last call.

    A row-wise view of a raw table is checked from the earliest day with new rows, however late they arrived, and a
    loaded table from the earliest day whose files changed. Falls back to a full run if the checks have changed, or if
    the previous call was interrupted or could not read a model.
    """
    check_ids = [list(check.id) for check in checks]
    models = {check.model for check in checks}
    can_resume = lake.note(_TESTED_RULES_KEY) == check_ids
    since = {
        model: day
        for model in models
        if can_resume and (day := first_untested_day(lake, model))
    }
    sources = {
        model: VIEWS[model].inputs[0]
        for model in models
        if model in VIEWS and VIEWS[model].row_wise
    }
    cursors = {
        model: FileCursor(lake, source, f"tests-{model}")
        for model, source in sources.items()
    }
    # Retiring a file since the last run may have removed a violation, making the stored results stale.
    retirement_marks = {
        model: get_hot_table(lake, source).retirement_mark()
        for model, source in sources.items()
    }
    for model, cursor in cursors.items():
        if (
            can_resume
            and cursor.is_known
            and cursor.remembered == retirement_marks[model]
            and (day := _first_new_day(cursor))
        ):
            since[model] = day
    digests_by_model = {
        model: compute_day_digests(read_model(lake, model))
        for model in models
        if is_loaded(lake, model)
    }
    for model, digests in digests_by_model.items():
        if can_resume and (
            day := find_first_changed_day(lake.note(f"tested-files-{model}"), digests)
        ):
            since[model] = day
    lake.set_note(_TESTED_RULES_KEY, None)
    results_df = run_checks(lake, "hourly", checks, keep_going=True, since=since)
    for model in models:
        mark_tested(lake, model)
    for model, cursor in cursors.items():
        cursor.advance(retirement_marks[model])
    for model, digests in digests_by_model.items():
        lake.set_note(f"tested-files-{model}", digests)
    if results_df.filter("failures IS NULL").isEmpty():
        lake.set_note(_TESTED_RULES_KEY, check_ids)
    return results_df


def find_failures(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[dict[Check, int], list[DataFrame]]:
    """Return the failure count for each of a model's checks, along with any violations."""
    failure_counts = count_failures(df, checks)
    failed_checks = [check for check, count in failure_counts.items() if count]
    return failure_counts, (
        [checkpoint_df(find_violations(df, failed_checks))] if failed_checks else []
    )


def store_violations(
    lake: Lake, suite: str, violation_dfs: Sequence[DataFrame]
) -> None:
    empty_df = create_empty_df(lake.spark, f"{_ID_SCHEMA}, offender STRING")
    lake.table(violations_table(suite)).overwrite(union_all([empty_df, *violation_dfs]))


def publish_valid_days(
    lake: Lake,
    target: TableSpec,
    batch_df: DataFrame,
    checks: Sequence[Check],
    validation_columns: Sequence[str] = (),
) -> DataFrame:
    """Overwrite each day partition of the target whose batch rows all pass; failing days keep their existing rows.

    Returns `candidate_rows`, `violations` and `published` for each day in the batch. The `validation_columns` are
    checked but not published.
    """
    batch_df = checkpoint_df(batch_df)
    invalid_df, valid_df = batch_df.filter(violates_any(checks)), batch_df.filter(
        ~violates_any(checks)
    )
    for check in checks:
        if check.keys:
            duplicate_keys_df = find_duplicate_keys(batch_df, check)
            invalid_df = invalid_df.unionByName(
                semi_join(valid_df, duplicate_keys_df, check.keys)
            )
            valid_df = anti_join(valid_df, duplicate_keys_df, check.keys)
    invalid_df = checkpoint_df(invalid_df)

    flags_df = union_all(
        [
            batch_df.selectExpr("day", "1 AS candidate"),
            invalid_df.selectExpr("day", "1 AS offender"),
        ]
    )
    summary_df = flags_df.groupBy("day").agg(
        F.count("candidate").alias("candidate_rows"),
        F.count("offender").alias("violations"),
        (F.count("offender") == 0).alias("published"),
    )
    valid_days = [row.day for row in summary_df.filter("published").collect()]
    publishable_df = batch_df.filter(col("day").isin(valid_days)).drop(
        *validation_columns
    )
    run_concurrently(
        lake.spark,
        [
            lambda: lake.table(quarantine_table(target)).replace_partitions(
                invalid_df, also=valid_days
            ),
            lambda: lake.table(target).replace_partitions(publishable_df),
        ],
    )
    return summary_df


def build_if_valid(
    lake: Lake, mart: Mart, since: date | None = None, full: bool = False
) -> int:
    """Build a mart, publish only data that passes its checks, and return the number of blocking violations.

    Violations block only the affected days of an incremental mart, but block a rebuilt mart entirely.
    """
    checks = pre_publish_checks(mart.name, all_checks(lake.settings))
    first_day = first_day_to_build(lake, mart, since, full)
    batch_df = compute_for_validation(lake, mart, first_day)
    if mart.write is not WriteMode.REBUILD:
        mark_rewritten(lake, mart, first_day)
        summary_df = publish_valid_days(
            lake, mart.table, batch_df, checks, mart.evidence
        )
        repair_mart(lake, mart)
        return summary_df.agg(F.sum("violations")).first()[0] or 0
    batch_df = checkpoint_df(batch_df)
    total_failures = sum(count_failures(batch_df, checks).values())
    if not total_failures:
        store_mart(lake, mart, batch_df.drop(*mart.evidence))
    return total_failures


def _first_new_day(cursor: FileCursor) -> date | None:
    """Return the earliest day among the new rows, or None if they are unreadable, which their checks then report."""
    try:
        return (
            date.max
            if cursor.is_idle
            else cursor.rows().agg(F.min("day")).first()[0] or date.max
        )
    except Exception:
        logger.exception("could not read the rows that have arrived")
        return None


def _rerun_model_checks(
    lake: Lake,
    model: str,
    checks: Sequence[Check],
    since: date,
    stored_violations_df: DataFrame,
) -> tuple[dict[Check, int], list[DataFrame]]:
    recent_df = read_model(lake, model, since)
    violations = (
        [find_violations(recent_df, partition_checks)]
        if (
            partition_checks := [
                check for check in checks if _is_partition_local(check)
            ]
        )
        else []
    )
    for check in checks:
        previous_violations_df = stored_violations_df.filter(
            array(*CHECK_ID_COLUMNS) == lit(list(check.id))
        )
        if _is_partition_local(check):
            violations.append(
                previous_violations_df.filter(
                    get_json_object("offender", "$.day").cast("date") < since
                )
            )
        elif previous_violations_df.isEmpty():
            # The keys were unique before, so any new duplicate must involve a rewritten day.
            keys_df = recent_df.select(*check.keys)
            candidate_df = _read_candidate_rows(lake, model, keys_df)
            violations.append(
                find_violations(
                    semi_join(candidate_df, broadcast_if_small(keys_df), check.keys),
                    [check],
                )
            )
        else:
            violations.append(find_violations(read_model(lake, model), [check]))
    violations = checkpoint_df(union_all(violations))
    failure_counts = {
        tuple(check_id): count
        for *check_id, count in violations.groupBy(*CHECK_ID_COLUMNS).count().collect()
    }
    return {check: failure_counts.get(check.id, 0) for check in checks}, [violations]


def _read_candidate_rows(lake: Lake, model: str, keys_df: DataFrame) -> DataFrame:
    """Read a superset of the model's rows with these keys, pruning by the key index if the key columns match it."""
    spec = (
        MARTS[model].table
        if model in MARTS
        else RAW_TABLES[VIEWS[model].inputs[0]].spec
    )
    if set(keys_df.columns) != set(spec.keys):
        return read_model(lake, model)
    if model in MARTS:
        return lake.table(spec).read_holding(keys_df)
    return read_model(
        lake,
        model,
        read_by_key(lake, spec.name, keys_df).agg(F.min("day")).first()[0] or date.max,
    )


def _is_partition_local(check: Check) -> bool:
    return not check.keys or "day" in check.keys
