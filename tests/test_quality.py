"""Tests for data quality checks, pre-publish validation, freshness and health checks, using synthetic rows."""

from __future__ import annotations

import json
from collections import Counter
from datetime import timedelta

import pytest

from lendlake import Settings
from lendlake.marts.build import build_mart
from lendlake.marts.catalog import MARTS
from lendlake.monitoring.health import check_health
from lendlake.monitoring.ledger import run_ledger, source_status
from lendlake.quality import jobs, suites
from lendlake.quality.checks import (
    accepted_values,
    count_failures,
    in_range,
    not_null,
    unique,
    find_violations,
)
from lendlake.quality.freshness import FreshnessRule, check_freshness
from lendlake.quality.runner import (
    build_if_valid,
    publish_valid_days,
    run_checks_incrementally,
    run_checks,
    violations_table,
    quarantine_table,
)
from lendlake.quality.strict import run_strict_build
from lendlake.sources.literals import create_literal_df
from lendlake.sources.table import TableSpec
from lendlake.statements import build_statement
from tests.support import (
    at,
    make_date,
    query_duckdb,
    raw_rows,
    collect_rows,
    collect_values,
)

NOW = at(30, 12)


def test_each_check_type_detects_violations(spark):
    nan = float("nan")
    rows = [
        (None, "it's", 0.0),
        (None, None, 100.0),
        ("a", "other", 100.1),
        ("a", "it's", None),
        ("b", "", nan),
    ]
    df = create_literal_df(spark, rows, "key STRING, kind STRING, pct DOUBLE")
    expected = {
        not_null("m", "key"): 2,
        not_null("m", "pct", where="key = 'b'"): 0,
        accepted_values("m", "kind", ["it's", ""]): 1,
        in_range("m", "pct", 0, 100): 2,
        in_range("m", "pct", 1): 1,
        unique("m", "key"): 2,
        unique("m", "key", where="key IS NOT NULL"): 1,
        unique("m", "key", "kind"): 0,
    }
    assert count_failures(df, list(expected)) == expected
    assert count_failures(df.limit(0), list(expected)) == dict.fromkeys(expected, 0)
    violation_counts = Counter(
        collect_values(find_violations(df, list(expected)), "rule")
    )
    assert violation_counts == {
        check.rule: failures for check, failures in expected.items() if failures
    }


def test_violations_are_stored_and_keep_going_skips_model_errors(spark, lake):
    lake.add_raw(
        "market_snapshots",
        raw_rows(spark, "market_snapshots", [{"market_id": "m", "lltv": 2 * 10**18}]),
    )
    checks = [
        in_range("market_daily", "lltv", 0, 1),
        not_null("market_daily", "day"),
        not_null("pool_daily", "typo"),
    ]
    with pytest.raises(Exception, match="typo"):
        run_checks(lake, "suite", checks)
    results_df = run_checks(lake, "suite", checks, keep_going=True)
    assert collect_rows(results_df, "column_name", "failures") == [
        ("day", 0),
        ("lltv", 1),
        ("typo", None),
    ]
    (violation,) = collect_values(
        lake.table(violations_table("suite")).read(), "offender"
    )
    assert json.loads(violation)["market_id"] == "m"


def test_foundation_check_failure_counts_match_sql(spark, small_data_dir):
    loader_by_model = {
        "emode_members": "emode_ingest",
        "token_supply": "token_supply_ingest",
    }
    expected = []
    for check in suites.foundation_checks():
        name = loader_by_model.get(check.model, check.model)
        relation = name if name == "asset_registry" else f"({build_statement(name)})"
        duplicates_clause = f"GROUP BY {', '.join(check.keys)} HAVING count(*) > 1"
        failure_clause = (
            duplicates_clause if check.keys else f"AND NOT ({check.condition})"
        )
        violations = query_duckdb(
            f"SELECT 1 FROM {relation} WHERE ({check.where or 'true'}) {failure_clause}",
            small_data_dir,
        )
        expected.append((*check.id, violations.num_rows))
    assert collect_rows(jobs.foundation_data_tests(spark, small_data_dir)) == sorted(
        expected
    )


def test_every_hourly_mart_has_a_uniqueness_check():
    checked_models = {check.model for check in suites.all_checks() if check.keys}
    assert {name for name, mart in MARTS.items() if mart.hourly} <= checked_models


def test_invalid_day_is_quarantined_and_keeps_published_rows(spark, lake):
    target = TableSpec("facts", ["day", "key"])
    schema = "day DATE, key STRING, pct INT"
    checks = [in_range("facts", "pct", 0, 100), unique("facts", "day", "key")]
    lake.table(target).append(
        create_literal_df(spark, [(make_date(day), "old", 1) for day in (1, 2)], schema)
    )
    batch = [
        (make_date(1), "a", 5),
        (make_date(2), "a", 5),
        (make_date(2), "b", 101),
        (make_date(3), "a", 5),
        (make_date(3), "a", 101),
    ]
    results_df = publish_valid_days(
        lake, target, create_literal_df(spark, batch, schema), checks
    )
    assert collect_rows(results_df) == [
        (make_date(1), 1, 0, True),
        (make_date(2), 2, 1, False),
        (make_date(3), 2, 2, False),
    ]
    assert collect_rows(lake.table(target).read(), "day", "key") == [
        (make_date(1), "a"),
        (make_date(2), "old"),
    ]

    publish_valid_days(
        lake, target, create_literal_df(spark, batch[1:2], schema), checks
    )
    assert (
        collect_rows(lake.table(quarantine_table(target)).read(), "day", "key", "pct")
        == batch[3:]
    )


def test_validated_build_does_not_publish_invalid_data(spark, lake):
    def add_tvl_version(run_id, usd):
        version = {
            "slug": "isolane",
            "chain": "c",
            "tvl_date": make_date(1),
            "run_id": run_id,
            "tvl_usd": usd,
        }
        lake.add_raw("tvl_versions", raw_rows(spark, "tvl_versions", [version]))

    full_refresh_mart = MARTS["lending_tvl_share_daily"]
    incremental_mart = MARTS["market_daily"]
    add_tvl_version(1, 5.0)
    build_mart(lake, full_refresh_mart)
    add_tvl_version(2, -5.0)
    assert build_if_valid(lake, full_refresh_mart) == 1
    assert collect_values(
        lake.table(full_refresh_mart.table).read(), "tvl_net_usd"
    ) == [5]

    snapshots = [{"fetched_at": at(1), "lltv": 2 * 10**18}, {"fetched_at": at(2)}]
    lake.add_raw(
        "market_snapshots",
        raw_rows(spark, "market_snapshots", snapshots, market_id="m"),
    )
    assert build_if_valid(lake, incremental_mart) == 1
    assert lake.table(incremental_mart.table).days() == [make_date(2)]


def test_validation_rejects_lltv_one_base_unit_above_limit(spark, lake):
    mart = MARTS["market_daily"]
    snapshots = [{"fetched_at": at(day), "lltv": 10**18 + day - 1} for day in (1, 2)]
    lake.add_raw(
        "market_snapshots",
        raw_rows(spark, "market_snapshots", snapshots, market_id="m"),
    )
    assert build_if_valid(lake, mart) == 1
    assert (
        lake.table(mart.table).days() == [make_date(1)]
        and "lltv_units" not in lake.table(mart.table).read().columns
    )


def test_strict_build_failure_keeps_published_rows_and_skips_only_downstream_marts(
    spark, lake
):
    def add_vault_snapshot(day, usd):
        vault = {
            "fetched_at": at(day),
            "vault_address": "v",
            "listed": True,
            "total_assets_usd": usd,
        }
        lake.add_raw("vault_snapshots", raw_rows(spark, "vault_snapshots", [vault]))

    add_vault_snapshot(1, 5.0)
    for name in ("vault_daily", "curator_daily"):
        build_mart(lake, MARTS[name])
    add_vault_snapshot(30, -5.0)
    failed_or_skipped = [
        outcome[:6] for outcome in run_strict_build(lake) if outcome.status != "passed"
    ]
    assert failed_or_skipped == [
        ("vault_daily", "failed", 1, 1, 1, 1),
        ("curator_daily", "skipped", None, None, None, 1),
    ]
    assert collect_rows(
        lake.table(violations_table("strict")).read(), "column_name"
    ) == [("total_assets_usd",)]


def test_incremental_checks_revalidate_only_rewritten_partitions(spark, lake):
    mart = MARTS["market_daily"]
    checks = [in_range("market_daily", "lltv", 0, 1)]

    def add_invalid_snapshots(*days):
        snapshots = [{"fetched_at": at(day)} for day in days]
        lake.add_raw(
            "market_snapshots",
            raw_rows(spark, "market_snapshots", snapshots, market_id="m", lltv=-1),
        )

    def get_failure_counts():
        return collect_values(run_checks_incrementally(lake, checks), "failures")

    add_invalid_snapshots(1, 29)
    mart_df = build_mart(lake, mart)
    assert get_failure_counts() == [2]
    # Append a row directly, bypassing the build, to detect whether an old partition is rescanned.
    lake.table(mart.table).append(mart_df.filter(mart_df.day == make_date(1)))
    add_invalid_snapshots(5, 30)
    build_mart(lake, mart)
    assert get_failure_counts() == get_failure_counts() == [3]
    build_mart(lake, mart, since=make_date(5))
    assert get_failure_counts() == [4]
    checks.append(not_null("market_daily", "market_id"))
    assert get_failure_counts() == [0, 5]


def test_freshness_thresholds_are_exclusive(spark):
    age_hours = {"future": -1, "at the limit": 3, "late": 12, "dead": 12.5}
    snapshots = [
        {"market_id": name, "fetched_at": NOW - timedelta(hours=age)}
        for name, age in age_hours.items()
    ]
    rules = [
        FreshnessRule(name, "t", 3, 12, where=f"market_id = '{name}'")
        for name in [*age_hours, "empty"]
    ]
    rules.append(FreshnessRule("empty, warn only", "t", 3, where="false"))
    freshness_df = check_freshness(
        lambda table: raw_rows(spark, "market_snapshots", snapshots), rules, NOW
    )
    assert collect_rows(freshness_df, "age_hours", "status") == [
        (None, "error"),
        (None, "warn"),
        (-1, "pass"),
        (3, "pass"),
        (12, "warn"),
        (12.5, "error"),
    ]


def test_latest_finish_event_determines_run_status(spark):
    events = [
        (1, "start", 1, None),
        (2, "finish", 2, "cancelled"),
        (4, "finish", 1, None),
    ]
    events += [
        (3, "start", 1, None),
        (3, "finish", 3, "success"),
        (3, "finish", 2, "failure"),
    ]
    rows = [
        {"run_id": run_id, "phase": phase, "logged_at": at(1, hour), "outcome": outcome}
        for run_id, phase, hour, outcome in events
    ]
    assert collect_rows(
        run_ledger(raw_rows(spark, "run_events", rows, job="j")),
        "run_id",
        "status",
        "started_at",
    ) == [
        (1, "running", at(1, 1)),
        (2, "skipped", at(1, 2)),
        (3, "ok", at(1, 1)),
        (4, None, at(1, 1)),
    ]


def test_health_check_fails_on_errors_but_not_on_warnings(spark):
    finish_events = [
        {"job": "lend.recovered", "outcome": "error"},
        {"job": "lend.recovered", "outcome": "ok"},
        {"job": "lend.long_ago", "outcome": "error", "logged_at": at(30, 10)},
        {"job": "fund.pools", "outcome": "ok"},
        {"job": "fund.pools", "outcome": "error", "error_text": "é" * 200},
        {
            "job": "rwa.feed",
            "outcome": "ok",
            "product": "rwa",
            "source_id": "slow",
            "expected_hours": 0.5,
        },
        {
            "job": "rwa.feed",
            "outcome": "ok",
            "product": "rwa",
            "source_id": "on time",
            "expected_hours": 1.0,
        },
    ]
    runs = [{"run_id": run_id} | event for run_id, event in enumerate(finish_events)]
    events_df = raw_rows(
        spark, "run_events", runs, phase="finish", logged_at=at(30, 11)
    )
    health_args = (
        run_ledger(events_df),
        source_status(events_df),
        Settings(now=NOW, warn_only=["fund", "rwa/slow"]),
    )

    health = check_health(*health_args)
    assert not health.passed
    assert collect_rows(health.findings) == [
        ("failed_job", "fund.pools", "warning", "é" * 160, None),
        ("no_build", "marts.build", "error", None, None),
        ("stale_source", "rwa/slow", "warning", "ok", 1.0),
    ]
    assert check_health(*health_args, require_build=False).passed
