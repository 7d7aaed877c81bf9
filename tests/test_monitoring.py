"""Test source freshness, response schema drift and time intervals. Rows constructed in these tests are synthetic."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from lendlake.analytics.spans import compute_market_interest, build_vault_terms_history
from lendlake.ingest.loaders import LOADERS
from lendlake.monitoring.drift import (
    latest_schema_changes,
    schema_drift,
    store_profiles,
)
from lendlake.monitoring.gate import check_lake_health
from lendlake.monitoring.jobs import response_schema_drift
from lendlake.monitoring.ledger import SOURCE_STATUS
from lendlake.monitoring.run_log import RunLog
from lendlake.monitoring.silence import EXPECTED_HOURS, refresh_alarms
from lendlake.statements import build_statement
from tests.support import (
    at,
    list_data_files,
    make_date,
    query_duckdb,
    raw_rows,
    make_response,
    collect_rows,
    collect_values,
)


def add_responses(lake, *responses, **defaults):
    lake.add_raw(
        "api_responses", raw_rows(lake.spark, "api_responses", responses, **defaults)
    )


def test_only_valid_response_clears_alarm(lake):
    def collect_alarms(hour):
        alarms_df = refresh_alarms(lake.with_settings(now=at(30, hour)), {"feed": 2.5})
        return collect_rows(
            alarms_df,
            "last_answer_at",
            "raised_at",
            "cleared_at",
            "silent_hours",
            "is_open",
        )

    assert collect_alarms(0) == [(None, None, None, None, True)]
    add_responses(
        lake,
        *(
            make_response("x", {}, fetched_at=ts)
            for ts in (at(30), at(30, 2, 30), at(30, 9))
        ),
    )
    add_responses(lake, make_response("x", {"errors": []}, fetched_at=at(30, 6)))
    assert collect_alarms(7) == [(at(30, 2, 30), at(30, 5), None, 4.5, True)]
    assert (
        collect_alarms(9)
        == collect_alarms(9)
        == [(at(30, 2, 30), at(30, 5), at(30, 9), 6.5, False)]
    )


def test_successful_empty_loads_do_not_mask_stale_sources(lake):
    def log_runs_and_collect_findings(day):
        lake_at_day = lake.with_settings(now=at(day, 1))
        run_log = RunLog(lake_at_day, [loader.job for loader in LOADERS])
        for loader in LOADERS:
            run_log.finish(loader.job, 0, source=loader.source)
        run_log.flush()
        health = check_lake_health(
            lake_at_day, require_build=False, require_answers=True
        )
        return collect_rows(health.findings, "finding", "detail", "age_hours")

    add_responses(
        lake,
        *(make_response("x", {}, source_id=source) for source in EXPECTED_HOURS),
        fetched_at=at(1),
    )
    assert log_runs_and_collect_findings(1) == []
    assert log_runs_and_collect_findings(11) == [("stale_source", "silent", 241)] * 9
    assert (
        collect_values(lake.table(SOURCE_STATUS).read(), "last_seen_at") == [at(1)] * 9
    )


def test_schema_drift_reports_renamed_fields_and_type_changes(lake):
    def collect_drift(run_id):
        drift_df = schema_drift(store_profiles(lake)).filter(f"run_id = {run_id}")
        return {
            path: details
            for path, *details in collect_rows(
                drift_df, "path", "occurrences", "value_types", "drift"
            )
        }

    add_responses(
        lake,
        make_response(
            "x", {"items": [{"usd": 1, "apy": 0.5, "note": None}, 7]}, run_id=1
        ),
    )
    add_responses(lake, make_response("x", '{"items": [', run_id=2))
    add_responses(
        lake,
        make_response(
            "x",
            '{"items": [{"dollars": 1, "apy": 2, "apy": "0.5", "note": true}, 8]}',
            run_id=4,
        ),
    )
    assert collect_drift(4) == {
        "$.items": [1, "array", "same"],
        "$.items[]": [2, "number,object", "same"],
        "$.items[].apy": [1, "string", "retyped"],
        "$.items[].dollars": [1, "number", "new"],
        "$.items[].note": [1, "boolean", "same"],
        "$.items[].usd": [0, None, "missing"],
    }
    files_before = list_data_files(lake.root)
    assert (
        latest_schema_changes(schema_drift(store_profiles(lake))).count() == 3
        and list_data_files(lake.root) == files_before
    )

    add_responses(
        lake,
        make_response("x", {}, run_id=3),
        make_response("x", '{"a":' * 30 + "[]" + "}" * 30, run_id=4),
    )
    updated_drift = collect_drift(4)
    assert (
        updated_drift["$" + ".a" * 30] == [1, "array", "new"]
        and updated_drift["$.items"][2] == "new"
        and len(updated_drift) == 35
    )


def test_drift_report_matches_recursive_json_traversal(spark, small_data_dir):
    json_types = {
        list: "array",
        bool: "boolean",
        int: "number",
        float: "number",
        dict: "object",
        str: "string",
    }
    map_paths = {
        ("chain_tvl", "$.chainTvls"),
        ("open_interest", "$.data"),
        ("open_interest", "$.data.*"),
    }
    profiles = defaultdict(lambda: defaultdict(Counter))

    def profile_json(run_key, path, value):
        profiles[run_key][path][json_types.get(type(value))] += 1
        for key, member in value.items() if isinstance(value, dict) else ():
            profile_json(
                run_key,
                f"{path}.{'*' if (run_key[0], path) in map_paths else key}",
                member,
            )
        for element in value if isinstance(value, list) else ():
            profile_json(run_key, f"{path}[]", element)

    valid_responses_sql = f"FROM api_responses SEMI JOIN ({build_statement('response_triage')} WHERE verdict = 'good') USING (response_id)"
    for row in query_duckdb(valid_responses_sql, small_data_dir).to_pylist():
        profile_json((row["endpoint"], row["run_id"]), "$", json.loads(row["body"]))
    expected, latest_by_endpoint = [], {}
    for run_key, current in sorted(profiles.items()):
        previous, latest_by_endpoint[run_key[0]] = (
            latest_by_endpoint.get(run_key[0], {}),
            current,
        )
        for path in (current.keys() | previous.keys()) - {"$"}:
            types = [
                ",".join(sorted(filter(None, profile.get(path, ())))) or None
                for profile in (current, previous)
            ]
            conditions = [
                not previous,
                path not in previous,
                path not in current,
                all(types) and types[0] != types[1],
                True,
            ]
            drift = ["baseline", "new", "missing", "retyped", "same"][
                conditions.index(True)
            ]
            expected.append(
                (*run_key, path, current.get(path, Counter()).total(), *types, drift)
            )
    assert collect_rows(response_schema_drift(spark, small_data_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("split", [False, True])
def test_reverted_vault_terms_start_new_version(spark, request, split):
    if split:
        request.getfixturevalue("tiny_tasks")
    fees = [None] * 10 + [0.1] * 10 + [None] * 5
    snapshots = [{"fetched_at": at(day), "fee": fee} for day, fee in enumerate(fees, 1)]
    superseded_snapshot = {"fetched_at": at(3), "fee": 0.9, "vault_address": "0xa"}
    versions_df = build_vault_terms_history(
        raw_rows(
            spark,
            "vault_snapshots",
            [superseded_snapshot, *snapshots],
            vault_address="0xA",
        )
    )
    assert collect_rows(
        versions_df,
        "version_no",
        "valid_from",
        "last_seen_at",
        "valid_to",
        "readings",
        "fee_pct",
    ) == [
        (1, at(1), at(10), at(11), 10, None),
        (2, at(11), at(20), at(21), 10, 10),
        (3, at(21), at(25), None, 5, None),
    ]


def test_interest_accrual_splits_at_midnight_and_is_capped_at_one_day_or_now(spark):
    snapshots = [
        {"fetched_at": at(1, 18), "borrow_assets_usd": 8760.0, "fee": 0.25},
        {"fetched_at": at(1, 20), "borrow_assets_usd": 1.0},
        {"fetched_at": at(1, 20), "borrow_assets_usd": float("nan")},
        {"fetched_at": at(2, 22), "borrow_assets_usd": 17520.0},
        {"fetched_at": at(3, 5), "borrow_assets_usd": 1.0},
    ]
    daily_interest_df = compute_market_interest(
        raw_rows(spark, "market_snapshots", snapshots, market_id="m", borrow_apy=0.5),
        now=at(3),
    )
    assert collect_rows(daily_interest_df) == [
        (make_date(1), 1, "m", 6, 8760, 3, 0.75),
        (make_date(2), 1, "m", 20, 9636, 11, 2.25),
    ]
