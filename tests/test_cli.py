"""CLI tests against lakes that persist between commands."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from lendlake import Lake, Settings, cli
from lendlake.sources.lake import read_input
from lendlake.sources.seeds import write_seeds
from lendlake.statements import build_statement
from tests.support import (
    assert_matches_sql,
    at,
    make_date,
    raw_rows,
    make_response,
    collect_rows,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command against the test lake and returns its exit code and stdout."""

    def run_command(*args):
        exit_code = cli.main([*args, "--lake", str(tmp_path), "--now", "2026-10-01"])
        return exit_code, capsys.readouterr().out

    return run_command


def test_plan_is_printed_without_creating_lake(tmp_path, capsys):
    assert cli.main(["hourly", "--plan", "--lake", str(tmp_path / "lake")]) == 0
    assert (
        "mart   curator_daily <- vault_daily (rebuild in full)"
        in capsys.readouterr().out.splitlines()
    )
    assert not (tmp_path / "lake").exists()


def test_builds_mart_from_adopted_and_archived_table(
    spark, run, small_data_dir, tmp_path
):
    assert run("adopt", small_data_dir, "--table", "market_snapshots")[0] == 0
    assert run("nightly")[0] == 0
    assert f"{tmp_path}/raw/market_snapshots/day=2026-07-18/part-" in run("retired")[1]
    assert run("build", "--mart", "market_daily")[0] == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/marts/market_daily"),
        build_statement("market_daily"),
        small_data_dir,
    )


def test_job_runs_with_settings_file(spark, small_data_dir, tmp_path):
    settings_path = tmp_path / "settings.toml"
    output_path = str(tmp_path / "result")
    settings_path.write_text("cluster_chains = [1]\nmarket_cutover = 2026-09-07\n")
    assert Settings.from_toml(
        str(settings_path), now=at(9)
    ).market_cutover == make_date(7)
    options = [
        "--data",
        small_data_dir,
        "--settings",
        str(settings_path),
        "--output",
        output_path,
    ]
    assert cli.main(["run", "chain_coverage", *options]) == 0
    assert set(collect_rows(spark.read.parquet(output_path), "chain_id")) == {(1,)}


def test_hourly_steps_run_independently(run, small_data_dir):
    data_args = "--data", small_data_dir
    assert run("load", "fund_pool_ingest", *data_args) == (0, "fund_pool_ingest: ok\n")
    exit_code, output = run("build", "--mart", "market_daily", "--gate", *data_args)
    assert exit_code == 1 and "violations" in output
    assert run("health", "--no-build-needed")[0] == 0
    exit_code, output = run("health")
    assert exit_code == 1 and "no_build" in output


def test_seeds_load_and_duplicate_keys_fail_quality_check(
    spark, run, small_data_dir, tmp_path
):
    seed_dir = str(tmp_path / "csv")
    write_seeds(read_input(spark, small_data_dir, "asset_registry"), seed_dir, "\r\n")
    exit_code, output = run("seeds", seed_dir, "--crlf")
    assert exit_code == 0 and "market_collateral" in output
    exit_code, output = run("test")
    assert exit_code == 1 and "asset_registry" in output


def test_import_is_idempotent(run, small_data_dir):
    outputs = [
        run("import", "legacy_history", small_data_dir, "--run-id", run_id)[1]
        for run_id in "12"
    ]
    assert "wrote 0" not in outputs[0] and "totals: read 0 rows, wrote 0" in outputs[1]


def test_stream_processes_available_data_and_stops(
    spark, run, small_data_dir, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    read_input(spark, small_data_dir, "tvl_versions").write.parquet(landing_dir)
    assert run("stream", "tvl_changes", "--landing", landing_dir)[0] == 0
    history_df = spark.read.parquet(f"{tmp_path}/streams/tvl_changes")
    assert_matches_sql(
        history_df, build_statement("stream_tvl_changes"), small_data_dir
    )


def test_compacts_lake_and_repairs_archive(spark, run, small_data_dir, tmp_path):
    assert run("adopt", small_data_dir, "--table", "market_snapshots")[0] == 0
    assert run("compact")[1].startswith("market_snapshots: ")
    assert run("nightly", "--dry-run")[0] == 0
    partition_dir = tmp_path / "archive/market_snapshots/day=2026-07-18"
    # Simulate corruption by duplicating one row.
    pq.write_table(
        pq.read_table(partition_dir, partitioning=None).slice(0, 1),
        partition_dir / "extra.parquet",
    )
    assert "doubled" in run("repair", "market_snapshots")[1]
    assert "doubled" not in run("repair", "market_snapshots")[1]


def test_schema_drift_check_fails_on_missing_field(spark, run, tmp_path):
    responses = [
        make_response("x", body, run_id=run_id)
        for run_id, body in enumerate([{"usd": 1}, {"dollars": 1}])
    ]
    Lake.at(spark, str(tmp_path)).add_raw(
        "api_responses", raw_rows(spark, "api_responses", responses)
    )
    exit_code, output = run("drift")
    assert exit_code == 1 and "$.usd" in output and "missing" in output
