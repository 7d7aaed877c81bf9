"""Tests that jobs with a reference SQL statement match it exactly and use distributed physical plans."""

from __future__ import annotations

import re

import pytest

from lendlake import Lake
from lendlake.cli import JOBS
from lendlake.ingest.loaders import LOADERS
from lendlake.ingest.loading import ResponseLoader
from lendlake.ingest.positions import sample_positions
from lendlake.marts.build import compute
from lendlake.marts.catalog import MARTS, VIEWS
from lendlake.operators import TASK_ROWS_SETTING
from lendlake.statements import build_statement, find_statement_files
from tests.support import assert_matches_sql, configured, start_concurrent_runs

JOBS_WITH_SQL = [name for name in JOBS if name in find_statement_files()]
UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
MODELS = VIEWS | {name: mart.model for name, mart in MARTS.items()}
# These models forward-fill the latest supply run's timestamp over a date spine, in one task with one row per day.
DATE_SPINE_MODELS = {"supply_asof_daily", "rwa_asset_aum_daily", "rwa_totals_daily"}


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    def run_and_compare(name):
        result_df = JOBS[name](spark, data_dir)
        assert_matches_sql(result_df, build_statement(name), data_dir)
        return result_df

    return start_concurrent_runs(request, run_and_compare)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(name, results, capsys):
    results[name].result().explain()
    assert not UNSCALABLE_OPERATORS.search(capsys.readouterr().out)


@pytest.fixture
def plan_of(spark, small_data_dir, monkeypatch, capsys):
    """Return a function that captures the physical plan of a DataFrame built from the raw tables.

    Checkpointing is disabled because it would truncate the plan.
    """
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)

    def capture_plan(build_df):
        build_df(Lake.scratch(spark, small_data_dir)).explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("model", MODELS)
def test_model_uses_distributed_plan(model, plan_of):
    plan = plan_of(lambda lake: compute(lake, MODELS[model]))
    assert not UNSCALABLE_OPERATORS.search(plan) and "FileScan" in plan
    assert ("SinglePartition" in plan) == (model in DATE_SPINE_MODELS)


@pytest.mark.parametrize("loader", LOADERS, ids=lambda loader: loader.name)
def test_loader_uses_distributed_plan(loader, plan_of):
    def build_position_sample(lake):
        return sample_positions(
            lake.raw("position_snapshots"), lake.raw("market_snapshots")
        )

    plan = plan_of(
        loader.view if isinstance(loader, ResponseLoader) else build_position_sample
    )
    assert not UNSCALABLE_OPERATORS.search(plan) and "FileScan" in plan
    # The supply loader aggregates the manually maintained registry into a list in a single task.
    assert ("SinglePartition" in plan) == (loader.name == "token_supply_ingest")


@pytest.mark.parametrize(
    "job", ["cluster_pair_daily", "lending_graph_components", "rwa_exposure_hops"]
)
def test_job_matches_reference_sql_when_hot_keys_are_split(spark, small_data_dir, job):
    with configured(spark, {TASK_ROWS_SETTING: "3"}):
        assert_matches_sql(
            JOBS[job](spark, small_data_dir), build_statement(job), small_data_dir
        )
