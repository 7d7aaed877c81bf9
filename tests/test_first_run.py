"""Check that the initial load processes the full history without repeating expensive work. All data is synthetic."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from lendlake.ingest import clusters, loading
from lendlake.ingest.loaders import (
    CLUSTER_COLLATERALS,
    CLUSTER_VAULTS,
    CURATORS,
    LOADERS,
)
from lendlake.ingest.loading import sharing_responses
from lendlake.marts import lending, staging
from lendlake.monitoring.silence import record_source_responses
from lendlake.quality.checks import count_failures, unique
from lendlake.sources.folder import list_input_files
from lendlake.sources.lake import Lake
from lendlake.sources.literals import create_literal_df
from lendlake.statements import build_statement
from tests.support import (
    assert_matches_sql,
    at,
    configured,
    counted_jobs,
    make_page_body,
    raw_rows,
    make_response,
    collect_rows,
    count_shuffled_rows,
    stop_at,
    collect_values,
)

CURATOR_PAGE = make_response("curators", make_page_body("curators", [{"id": "c"}]))


def add_responses(lake, *responses):
    lake.add_raw("api_responses", raw_rows(lake.spark, "api_responses", responses))


def test_shared_responses_preserve_all_verdicts_and_apply_only_to_initial_load(lake):
    add_responses(
        lake,
        CURATOR_PAGE,
        make_response("curators", "{", fetched_at=at(29)),
        make_response("unread", {}, fetched_at=at(28)),
    )
    with sharing_responses(lake, LOADERS) as shared_lake:
        CURATORS.run(shared_lake)
        assert collect_values(
            record_source_responses(shared_lake, ["feed"]), "fetched_at"
        ) == [at(28), at(30)]
        temp_files = [
            Path(urlparse(file).path)
            for file in list_input_files(shared_lake.graded_responses)
        ]
    assert temp_files and not any(file.exists() for file in temp_files)
    quarantined = lake.table(CURATORS.quarantine).read()
    assert collect_rows(quarantined, "endpoint", "body", "verdict") == [
        ("curators", "{", "bad_json")
    ]
    with sharing_responses(lake, LOADERS) as incremental_lake:
        assert incremental_lake.graded_responses is None


def test_loaders_continue_when_response_sharing_fails(lake):
    add_responses(lake, CURATOR_PAGE)
    with stop_at(loading, "store_graded"), sharing_responses(
        lake, LOADERS
    ) as shared_lake:
        CURATORS.run(shared_lake)
    assert collect_values(CURATORS.stored(lake), "curator_id") == ["c"]


def test_collateral_loader_reuses_loaded_clusters(spark, tmp_path, small_data_dir):
    lake = Lake.at(spark, str(tmp_path), small_data_dir)
    with sharing_responses(lake, LOADERS) as shared_lake:
        CLUSTER_VAULTS.run(shared_lake)
        with stop_at(clusters, "label_vaults"):
            CLUSTER_COLLATERALS.run(shared_lake)
    stored = CLUSTER_COLLATERALS.stored(lake).drop("source_id", "fetched_at", "day")
    assert_matches_sql(
        stored, build_statement(CLUSTER_COLLATERALS.name), small_data_dir
    )


def test_superseded_positions_are_not_shuffled(spark, lake):
    superseded = [{"market_id": "both", "user_address": str(i)} for i in range(500)]
    latest = [{"market_id": "missed"}, {"market_id": "both", "fetched_at": at(30, 12)}]
    snapshots = raw_rows(
        spark,
        "position_snapshots",
        superseded + latest,
        side="supply",
        user_address="u",
    )
    lake.add_raw("position_snapshots", snapshots)
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), counted_jobs(spark) as jobs:
        positions = lending.position_daily(
            staging.positions(lake.raw("position_snapshots"))
        )
        assert collect_rows(positions, "market_id", "as_of") == [
            ("both", at(30, 12)),
            ("missed", at(30)),
        ]
    assert count_shuffled_rows(spark, jobs) < 100


def test_unique_check_does_not_count_hash_collisions_as_duplicates(spark):
    # Spark's hash skips nulls, so the first two keys collide.
    df = create_literal_df(
        spark, [("a", None), (None, "a"), ("b", "b"), ("b", "b")], "x STRING, y STRING"
    )
    check = unique("pairs", "x", "y")
    assert count_failures(df, [check]) == {check: 1}
