"""Tests that compaction never loses or duplicates rows, even when interrupted. All rows are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from lendlake.archive.tiers import get_hot_table, read_all_tiers
from lendlake.plans.nightly import run_nightly
from lendlake.sources.compaction import CompactionMismatchError, compact_table
from lendlake.sources.folder import Folder
from lendlake.sources.table import Table
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    counted_jobs,
    list_data_files,
    make_date,
    raw_rows,
    collect_rows,
    count_scanned_rows,
    stop_at,
    collect_values,
)

TABLE = "position_snapshots"
ORDER = ["chain_id", "market_id", "fetched_at"]


def load(lake, *days):
    df = raw_rows(
        lake.spark, TABLE, [{"fetched_at": at(day), "market_id": ""} for day in days]
    )
    lake.add_raw(TABLE, df)
    return df


def to_local_paths(files):
    return {Path(file.removeprefix("file:")) for file in files}


@pytest.fixture
def loaded(lake):
    return load(lake, 28, 29, 30).union(load(lake, 28, 29, 30))


def test_compacts_closed_days_once_and_retires_old_files_without_deleting(lake, loaded):
    table = get_hot_table(lake, TABLE)
    closed_day_files = table.files([make_date(28), make_date(29)])
    current_day_files = table.files([make_date(30)])
    assert collect_rows(compact_table(lake, TABLE)) == [
        (make_date(28), True, 2, 1),
        (make_date(29), True, 2, 1),
        (make_date(30), False, 2, 2),
    ]
    assert (
        to_local_paths(collect_values(lake.retired_files(), "path"))
        == to_local_paths(closed_day_files)
        < list_data_files(table.folder)
    )
    table.insert_absent(loaded)
    assert_same_rows(table.read(), loaded)

    late_df = load(lake, 29)
    compacted_files = table.files([make_date(28)])
    assert collect_rows(compact_table(lake, TABLE))[:2] == [
        (make_date(28), True, 1, 1),
        (make_date(29), True, 2, 1),
    ]
    assert (
        table.files([make_date(28), make_date(30)])
        == compacted_files + current_day_files
    )
    run_nightly(lake.with_settings(hot_days=0), [TABLE])
    assert table.days() == [make_date(30)]
    assert_same_rows(read_all_tiers(lake, TABLE), loaded.union(late_df))


def test_interrupted_file_move_leaves_rows_unchanged(lake, loaded):
    with stop_at(Folder, "move_to", after=True), pytest.raises(Stopped):
        compact_table(lake, TABLE)
    assert any(
        path.name.startswith("compacted")
        for path in list_data_files(get_hot_table(lake, TABLE).folder)
    )
    assert_same_rows(lake.raw(TABLE), loaded)
    assert collect_values(compact_table(lake, TABLE), "files_after") == [1, 1, 2]
    assert_same_rows(lake.raw(TABLE), loaded)


def test_files_that_fail_verification_are_not_published(lake, loaded, monkeypatch):
    files_before = list_data_files(lake.root)
    original_write = Table.write_aside
    monkeypatch.setattr(
        Table,
        "write_aside",
        lambda table, df, options: original_write(table, df.replace("", None)),
    )
    with pytest.raises(CompactionMismatchError, match="2026-09-28, 2026-09-29"):
        compact_table(lake, TABLE)
    assert list_data_files(lake.root) == files_before


def test_large_partition_is_sorted_into_size_bounded_files_for_data_skipping(
    spark, lake
):
    target_file_bytes = 200_000
    table = get_hot_table(lake, TABLE)
    positions_df = raw_rows(
        spark, TABLE, [{"fetched_at": at(29, hour)} for hour in (0, 12)]
    ).withColumn(
        "snapshot_id",
        expr("explode(sequence(snapshot_id * 15000, snapshot_id * 15000 + 14999))"),
    )
    market_id = expr("IF(snapshot_id % 3 = 0, 'hot', 'm' || snapshot_id % 200)")
    lake.add_raw(
        TABLE,
        positions_df.withColumns(
            {"market_id": market_id, "user_address": expr("md5(string(snapshot_id))")}
        ),
    )
    compact_table(lake.with_settings(compacted_file_bytes=target_file_bytes), TABLE)

    files = sorted(to_local_paths(table.files()))
    assert 3 < len(files) < 20 and all(
        path.stat().st_size < 1.5 * target_file_bytes for path in files
    )
    sort_keys = [
        tuple(row.values())
        for path in files
        for row in pq.read_table(path, columns=ORDER).to_pylist()
    ]
    assert len(sort_keys) == 30_000 and sort_keys == sorted(sort_keys)
    with counted_jobs(spark) as job_ids:
        assert table.read().filter("market_id = 'm7'").count() == 100
    assert count_scanned_rows(spark, job_ids) < 1_500
