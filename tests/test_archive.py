"""Tests that nightly archiving never loses or duplicates rows, even when interrupted."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from lendlake import Lake
from lendlake.archive import archiver
from lendlake.archive.repair import (
    find_mismatched_days,
    get_mismatch_table_spec,
    repair_archive,
)
from lendlake.archive.segments import read_segment_receipts
from lendlake.archive.tiers import (
    LOADER_TABLES,
    get_archive_table,
    get_hot_table,
    read_all_tiers,
    read_with_tier_flags,
)
from lendlake.ingest.loaders import RESERVES_V3
from lendlake.marts.build import build_mart
from lendlake.marts.catalog import MARTS
from lendlake.marts.pools import pool_retention
from lendlake.plans.nightly import ArchiveMismatch, nightly_archive, run_nightly
from lendlake.sources.table import Table
from lendlake.statements import build_statement
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    at,
    list_data_files,
    make_date,
    raw_rows,
    make_response,
    collect_rows,
    stop_at,
    collect_values,
)

TABLE = "pool_snapshots"
OLD_DAYS = [make_date(30, month=7), make_date(31, month=7)]
FIRST_HOT_DAY = make_date(1, month=8)


@pytest.fixture
def original(spark, lake):
    snapshots = [
        {
            "symbol": "gone",
            "fetched_at": at(30, month=7),
            "payload": '{"a": 1, "b": 2}',
        },
        {
            "symbol": "still here",
            "fetched_at": at(31, 23, 59, month=7),
            "coin_type": "",
        },
        {"symbol": "still here", "fetched_at": at(1, month=8)},
    ]
    snapshots_df = raw_rows(spark, TABLE, snapshots, protocol="p")
    lake.add_raw(TABLE, snapshots_df)
    return snapshots_df


def add_late_row(lake):
    late_df = raw_rows(
        lake.spark,
        TABLE,
        [{"protocol": "p", "symbol": "late", "fetched_at": at(30, 5, month=7)}],
    )
    lake.add_raw(TABLE, late_df)
    return late_df


def test_archives_and_purges_all_eligible_days(spark, small_data_dir):
    receipts_df = nightly_archive(spark, small_data_dir)
    assert_matches_sql(
        receipts_df.select("table_name", "day", "row_count"),
        build_statement("archive_plan"),
        small_data_dir,
    )
    assert set(
        collect_rows(receipts_df, "verified", "purged", "archived_rows = row_count")
    ) == {(True, True, True)}

    liquidation_receipt = receipts_df.filter(
        "table_name = 'liquidation_events'"
    ).first()
    lake = Lake.at(spark, liquidation_receipt.object_path.split("/archive/")[0])
    source_df = Lake.scratch(spark, small_data_dir).raw("liquidation_events")
    assert_same_rows(read_all_tiers(lake, "liquidation_events"), source_df)
    assert (
        liquidation_receipt.hot_rows_left
        == source_df.filter(col("day") >= FIRST_HOT_DAY).count()
    )


def test_rerun_is_idempotent_and_rebuild_includes_archived_rows(lake, original):
    assert collect_rows(run_nightly(lake), "day", "state") == [
        (day, "purged") for day in OLD_DAYS
    ]
    files_before = list_data_files(lake.root)
    run_nightly(lake)
    assert list_data_files(lake.root) == files_before
    assert get_hot_table(lake, TABLE).days() == [FIRST_HOT_DAY]
    assert_same_rows(read_all_tiers(lake, TABLE), original)
    assert collect_values(build_mart(lake, MARTS["pool_dimension"]), "symbol") == [
        "gone",
        "still here",
    ]
    archived_files = list_data_files(get_archive_table(lake, TABLE).folder)
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in archived_files
    } == {"ZSTD"}


def test_dry_run_skips_purge_and_rows_in_both_tiers_count_once(lake, original):
    run_nightly(lake.with_settings(max_archive_days=1))
    assert collect_rows(run_nightly(lake, dry_run=True), "day", "state") == list(
        zip(OLD_DAYS, ["purged", "verified"])
    )
    retention_df = pool_retention(read_with_tier_flags(lake, TABLE))
    counts = collect_rows(
        retention_df, "symbol", "snapshots", "archived_snapshots", "cold_only"
    )
    assert counts == [("gone", 1, 1, True), ("still here", 2, 1, False)]


def test_receipt_records_size_and_step_timestamps(lake, original):
    def run_and_get_receipt(hours, **options):
        receipts_df = run_nightly(
            lake,
            [TABLE],
            clock=iter(at(30, hour) for hour in hours).__next__,
            **options,
        )
        return collect_rows(
            receipts_df, "day", "size_bytes", "exported_at", "verified_at", "purged_at"
        )[0][1:]

    assert run_and_get_receipt([1, 2], dry_run=True)[1:] == (at(30, 1), at(30, 2), None)
    size_bytes, *timestamps = run_and_get_receipt([3, 4, 5])
    assert timestamps == [at(30, 3), at(30, 4), at(30, 5)]
    assert size_bytes == sum(
        path.stat().st_size
        for path in list_data_files(
            get_archive_table(lake, TABLE).partition_folder(OLD_DAYS[0])
        )
    )


def test_loads_late_page_of_archived_run_without_reloading_purged_rows(spark, lake):
    def load_reserve(address):
        market = {
            "chain": {"chainId": 1},
            "reserves": [{"underlyingToken": {"address": address}}],
        }
        response = make_response(
            "reserves_v3", {"data": {"markets": [market]}}, fetched_at=at(1, month=7)
        )
        lake.add_raw("api_responses", raw_rows(spark, "api_responses", [response]))
        RESERVES_V3.run(lake)

    load_reserve("archived")
    run_nightly(lake, LOADER_TABLES)
    load_reserve("late")
    assert collect_values(
        lake.table(RESERVES_V3.table).read(), "underlying_address"
    ) == ["late"]
    assert collect_rows(RESERVES_V3.read_log(lake), "responses", "rows_written") == [
        (2, 2)
    ]
    assert collect_values(
        build_mart(lake, MARTS["reserve_daily"]), "underlying_address"
    ) == ["archived", "late"]


def test_corrupt_export_aborts_entire_purge(lake, original, monkeypatch):
    original_write = Table.replace_partitions
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "replace_partitions",
            lambda table, df: original_write(table, df.replace("", None)),
        )
        with pytest.raises(ArchiveMismatch) as exc_info:
            run_nightly(lake)
    assert exc_info.value.failed_days == {TABLE: OLD_DAYS[1:]}
    assert collect_rows(archiver.read_receipts(lake), "day", "state") == [
        (OLD_DAYS[0], "verified")
    ]
    assert_same_rows(lake.raw(TABLE), original)

    run_nightly(lake)
    assert_same_rows(read_all_tiers(lake, TABLE), original)


@pytest.mark.parametrize("rows_are_gone", [False, True])
def test_late_rows_do_not_overwrite_archive_after_interrupted_purge(
    lake, original, rows_are_gone
):
    with stop_at(archiver, "purge", after=rows_are_gone), pytest.raises(Stopped):
        run_nightly(lake)
    archived_files = list_data_files(get_archive_table(lake, TABLE).folder)
    late_df = add_late_row(lake)
    assert set(collect_values(run_nightly(lake), "state")) == {"purged"}
    assert list_data_files(get_archive_table(lake, TABLE).folder) == archived_files
    assert get_hot_table(lake, TABLE).days() == [OLD_DAYS[0], FIRST_HOT_DAY]
    assert_same_rows(read_all_tiers(lake, TABLE), original.unionByName(late_df))


def test_reports_late_rows_for_purged_day(lake, original, caplog):
    run_nightly(lake)
    add_late_row(lake)
    run_nightly(lake)
    assert collect_rows(
        archiver.stranded_rows(lake, TABLE), "day", "stranded_rows"
    ) == list(zip(OLD_DAYS, [1, 0]))
    assert f"stranded on purged days: {OLD_DAYS[0]}" in caplog.text


def test_verification_ignores_json_formatting_and_detects_missing_day(lake, original):
    first_day_df = original.filter("symbol = 'gone'").withColumn(
        "payload", lit('{ "b":2,"a":1}')
    )
    get_archive_table(lake, TABLE).append(first_day_df)
    results = collect_rows(
        archiver.verify_archive(lake, TABLE), "day", "archived_rows", "verified"
    )
    assert results == [
        (OLD_DAYS[0], 1, True),
        (OLD_DAYS[1], 0, False),
        (FIRST_HOT_DAY, 0, False),
    ]
    assert collect_values(archiver.read_receipts(lake), "day") == OLD_DAYS[:1]
    assert_same_rows(lake.raw(TABLE), original)


def test_late_rows_append_segments_without_rewriting_existing_ones(
    spark, lake, original
):
    run_nightly(lake)
    expected_df = original
    for run_day in (2, 3):
        archived_files = list_data_files(get_archive_table(lake, TABLE).folder)
        late_df = add_late_row(lake)
        lake.add_raw(TABLE, late_df)
        expected_df = expected_df.unionByName(late_df).unionByName(late_df)
        run_nightly(
            lake.with_settings(now=at(run_day, month=10), hot_days=62), late_rows=True
        )
        assert archived_files < list_data_files(get_archive_table(lake, TABLE).folder)
    receipts_df = read_segment_receipts(lake, TABLE).filter(col("day") == OLD_DAYS[0])
    assert collect_rows(
        receipts_df, "segment_no", "archived_on", "row_count", "day_rows"
    ) == [
        (1, make_date(30), 1, 5),
        (2, make_date(1, month=10), 2, 5),
        (3, make_date(2, month=10), 2, 5),
    ]
    assert [
        spark.read.parquet(path).count()
        for _, path in collect_rows(receipts_df, "segment_no", "object_path")
    ] == [1, 2, 2]
    assert get_hot_table(lake, TABLE).days() == [FIRST_HOT_DAY]
    assert_same_rows(read_all_tiers(lake, TABLE), expected_df)
    files_before = list_data_files(lake.root)
    run_nightly(lake, late_rows=True)
    assert list_data_files(lake.root) == files_before


@pytest.mark.parametrize(
    ("step", "after", "segments"),
    [("swap", False, [1, 2]), ("swap", True, [1, 1, 1]), ("retire", True, [1, 1, 1])],
)
def test_interrupted_segment_write_does_not_duplicate_or_lose_rows(
    lake, original, step, after, segments
):
    run_nightly(lake)
    expected_df = original.unionByName(add_late_row(lake))
    with stop_at(Table, step, after), pytest.raises(Stopped):
        run_nightly(lake, late_rows=True)
    expected_df = expected_df.unionByName(add_late_row(lake))
    assert_same_rows(read_all_tiers(lake, TABLE), expected_df)
    run_nightly(lake, late_rows=True)
    assert_same_rows(
        lake.raw(TABLE).unionByName(get_archive_table(lake, TABLE).read()), expected_df
    )
    assert (
        collect_values(
            read_segment_receipts(lake, TABLE).filter(col("day") == OLD_DAYS[0]),
            "row_count",
        )
        == segments
    )


def test_rows_left_by_interrupted_first_purge_are_not_rearchived_as_late(
    lake, original
):
    with stop_at(archiver, "purge"), pytest.raises(Stopped):
        run_nightly(lake)
    expected_df = original.unionByName(add_late_row(lake))
    run_nightly(lake, late_rows=True)
    assert_same_rows(
        lake.raw(TABLE).unionByName(get_archive_table(lake, TABLE).read()), expected_df
    )


def test_failed_segment_verification_leaves_files_unchanged(
    lake, original, monkeypatch
):
    run_nightly(lake)
    add_late_row(lake)
    files_before = list_data_files(lake.root)
    original_write = Table.write_aside
    monkeypatch.setattr(
        Table,
        "write_aside",
        lambda table, df: original_write(table, df.replace("late", "damaged")),
    )
    with pytest.raises(ArchiveMismatch):
        run_nightly(lake, late_rows=True)
    assert list_data_files(lake.root) == files_before


def test_repair_classifies_mismatches_and_rewrites_only_corrupt_days(
    spark, lake, original
):
    run_nightly(lake)
    add_late_row(lake)

    def make_snapshots(*rows):
        return raw_rows(
            spark,
            TABLE,
            [{"snapshot_id": -key} | row for key, row in rows],
            fetched_at=at(5),
        )

    archive = get_archive_table(lake, TABLE)
    default_row = {}
    lake.add_raw(
        TABLE,
        make_snapshots(
            (1, default_row),
            (2, default_row),
            (3, default_row),
            (4, {"payload": '{"a":1,"b":2}'}),
        ),
    )
    # Simulate archive corruption.
    changed_row = {"symbol": "", "ltv": 0.5}
    reformatted_row = {"payload": '{ "b": 2, "a": 1 }'}
    archive.append(
        make_snapshots(
            (2, default_row),
            (2, default_row),
            (3, default_row),
            (3, changed_row),
            (4, reformatted_row),
            (5, default_row),
        )
    )
    archive.append(original.filter(col("day") == FIRST_HOT_DAY))
    unaffected_files = {
        path
        for path in list_data_files(lake.root / "archive")
        if str(make_date(5)) not in str(path)
    }
    unaffected_files |= list_data_files(lake.root / "raw")

    assert collect_rows(
        repair_archive(lake, TABLE), "-snapshot_id", "* EXCEPT (day, snapshot_id)"
    ) == [
        (1, "missing", 1, 0, None, 1),
        (2, "doubled", 1, 2, None, 1),
        (3, "changed", 1, 2, "ltv,symbol", 1),
        (5, "unexpected", 0, 1, None, 0),
    ]
    assert (
        collect_values(lake.table(get_mismatch_table_spec(TABLE)).read(), "tier")
        == ["archive"] * 5 + ["hot"] * 3
    )
    assert (
        unaffected_files < list_data_files(lake.root)
        and find_mismatched_days(lake, TABLE) == []
    )
    assert (make_date(5), "verified") in collect_rows(
        archiver.read_receipts(lake), "day", "state"
    )
    assert repair_archive(lake, TABLE).isEmpty()
