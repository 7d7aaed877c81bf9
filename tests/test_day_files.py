"""Tests that cached per-day results reflect every kind of change to a table's files. All rows are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit

from lendlake.archive.tiers import get_archive_table, get_hot_table, read_all_tiers
from lendlake.ingest.loaders import TOKEN_SUPPLY
from lendlake.marts.build import read_model
from lendlake.quality.runner import run_checks_incrementally, run_checks
from lendlake.quality.suites import all_checks
from lendlake.sources.day_files import count_rows, find_first_changed_day
from lendlake.sources.lake import METADATA_DIR, filter_since_day
from lendlake.sources.literals import create_literal_df
from lendlake.sources.table import NULL_PARTITION, TableSpec
from tests.support import (
    assert_same_rows,
    at,
    counted_jobs,
    make_date,
    raw_rows,
    collect_rows,
    count_scanned_rows,
)

SUPPLY_CHECKS = [check for check in all_checks() if check.model == "token_supply"]


def make_dated_rows(spark, *rows):
    return create_literal_df(spark, rows, "id BIGINT, day DATE")


def make_supply_rows(spark, day, total_supply, chains=1):
    column_values = {
        "run_id": day,
        "day": make_date(day),
        "fetched_at": at(day),
        "ticker": "T",
        "total_supply": total_supply,
    }
    return (
        spark.range(chains)
        .toDF("entry_id")
        .withColumns({name: lit(value) for name, value in column_values.items()})
    )


def test_row_counts_rescan_only_days_changed_by_append_merge_or_retire(spark, lake):
    table = lake.table(TableSpec("rows", ["id"], key_fixes_partition=False))

    def check_counts_and_get_rows_scanned():
        positive_df = table.read().filter("id > 0")
        with counted_jobs(spark) as job_ids:
            counts = count_rows(lake, "positive", positive_df)
        assert (counts.total(), counts.total(make_date(2))) == (
            positive_df.count(),
            filter_since_day(positive_df, make_date(2)).count(),
        )
        return count_scanned_rows(spark, job_ids)

    table.append(make_dated_rows(spark))
    assert check_counts_and_get_rows_scanned() == 0
    table.append(
        make_dated_rows(
            spark,
            (1, make_date(1)),
            (2, make_date(1)),
            (3, make_date(2)),
            (4, None),
            (-1, make_date(4)),
        )
    )
    assert check_counts_and_get_rows_scanned() >= 4
    assert check_counts_and_get_rows_scanned() == 0
    table.append(make_dated_rows(spark, (5, None)))
    assert check_counts_and_get_rows_scanned() == 2
    table.merge(make_dated_rows(spark, (3, make_date(3))))
    assert check_counts_and_get_rows_scanned() == 1
    table.retire(table.files([make_date(1)]))
    assert check_counts_and_get_rows_scanned() == 0
    (lake.root / METADATA_DIR).replace_text("row-counts-positive", '[["2026-')
    assert check_counts_and_get_rows_scanned() >= 3


def test_unpartitioned_table_is_recounted_on_change(spark, lake):
    table = lake.table(TableSpec("rows", partition=None))
    for row_count in (2, 3, 0):
        table.overwrite(spark.range(row_count))
        assert count_rows(lake, "rows", table.read()).total() == row_count


def test_day_in_both_tiers_is_counted_once(spark, lake):
    def count_total_rows():
        return count_rows(
            lake, "markets", read_all_tiers(lake, "market_snapshots")
        ).total()

    hot_table = get_hot_table(lake, "market_snapshots")
    hot_table.append(
        raw_rows(
            spark, "market_snapshots", [{"fetched_at": at(day)} for day in (1, 1, 2)]
        )
    )
    assert count_total_rows() == 3
    get_archive_table(lake, "market_snapshots").append(hot_table.read([make_date(1)]))
    assert count_total_rows() == 3
    hot_table.purge(hot_table.snapshot(), [make_date(1)])
    hot_table.append(raw_rows(spark, "market_snapshots", [{"fetched_at": at(1)}]))
    assert count_total_rows() == 4


@pytest.mark.parametrize(
    ("before", "expected"),
    [
        ({"2026-09-02": "a", "2026-09-03": "b"}, date.max),
        ({"2026-09-02": "a", "2026-09-03": "rewritten"}, make_date(3)),
        ({"2026-09-03": "b"}, make_date(2)),
        ({"2026-09-01": "lost", "2026-09-02": "a"}, make_date(1)),
        ({NULL_PARTITION: "undated"}, None),
        (None, None),
    ],
)
def test_finds_first_changed_day(before, expected):
    assert (
        find_first_changed_day(before, {"2026-09-02": "a", "2026-09-03": "b"})
        == expected
    )


def test_incremental_checks_scan_only_from_first_changed_day(spark, lake):
    def count_failures():
        return sum(
            count
            for (count,) in collect_rows(
                run_checks_incrementally(lake, SUPPLY_CHECKS), "failures"
            )
        )

    table = lake.table(TOKEN_SUPPLY.table)
    table.append(
        make_supply_rows(spark, 1, 1.0, chains=5_000).union(
            make_supply_rows(spark, 2, -1.0)
        )
    )
    assert count_failures() == 1
    table.append(make_supply_rows(spark, 30, -1.0))
    with counted_jobs(spark) as job_ids:
        assert count_failures() == count_failures() == 2
    assert count_scanned_rows(spark, job_ids) < 100
    table.merge(make_supply_rows(spark, 2, 1.0))
    assert count_failures() == 1
    assert_same_rows(
        run_checks_incrementally(lake, SUPPLY_CHECKS),
        run_checks(lake, "all", SUPPLY_CHECKS),
    )


def test_recent_supply_is_forward_filled_from_last_run_without_scanning_older_runs(
    spark, lake
):
    table = lake.table(TOKEN_SUPPLY.table)
    table.append(
        make_supply_rows(spark, 2, 1.0, chains=5_000)
        .union(make_supply_rows(spark, 9, 2.0))
        .union(make_supply_rows(spark, 29, 3.0))
    )
    readings = [{"ts": at(day)} for day in (1, 5, 28, 29, 30)]
    lake.add_raw(
        "legacy_history", raw_rows(spark, "legacy_history", readings, series="aum")
    )
    with counted_jobs(spark) as job_ids:
        recent_rows = collect_rows(
            read_model(lake, "supply_asof_daily", make_date(27)), "day", "supply"
        )
    assert (
        recent_rows
        == [(make_date(28), 2.0), (make_date(29), 3.0), (make_date(30), 3.0)]
        and count_scanned_rows(spark, job_ids) < 100
    )
    table.retire(table.files([make_date(9)]))
    full_history_df = read_model(lake, "supply_asof_daily")
    for since in (make_date(1), make_date(27), make_date(29)):
        assert_same_rows(
            read_model(lake, "supply_asof_daily", since),
            filter_since_day(full_history_df, since),
        )
