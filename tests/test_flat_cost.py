"""Check that incremental jobs scan a constant number of rows as history grows tenfold. All data is synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from lendlake import Lake
from lendlake.archive.tiers import get_hot_table, read_by_key
from lendlake.ingest.loaders import INVESTOR_TRANSACTIONS, MARKETS
from lendlake.marts.build import build_mart
from lendlake.marts.catalog import MARTS
from lendlake.marts.flow_sums import store_flow_sums
from lendlake.marts.newest import LATEST_RECORDS_BY_SOURCE
from lendlake.operators.reconcile import diff_by_key, find_mismatch_candidates
from lendlake.quality.freshness import FreshnessRule, check_lake_freshness
from lendlake.quality.runner import run_checks_incrementally, run_checks
from lendlake.quality.suites import all_checks
from lendlake.session import run_concurrently
from lendlake.sources import key_index
from lendlake.sources.footers import read_footer_max
from lendlake.sources.schemas import LEGACY_HISTORY, RAW_TABLES
from lendlake.sources.table import TableSpec
from tests.support import (
    assert_same_rows,
    at,
    counted_jobs,
    list_data_files,
    make_date,
    make_page_body,
    query_duckdb,
    raw_rows,
    make_response,
    collect_rows,
    count_scanned_rows,
    count_shuffled_rows,
    collect_values,
)

EVENTS = TableSpec("events", ["event_id"], key_fixes_partition=False, indexed=True)
POOL_CHECKS = [
    check for check in all_checks() if check.model == "pool_snapshots_normalized"
]


def generate_rows(spark, table, count, column_exprs, **base_row):
    """Replicate a row `count` times, computing the columns in `column_exprs` from the row number `n`."""
    df = raw_rows(spark, table, [base_row]).withColumn(
        "n", explode(sequence(lit(1), lit(count)))
    )
    return df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop("n")


def make_old_events(spark, count):
    backdate_exprs = {
        "ts": "ts - make_dt_interval(0, 24 * (n DIV 1000))",
        "day": "day - int(n DIV 1000)",
    }
    return generate_rows(
        spark,
        "liquidation_events",
        count,
        backdate_exprs | {"event_id": "'old' || n"},
        ts=at(20),
        fetched_at=at(20),
    )


def make_events(spark, *ids, day=30):
    return raw_rows(
        spark,
        "liquidation_events",
        [{"event_id": event_id} for event_id in ids],
        ts=at(day),
    )


def assert_cost_independent_of_history(spark, tmp_path, prepare):
    """Assert that the number of rows a job scans stays roughly constant as history grows.

    `prepare(lake, size)` must write `size` rows of history and return the job to measure.
    """

    def measure_scanned_rows(size):
        job = prepare(Lake.at(spark, str(tmp_path / f"lake of {size}")), size)
        with counted_jobs(spark) as jobs:
            job()
        return count_scanned_rows(spark, jobs)

    small, large = run_concurrently(
        spark,
        [lambda: measure_scanned_rows(2_000), lambda: measure_scanned_rows(20_000)],
    )
    assert 0 < large < small + 500, (small, large)


def test_insert_absent_scans_only_files_with_matching_keys(spark, tmp_path):
    def prepare(lake, size):
        table = lake.table(EVENTS)
        table.append(make_old_events(spark, size))
        table.insert_absent(make_events(spark, "old1", f"old{size}", "new", None))
        assert collect_values(table.read([make_date(30)]), "event_id") == [None, "new"]
        return lambda: table.insert_absent(make_events(spark, "old1", "newer", None))

    assert_cost_independent_of_history(spark, tmp_path, prepare)


def test_key_index_tracks_rewritten_files_and_is_bypassed_for_large_batches(
    spark, lake, monkeypatch
):
    table = lake.table(EVENTS)
    for day in range(1, 6):
        table.merge(make_events(spark, "moving", day=day))
    assert collect_rows(table.read(), "event_id", "day") == [("moving", make_date(5))]
    assert (
        spark.read.parquet(
            f"{lake.root.path}/ops/key_index/raw-events-event_id"
        ).count()
        <= 2
    )
    assert table.read_holding(make_events(spark, "a", "b")).isEmpty()
    monkeypatch.setattr(key_index, "MOST_BATCH_KEYS", 1)
    assert table.read_holding(make_events(spark, "a", "b")).count() == 1


def test_file_overwritten_at_same_path_is_reindexed(spark, tmp_path):
    lake = Lake.at(spark, str(tmp_path / "lake"), str(tmp_path))
    for ids, expected in ((["a"], []), (["a", "b", "b"], ["b", "b"])):
        pq.write_table(
            make_events(spark, *ids).toArrow(), tmp_path / "liquidation_events.parquet"
        )
        matches = read_by_key(
            lake, "liquidation_events", make_events(spark, "b").select("event_id")
        )
        assert collect_values(matches, "event_id") == expected


def test_liquidation_facts_are_refreshed_and_validated_without_scanning_history(
    spark, tmp_path
):
    mart = MARTS["liquidation_facts"]
    unique_checks = [
        check for check in all_checks() if check.model == mart.name and check.keys
    ]

    def prepare(lake, size):
        def refresh(events):
            lake.add_raw("liquidation_events", events)
            build_mart(lake, mart)
            assert collect_values(
                run_checks_incrementally(lake, unique_checks), "failures"
            ) == [0]

        refresh(make_old_events(spark, size))
        refresh(make_events(spark, "old1", "new"))
        assert collect_values(
            lake.table(mart.table).read([make_date(30)]), "event_id"
        ) == ["new"]
        return lambda: refresh(make_events(spark, "newer"))

    assert_cost_independent_of_history(spark, tmp_path, prepare)


def add_pools(lake, *rows):
    pool = {"protocol": next(iter(lake.settings.pool_tvl_methods)), "symbol": "S"}
    lake.add_raw("pool_snapshots", raw_rows(lake.spark, "pool_snapshots", rows, **pool))


def get_pool_check_failures(lake):
    return dict(
        collect_rows(
            run_checks_incrementally(lake, POOL_CHECKS).filter("failures > 0"),
            "test",
            "failures",
        )
    )


def test_raw_table_checks_do_not_scan_history(spark, tmp_path):
    def prepare(lake, size):
        def append_and_check(snapshot_id):
            add_pools(lake, {"snapshot_id": snapshot_id, "utilization": 200.0})
            assert get_pool_check_failures(lake) == {"range": -snapshot_id}

        pool = {
            "protocol": next(iter(lake.settings.pool_tvl_methods)),
            "symbol": "S",
            "fetched_at": at(1),
        }
        lake.add_raw(
            "pool_snapshots",
            generate_rows(
                spark, "pool_snapshots", size, {"snapshot_id": "bigint(n)"}, **pool
            ),
        )
        append_and_check(-1)
        append_and_check(-2)
        return lambda: append_and_check(-3)

    assert_cost_independent_of_history(spark, tmp_path, prepare)


def test_raw_table_checks_handle_late_rows_duplicate_keys_and_retired_files(lake):
    add_pools(
        lake,
        {"snapshot_id": 1, "fetched_at": at(1), "utilization": 200.0},
        {"snapshot_id": 2},
    )
    assert (
        get_pool_check_failures(lake) == get_pool_check_failures(lake) == {"range": 1}
    )
    add_pools(lake, {"snapshot_id": 1, "fetched_at": at(5), "utilization": -1.0})
    assert get_pool_check_failures(lake) == {"range": 2, "unique": 1}
    assert_same_rows(
        run_checks_incrementally(lake, POOL_CHECKS),
        run_checks(lake, "all", POOL_CHECKS),
    )
    get_hot_table(lake, "pool_snapshots").retire(
        get_hot_table(lake, "pool_snapshots").files([make_date(1)])
    )
    assert get_pool_check_failures(lake) == {"range": 1}


def test_idle_loader_uses_cached_listing_and_defers_new_files_until_refresh(
    spark, lake, monkeypatch
):
    def add_response(run_id):
        response = make_response(
            "markets",
            make_page_body("markets", [{"marketId": "m", "listed": True}]),
            run_id=run_id,
        )
        lake.add_raw("api_responses", raw_rows(spark, "api_responses", [response]))

    add_response(1)
    MARKETS.run(lake)
    cached_lake = lake.with_listing("api_responses")
    add_response(2)
    files_before = list_data_files(lake.root)
    with monkeypatch.context() as patch:
        for method_name in ("raw", "raw_folders"):
            patch.delattr(Lake, method_name)
        MARKETS.run(cached_lake)
    assert list_data_files(lake.root) == files_before
    MARKETS.run(cached_lake.with_listing("api_responses"))
    assert collect_values(MARKETS.stored(lake), "run_id") == [1, 2]


@pytest.mark.parametrize(
    ("mart", "table", "entity", "value"),
    [
        (
            "pool_dimension",
            "pool_snapshots",
            {"protocol": "p", "symbol": "S"},
            "last_seen_at",
        ),
        (
            "reserve_protocol_tvl_daily",
            "tvl_versions",
            {"slug": "pondera-v3", "tvl_date": make_date(1)},
            "as_of",
        ),
    ],
)
def test_mart_rebuild_scans_only_latest_records(
    spark, tmp_path, mart, table, entity, value
):
    def prepare(lake, size):
        def rebuild():
            return collect_values(build_mart(lake, MARTS[mart]), value)

        lake.add_raw(
            table,
            generate_rows(
                spark, table, size, {"run_id": "bigint(n)"}, fetched_at=at(1), **entity
            ),
        )
        LATEST_RECORDS_BY_SOURCE[table].store(lake)
        lake.add_raw(table, raw_rows(spark, table, [entity]))
        assert rebuild() == [at(30)]
        LATEST_RECORDS_BY_SOURCE[table].store(lake)
        get_hot_table(lake, table).retire(
            get_hot_table(lake, table).files([make_date(30)])
        )
        assert rebuild() == [at(1)]
        LATEST_RECORDS_BY_SOURCE[table].store(lake)
        return rebuild

    assert_cost_independent_of_history(spark, tmp_path, prepare)


def test_fund_flows_rebuild_from_stored_aggregates_and_reflect_late_rows_and_new_decimals(
    spark, tmp_path
):
    def make_deposits(count, day):
        amounts = [
            "CAST(1000 AS DECIMAL(38)) AS token_amount",
            "CAST(2e18 AS DECIMAL(38)) AS token_price",
        ]
        df = spark.range(count).selectExpr(
            "'t' AS token_id", "'p' AS pool_id", "'SYNC_DEPOSIT' AS tx_type", *amounts
        )
        return df.withColumn("day", lit(day).cast("date"))

    def prepare(lake, size):
        def rebuild():
            flows = collect_rows(
                build_mart(lake, MARTS["fund_flows_daily"]),
                "day",
                "transactions",
                "net_flow_usd",
            )
            assert flows == [
                (None, 2, 4),
                (make_date(1), size, 2 * size),
                (make_date(2), 2, 4),
            ]

        table = lake.table(INVESTOR_TRANSACTIONS.table)
        table.append(
            make_deposits(size, make_date(1))
            .union(make_deposits(1, make_date(2)))
            .union(make_deposits(1, None))
        )
        store_flow_sums(lake)
        table.append(make_deposits(1, make_date(2)).union(make_deposits(1, None)))
        token = {"kind": "snapshot", "token_id": "t", "ts": at(30), "decimals": 3}
        lake.add_raw("token_readings", raw_rows(spark, "token_readings", [token]))
        return rebuild

    assert_cost_independent_of_history(spark, tmp_path, prepare)


FRESHNESS_RULES = [
    FreshnessRule("all", "legacy_history", 3, time="ts"),
    FreshnessRule(
        "lagging", "legacy_history", 3, time="ts", where="series = 'lagging'"
    ),
]


def history(spark, size):
    old_df = generate_rows(
        spark,
        "legacy_history",
        size,
        {"entity": "string(n)"},
        series="lagging",
        ts=at(1, month=1),
    )
    recent_rows = [
        {"series": "lagging", "ts": at(27)},
        {"series": "aum", "ts": at(30, 23)},
    ]
    return old_df.union(raw_rows(spark, "legacy_history", recent_rows))


@pytest.mark.parametrize("delivered", [True, False])
def test_freshness_scans_only_parquet_footers_and_recent_days(
    spark, tmp_path, capsys, delivered
):
    def prepare(lake, size):
        if delivered:
            (input_dir := tmp_path / str(size)).mkdir()
            pq.write_table(
                history(spark, size).toArrow(),
                input_dir / "legacy_history.parquet",
                row_group_size=100,
            )
            lake = Lake(lake.root, str(input_dir))
        else:
            lake.add_raw("legacy_history", history(spark, size))

        def check_freshness():
            assert collect_rows(
                check_lake_freshness(lake, FRESHNESS_RULES), "newest_at", "status"
            ) == [(at(27), "warn"), (at(30, 23), "pass")]

        return check_freshness

    assert_cost_independent_of_history(spark, tmp_path, prepare)
    if delivered:
        read_footer_max(
            spark,
            f"{tmp_path}/2000/legacy_history.parquet",
            LEGACY_HISTORY.schema,
            "ts",
        ).explain()
        assert "PushedAggregation: [MAX(ts)]" in capsys.readouterr().out


@pytest.mark.parametrize(
    "options",
    [
        {"write_statistics": False},
        {"coerce_timestamps": "ms"},
        {"use_deprecated_int96_timestamps": True},
    ],
)
def test_freshness_is_exact_regardless_of_footer_statistics(spark, tmp_path, options):
    pq.write_table(
        history(spark, 5).toArrow(), tmp_path / "legacy_history.parquet", **options
    )
    assert collect_values(
        check_lake_freshness(Lake.scratch(spark, str(tmp_path)), FRESHNESS_RULES),
        "newest_at",
    ) == [at(27), at(30, 23)]


def with_denser_history(table_name, num_copies, data_dir):
    """Return a raw table's most recent days plus two historical days replicated with new keys.

    Run events and registry tables are returned unchanged.
    """
    table = RAW_TABLES[table_name]
    key = RAW_TABLES[table_name].spec.keys[0]
    if table.time is None or table_name == "run_events":
        return query_duckdb(f"FROM {table_name}", data_dir)
    key_expr = {
        "liquidation_events": "event_id || '-' || n AS event_id",
        "tvl_versions": "run_id - n AS run_id",
        "legacy_history": "ts + to_microseconds(n) AS ts",
    }.get(table_name, f"{key} + n * 1000000000000 AS {key}")
    history_filter = f"{table.time}::DATE BETWEEN '2026-08-10' AND '2026-08-11'"
    history_sql = f"SELECT * EXCLUDE (n) REPLACE ({key_expr}) FROM {table_name}, range({num_copies}) AS copies(n) WHERE {history_filter}"
    return query_duckdb(
        f"FROM {table_name} WHERE {table.time} >= '2026-09-29' UNION ALL {history_sql}",
        data_dir,
    )


def test_reconciling_nearly_identical_tables_shuffles_few_rows(spark):
    source = spark.range(0, 200_000, numPartitions=2).selectExpr(
        "id", "string(id) AS text"
    )
    target = source.filter("id <> 7").replace("123456", None)
    with counted_jobs(spark) as jobs:
        mismatches = collect_rows(
            diff_by_key(find_mismatch_candidates(source, target, ["id"]), ["id"])
        )
    assert mismatches == [(7, "missing", 1, 0, None), (123456, "changed", 1, 1, "text")]
    assert count_shuffled_rows(spark, jobs) < 5_000
