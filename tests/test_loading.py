"""Tests for loaders and imports: reruns, late data, interruptions, logs and receipts. All test data is synthetic."""

from __future__ import annotations

import json
import os
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, count, raise_error, when

from lendlake.archive.tiers import read_all_tiers
from lendlake.ingest import jobs, legacy, loaders, loading
from lendlake.monitoring.audits import tvl_provenance
from lendlake.monitoring.ledger import run_ledger
from lendlake.monitoring.run_log import RunLog
from lendlake.plans.legacy_sync import (
    OldDatabase,
    run_legacy_sync,
    get_sync_health,
    read_sync_audit_log,
)
from lendlake.plans.nightly import run_nightly
from lendlake.sources.arrivals import FileCursor
from lendlake.statements import build_statement
from tests.support import (
    Stopped,
    assert_matches_sql,
    at,
    list_data_files,
    abi_encode_numbers,
    make_date,
    make_page_body,
    raw_rows,
    make_response,
    collect_rows,
    stop_at,
    collect_values,
)


@pytest.fixture
def deliver(spark, lake):
    def deliver(*rows, table="api_responses", **common_columns):
        lake.add_raw(table, raw_rows(spark, table, rows, **common_columns))

    return deliver


def markets(*ids, **columns):
    return make_response(
        "markets",
        make_page_body(
            "markets", [{"marketId": market_id, "listed": True} for market_id in ids]
        ),
        **columns,
    )


def test_loader_stores_each_page_once_and_logs_every_run(lake, deliver):
    loader = loaders.MARKETS
    deliver({"snapshot_id": 500, "market_id": "fed"}, table="market_snapshots")
    deliver(
        markets("c", response_id=9),
        markets("a", "b", response_id=2),
        markets("x", http_status=429, response_id=1),
    )
    deliver(markets("x", http_status=None, response_id=10), run_id=2)
    deliver(
        *[{"response_id": response_id, "page_no": 1} for response_id in (1, 2, 10)],
        table="api_requests",
    )
    with stop_at(loading, "_run_log"), pytest.raises(Stopped):
        loader.run(lake)
    assert collect_rows(loader.read_log(lake), "run_id", "status") == [
        (1, "running"),
        (2, "running"),
    ]
    loader.run(lake)
    deliver(markets("late", response_id=3))
    loader.run(lake)

    snapshots = collect_rows(lake.raw("market_snapshots"), "snapshot_id", "market_id")
    assert [market_id for _, market_id in snapshots] == ["fed", "a", "b", "c", "late"]
    assert loader.stored(lake).count() == 4
    quarantined = collect_rows(
        lake.table(loader.quarantine).read(), "response_id", "verdict"
    )
    assert quarantined == [(1, "http_error"), (10, "no_answer")]
    log = collect_rows(
        lake.table(loader.log).read(),
        "run_id",
        "status",
        "responses",
        "rejected",
        "rows_written",
    )
    assert log == [(1, "ok", 4, 1, 4), (2, "error", 1, 1, 0)]
    assert loader.last_error(lake) == "no usable answer from markets 1 page 1"

    files_before = list_data_files(lake.root)
    replace(loader, parse=None).run(lake)
    assert list_data_files(lake.root) == files_before


def test_failed_pages_are_recorded_until_retry_succeeds(lake, deliver):
    loader = loaders.MARKETS
    deliver(
        markets("a", response_id=1),
        *[
            markets(http_status=500, response_id=response_id)
            for response_id in (2, 3, 4)
        ],
    )
    deliver(markets(http_status=500, response_id=5, chain_id=None))
    pages = {1: 7, 2: 7, 3: 8, 4: None, 5: 7, 6: 8}
    deliver(
        *[
            {"response_id": response_id, "page_no": page_no}
            for response_id, page_no in pages.items()
        ],
        table="api_requests",
    )

    def load_and_get_state():
        loader.run(lake)
        faults = collect_values(
            lake.table(loader.faults).read(),
            "replace(fault, 'no usable answer from markets ')",
        )
        return (
            collect_rows(
                loader.read_log(lake),
                "responses",
                "rejected",
                "pages",
                "failed_pages",
                "rows_written",
            ),
            faults,
        )

    assert load_and_get_state() == (
        [(5, 4, 4, 3, 1)],
        ["1 page 8", "1 response 4", "page 7"],
    )
    deliver(markets("b", response_id=6))
    assert load_and_get_state() == ([(6, 4, 4, 2, 2)], ["1 response 4", "page 7"])


def test_records_fault_for_each_incomplete_pool(lake, deliver):
    deliver(
        *[
            make_response(
                "reserve_list", {"result": abi_encode_numbers(32, 0)}, subject=pool
            )
            for pool in "ab"
        ]
    )
    loaders.EMODES.run(lake)
    expected_faults = [f"pool {pool}: the categories do not end" for pool in "ab"]
    assert (
        collect_values(lake.table(loaders.EMODES.faults).read(), "fault")
        == expected_faults
    )
    assert loaders.EMODES.last_error(lake) == f"{expected_faults[0]} (and 1 more)"
    fault_rows = collect_rows(
        loading.read_faults(lake, loaders.LOADERS), "loader", "fault", "rows_written"
    )
    assert fault_rows == [("emode_ingest", fault, 0) for fault in expected_faults]


def test_new_lake_has_no_faults(lake):
    assert loading.read_faults(lake, loaders.LOADERS).isEmpty()


def test_fault_counts_match_failed_pages_in_market_load_log(spark, data_dir):
    faults_df = jobs.load_faults(spark, data_dir)
    faults_by_run = faults_df.filter("loader = 'market_ingest'").groupBy(
        "run_id", "fetched_at", "rows_written"
    )
    failed_runs_sql = f"""
        SELECT run_id, fetched_at, rows_written, failed_pages FROM ({build_statement("market_load_log")})
        WHERE failed_pages > 0
    """
    assert_matches_sql(
        faults_by_run.agg(count("*").alias("failed_pages")), failed_runs_sql, data_dir
    )
    assert {"market_ingest", "emode_ingest"} <= set(collect_values(faults_df, "loader"))


def test_completing_partial_run_updates_and_retracts_rows(lake, deliver):
    deliver(
        {"kind": "vault_asset", "address": "0xr", "asset_class": "bond"},
        table="asset_registry",
    )
    vault = {"address": "0xa", "asset": {"address": "0xr"}, "totalAssets": "0"}
    unregistered_vault = {
        "address": "0xb",
        "asset": {"address": "0xs", "name": "Tokenized"},
        "totalSupplyUsd": 5000,
    }
    deliver(
        make_response("chains", {"data": [{"id": 1}]}),
        make_response(
            "products",
            {"data": [{"chainId": 1, "id": "p", "name": "P", "entityId": "e"}]},
        ),
        make_response(
            "vault_labels",
            {"data": [{"chainId": 1, "address": "0xa", "productId": "p"}]},
        ),
        make_response(
            "vault_list",
            {
                "data": [
                    vault | {"totalSupplyUsd": 9, "totalBorrowsUsd": 4},
                    unregistered_vault,
                ]
            },
        ),
    )

    def load_and_collect_vaults():
        loaders.CLUSTER_VAULTS.run(lake)
        return collect_rows(
            loaders.CLUSTER_VAULTS.stored(lake),
            "vault",
            "supply_usd",
            "borrow_usd",
            "curator",
        )

    assert load_and_collect_vaults() == [("0xa", 9, 4, "e"), ("0xb", 5000, None, None)]
    deliver(
        make_response(
            "custody_vaults",
            {"data": [vault, unregistered_vault | {"totalAssets": "0"}]},
        ),
        make_response("entities", {"data": [{"id": "e", "name": "Curator"}]}),
    )
    assert load_and_collect_vaults() == [("0xa", 0, 0, "Curator")]


def test_file_cursor_detects_late_rows_and_is_invalidated_by_backdated_files(
    lake, deliver
):
    def open_cursor():
        return FileCursor(lake, "market_snapshots", "reader")

    deliver({"market_id": "seen"}, table="market_snapshots")
    assert not open_cursor().is_known
    open_cursor().advance(remembered=7)
    assert open_cursor().rows().isEmpty()

    files_before = list_data_files(lake.root)
    deliver(
        {"market_id": "late", "fetched_at": at(1, month=1)}, table="market_snapshots"
    )
    assert (
        collect_values(open_cursor().rows(), "market_id"),
        open_cursor().remembered,
    ) == (["late"], 7)
    for path in list_data_files(lake.root) - files_before:
        os.utime(path, (0, 0))
    assert not open_cursor().is_known


def test_truncated_note_is_treated_as_missing(lake):
    lake.set_note("note", {"a": 1})
    assert lake.note("note") == {"a": 1}
    os.truncate(f"{lake.root.path}/ops/_notes/note", 3)
    assert lake.note("note") is None


def test_run_log_stores_64_bit_counts_alongside_existing_events(lake, deliver):
    deliver(
        {"job": "old", "phase": "finish", "logged_at": at(1), "rows_written": 5},
        table="run_events",
    )
    log = RunLog(lake, ["lend.markets"])
    log.finish("lend.markets", 2**40)
    log.flush()
    assert collect_values(lake.raw("run_events"), "rows_written") == [5, 2**40]


def test_archived_rows_are_not_reloaded(spark, lake, deliver):
    old_timestamp = at(1, month=7)
    old_pools_df = raw_rows(
        spark,
        "pool_snapshots",
        [{"protocol": "p", "symbol": "S"}],
        fetched_at=old_timestamp,
    )
    deliver(markets("a"), fetched_at=old_timestamp)
    loaders.MARKETS.run(lake)
    legacy.import_pool_snapshots(lake, old_pools_df, 1)
    run_nightly(lake)

    deliver(markets("late"), fetched_at=old_timestamp)
    loaders.MARKETS.run(lake)
    assert collect_rows(
        read_all_tiers(lake, "market_snapshots"), "snapshot_id", "market_id"
    ) == [(1, "a"), (2, "late")]
    assert legacy.import_pool_snapshots(lake, old_pools_df, 2).rows_written == 0


def test_curators_are_overwritten_by_newer_runs_only(lake, deliver):
    def load_curators(day, *items):
        deliver(
            make_response("curators", make_page_body("curators", items)),
            run_id=day,
            fetched_at=at(day),
        )
        loaders.CURATORS.run(lake)

    load_curators(
        2, {"id": "a", "name": "A", "addresses": [{}]}, {"id": "b", "name": "B"}
    )
    load_curators(3, {"id": "a"}, {"name": "no id"})
    load_curators(1, {"id": "b", "name": "Older"}, {"id": "c", "name": "C"})
    registry = collect_rows(
        loaders.CURATORS.stored(lake), "curator_id", "curator_name", "address_count"
    )
    assert registry == [("a", None, 0), ("b", "B", 0), ("c", "C", 0)]


def make_tvl_response(run_id, tvl_usd):
    points = [
        {"date": int(at(day).timestamp()), "totalLiquidityUSD": tvl_usd}
        for day in (1, 2)
    ]
    return make_response(
        "chain_tvl",
        {"chainTvls": {"N": {"tvl": points}}},
        run_id=run_id,
        fetched_at=at(2 + run_id),
    )


@pytest.mark.parametrize(
    ("third", "versions"), [(5, [(1, 5), (2, 6), (3, 5)]), (6, [(1, 5), (2, 6)])]
)
def test_late_tvl_run_reprocesses_subsequent_runs(lake, deliver, third, versions):
    for responses in [make_tvl_response(1, 5), make_tvl_response(3, third)], [
        make_tvl_response(2, 6)
    ]:
        deliver(*responses, subject="up")
        loaders.CHAIN_TVL.run(lake)
    assert collect_rows(loaders.CHAIN_TVL.stored(lake), "run_id", "tvl_usd") == versions


def test_tvl_version_is_stored_only_when_value_changes(lake, deliver):
    deliver(
        make_tvl_response(1, 5),
        make_response("chain_tvl", "<html>", subject="down"),
        subject="up",
    )
    loaders.CHAIN_TVL.run(lake)
    deliver(
        make_tvl_response(2, 5),
        make_tvl_response(3, 6),
        make_tvl_response(4, 5),
        subject="up",
    )
    loaders.CHAIN_TVL.run(lake)
    assert collect_rows(loaders.CHAIN_TVL.stored(lake), "run_id", "tvl_usd") == [
        (1, 5),
        (3, 6),
        (4, 5),
    ]


def test_incomplete_run_is_logged_with_its_fault(lake, deliver):
    deliver(
        {"entry_id": 7, "kind": "deployment", "ticker": "T", "address": "0xa"},
        table="asset_registry",
    )
    deliver(make_response("token_supply", {"result": "0x01"}, subject="0xa"))
    loaders.TOKEN_SUPPLY.run(lake)
    assert loaders.TOKEN_SUPPLY.stored(lake).isEmpty()
    assert (
        loaders.TOKEN_SUPPLY.last_error(lake) == "no supply of T on chain 1 (entry 7)"
    )


def test_poll_is_reranked_when_holder_arrives_late(lake, deliver):
    deliver({"market_id": "m", "listed": True}, table="market_snapshots")
    for wallet, shares in [("small", 1), ("large", 2)]:
        holder = {
            "market_id": "m",
            "side": "supply",
            "user_address": wallet,
            "supply_shares": shares,
        }
        deliver(holder, table="position_snapshots")
        loaders.POSITION_SAMPLE.run(lake)
    assert collect_rows(
        loaders.POSITION_SAMPLE.stored(lake), "holder_rank", "user_address"
    ) == [(1, "large"), (2, "small")]


def test_poll_is_resampled_when_markets_arrive_late(lake, deliver):
    def resample_and_count(**market_columns):
        deliver({"market_id": "m"} | market_columns, table="market_snapshots")
        loaders.POSITION_SAMPLE.run(lake)
        return loaders.POSITION_SAMPLE.stored(
            lake
        ).count(), loaders.POSITION_SAMPLE.rows_logged(lake)

    deliver(
        {"market_id": "m", "side": "supply", "user_address": "u", "supply_shares": 1},
        table="position_snapshots",
    )
    assert resample_and_count(listed=True, fetched_at=at(28, 23, 59)) == (0, 0)
    assert resample_and_count(listed=True, fetched_at=at(29)) == (1, 1)
    assert resample_and_count(listed=False, fetched_at=at(30)) == (0, 0)


def test_pool_import_converts_fractions_and_deduplicates_only_against_imported_rows(
    spark, lake, deliver
):
    pool = {"protocol": "p", "symbol": "S", "fetched_at": at(1)}
    deliver(pool, table="pool_snapshots")
    legacy_rows = [
        {"ltv": 0.5},
        {"ltv": 0.9},
        {"protocol": "P", "ltv": 7500.0},
        {"fetched_at": at(1, month=1)},
    ]
    source_df = raw_rows(spark, "pool_snapshots", legacy_rows, **pool)
    for run_id in (1, 2):
        legacy.import_pool_snapshots(lake, source_df, run_id, start=at(1))
    imported = collect_rows(
        lake.raw("pool_snapshots").filter("source_id = 'legacy'"), "ltv", "payload"
    )
    assert [(ltv, json.loads(payload)["ltv"]) for ltv, payload in imported] == [
        (50, 0.5),
        (7500, 7500),
    ]
    receipts = collect_rows(
        lake.table(legacy.RECEIPTS).read(),
        "run_id",
        "rows_read",
        "rows_written",
        "min_ts",
    )
    assert receipts == [(1, 3, 2, at(1)), (2, 3, 0, at(1))]


def test_liquidation_import_skips_decoded_transactions(spark, lake, deliver):
    deliver(
        {"event_id": "live", "tx_digest": "t1", "ts": at(1)}, table="liquidation_events"
    )
    legacy_events = [
        ("new id", "t1"),
        ("live", "t2"),
        ("first", "t3"),
        ("second", "t3"),
        ("spaced", "t1 "),
    ]
    source_df = raw_rows(
        spark,
        "liquidation_events",
        [{"event_id": e, "tx_digest": t} for e, t in legacy_events * 2],
        ts=at(2),
    )
    assert (
        legacy.import_liquidations(
            lake, source_df.filter("event_id <> 'second'"), 1
        ).rows_written
        == 2
    )
    assert legacy.import_liquidations(lake, source_df, 2).rows_written == 1
    assert collect_values(lake.raw("liquidation_events"), "event_id") == [
        "first",
        "live",
        "second",
        "spaced",
    ]


def test_tvl_import_adds_one_version_per_run_id(spark, lake):
    versions = [{"run_id": 1, "tvl_usd": 1.0}, {"run_id": 2, "tvl_usd": 2.0}]
    source_df = raw_rows(
        spark, "tvl_versions", versions, slug="s", chain="c", tvl_date=make_date(1)
    )
    assert [
        legacy.import_tvl(lake, source_df, run_id).rows_written for run_id in (7, 7)
    ] == [1, 0]
    assert collect_rows(
        lake.raw("tvl_versions"), "run_id", "tvl_usd", "fetched_at"
    ) == [(7, 2, lake.settings.now)]
    lake.add_raw("tvl_versions", source_df)
    assert collect_rows(
        tvl_provenance(lake.raw("tvl_versions")), "source_id", "versions"
    ) == [("legacy", 3)]


def test_history_sync_requires_full_rescan_for_late_rows(spark, lake):
    def sync(days, asset_name, **options):
        source_df = raw_rows(
            spark,
            "legacy_history",
            [{"ts": at(day)} for day in days],
            series="aum",
            entity="e",
        )
        registry_df = raw_rows(
            spark,
            "asset_registry",
            [{"kind": "asset", "asset_id": "e", "asset_name": asset_name}],
        )
        receipt, *_ = OldDatabase(source_df, ["aum"], registry_df).sync(
            lake, 1, **options
        )
        return receipt.rows_read, receipt.rows_written, receipt.target_rows

    assert sync([1, 3, 3], "Old name") == (2, 2, 2)
    assert sync([1, 2, 3, 4], "Old name") == (1, 1, 3)
    assert sync([1, 2, 3, 4], "New name", full=True) == (4, 1, 4)
    assert collect_values(lake.raw("legacy_history"), "ts") == [
        at(1),
        at(2),
        at(3),
        at(4),
    ]
    assert collect_values(lake.table(legacy.ASSETS).read(), "asset_name") == [
        "New name"
    ]


def test_failed_series_does_not_block_other_series(spark, lake, tmp_path):
    history_df = raw_rows(
        spark,
        "legacy_history",
        [{"series": "aum"}, {"series": "totals"}],
        entity="e",
        ts=at(1),
    )
    history_df.write.partitionBy("series").parquet(str(tmp_path / "old"))
    failing_col = when(col("series") == "aum", raise_error("connection lost")).cast(
        "double"
    )
    source_df = spark.read.parquet(str(tmp_path / "old")).withColumn("aum", failing_col)
    legacy.sync_history(lake, source_df, ["aum", "totals"], 1)
    assert collect_rows(
        lake.table(legacy.RECEIPTS).read(), "source_table", "status"
    ) == [("aum", "error"), ("totals", "ok")]
    assert collect_values(lake.raw("legacy_history"), "series") == ["totals"]


def test_health_check_reports_unreachable_database_until_sync_succeeds(spark, lake):
    def raise_connection_error():
        raise ConnectionError("no route")

    def check_health(hour, connect=None):
        lake_at_hour = lake.with_settings(now=at(30, hour))
        if connect:
            run_legacy_sync(lake_at_hour, connect)
        return collect_rows(
            get_sync_health(lake_at_hour),
            "source_status",
            "rows_written",
            "failed_jobs",
            "stale_sources",
        )[0]

    history_df = raw_rows(
        spark, "legacy_history", [{"ts": at(1)}], series="aum", entity="e"
    )
    database = OldDatabase(history_df, ["aum"], raw_rows(spark, "asset_registry", []))
    assert check_health(0, raise_connection_error) == ("broken", 0, 1, 1)
    assert (
        check_health(1, lambda: database)
        == check_health(1, lambda: database)
        == ("ok", 1, 0, 0)
    )
    assert check_health(4) == ("ok", 1, 0, 1)
    assert collect_values(run_ledger(lake.raw("run_events")), "error_text") == [
        None,
        "database: ConnectionError: no route",
    ]


def test_receipt_counts_come_from_single_read_of_changing_source(spark, lake, tmp_path):
    history_df = raw_rows(
        spark,
        "legacy_history",
        [{"ts": at(day)} for day in range(1, 9)],
        series="aum",
        entity="e",
    )
    reads_dir = tmp_path / "reads"
    reads_dir.mkdir()

    def simulate_growing_source(batches):
        (reads_dir / str(len(list(reads_dir.iterdir())))).touch()
        yield from (
            batch.slice(0, 2 * len(list(reads_dir.iterdir()))) for batch in batches
        )

    legacy.sync_history(
        lake,
        history_df.coalesce(1).mapInArrow(simulate_growing_source, history_df.schema),
        ["aum", "totals"],
        1,
    )
    receipts = collect_rows(
        lake.table(legacy.RECEIPTS).read(),
        "source_table",
        "rows_read",
        "rows_written",
        "max_ts",
    )
    assert receipts == [("aum", 2, 2, at(2)), ("totals", 0, 0, None)]
    assert (
        len(list(reads_dir.iterdir())) == 1 and lake.raw("legacy_history").count() == 2
    )
    assert legacy.sync_history(lake, history_df.limit(0), ["aum"], 2) == [
        legacy.ImportReceipt("aum", target_rows=2)
    ]


def test_dimension_failure_is_isolated_and_retry_leaves_one_receipt_per_table(
    spark, lake
):
    def sync(hour, name, failing=None):
        def read_dimension(dimension):
            evidence_col = (
                raise_error("connection lost").cast("string")
                if dimension == failing
                else col("evidence")
            )
            return raw_rows(spark, "asset_registry", entries, issuer=name).withColumn(
                "evidence", evidence_col
            )

        entries = [
            {"kind": "asset", "asset_id": "e"},
            {"kind": "asset"},
            {"kind": "deployment", "address": name},
        ]
        history_df = raw_rows(
            spark, "legacy_history", [{"ts": at(1, hour)}], series="aum", entity="e"
        )
        database = OldDatabase(history_df, ["aum"], read_dimension)
        return run_legacy_sync(lake.with_settings(now=at(30, hour)), lambda: database)

    def get_second_run_receipts():
        receipts_df = read_sync_audit_log(lake).filter("run_no = 2")
        return collect_rows(
            receipts_df,
            "table_name",
            "status",
            "rows_written",
            "target_rows",
            "run_rows_written",
        )

    sync(1, "old")
    rows_written, error = sync(2, "new", failing="asset")
    assert rows_written == 1 and error.startswith("asset: ")
    assert collect_values(lake.table(legacy.ASSETS).read(), "issuer") == ["old"]
    other_receipts = [
        ("aum", "ok", 1, 2, 1),
        ("issuer", "ok", 1, 2, 1),
        ("token", "ok", 1, 2, 1),
    ]
    assert get_second_run_receipts() == [("asset", "error", 0, 1, 1), *other_receipts]
    sync(2, "new")
    assert get_second_run_receipts() == [("asset", "ok", 1, 1, 1), *other_receipts]
