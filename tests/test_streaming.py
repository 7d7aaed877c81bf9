"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, rand

from lendlake import Lake
from lendlake.ingest.loaders import INVESTOR_TRANSACTIONS, MARKETS
from lendlake.monitoring.gate import check_lake_health
from lendlake.monitoring.stream_log import run_stream
from lendlake.sources.lake import read_input
from lendlake.sources.table import Table
from lendlake.statements import build_statement
from lendlake.streaming import alerts, investors, lateness, liquidations, markets, tvl
from lendlake.streaming.transactions import TRANSACTION_INGEST
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    at,
    counted_jobs,
    list_data_files,
    get_stream_job_ids,
    make_date,
    make_page_body,
    raw_rows,
    make_response,
    collect_rows,
    count_scanned_rows,
    count_shuffled_rows,
    start_concurrent_runs,
    stop_at,
    collect_values,
)

STREAMS = {
    "stream_market_ingest": (
        markets.MARKET_INGEST,
        lambda lake: MARKETS.stored(lake).drop(
            "source_id", "day", "snapshot_id", "payload"
        ),
    ),
    "stream_market_daily_close": (markets.MARKET_CLOSES, markets.read_closes),
    "stream_investor_balances": (investors.INVESTOR_BALANCES, investors.read_balances),
    "stream_liquidation_daily": (
        liquidations.LIQUIDATION_TOTALS,
        liquidations.read_totals,
    ),
    "stream_tvl_changes": (tvl.TVL_CHANGES, tvl.read_history),
    "stream_health_alerts": (alerts.HEALTH_ALERTS, alerts.read_alerts),
}


def run_with_replayed_batch(stream, lake, landing_dir):
    def fail_before_checkpoint(lake, batch_df, batch_id):
        stream.sink(lake, batch_df, batch_id)
        if batch_id == 1:
            raise Stopped

    with pytest.raises(StreamingQueryException, match="Stopped"):
        replace(stream, sink=fail_before_checkpoint).start(
            lake, landing_dir, files_per_batch=1
        ).awaitTermination()
    stream.start(lake, landing_dir, files_per_batch=1).awaitTermination()


def make_deposit_page(*tx_hashes, **overrides):
    """Build a synthetic response page with a one-unit deposit for each transaction hash."""
    deposit = {
        "account": "0xA",
        "tokenId": "t",
        "type": "SYNC_DEPOSIT",
        "tokenAmount": "1",
    }
    items = [deposit | {"createdAtTxHash": tx_hash} for tx_hash in tx_hashes]
    return make_response(
        "fund_transactions", make_page_body("investorTransactions", items), **overrides
    )


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Return a function that writes test rows to the landing directory as one batch and runs the stream."""

    def process_batch(stream, rows, **defaults):
        landing_dir = str(tmp_path / "landing")
        raw_rows(spark, stream.source.spec.name, rows, **defaults).write.mode(
            "append"
        ).parquet(landing_dir)
        query = stream.start(lake, landing_dir)
        query.awaitTermination()
        return query

    return process_batch


@pytest.fixture(scope="module")
def shuffled_runs(spark, small_data_dir, tmp_path_factory, request):
    base_dir = tmp_path_factory.mktemp("streams")

    def run_and_compare(name):
        stream, read_result = STREAMS[name]
        lake = Lake.at(spark, str(base_dir / name)).with_settings(balance_buckets=16)
        landing_dir = str(base_dir / f"{name}-landing")
        input_df = read_input(spark, small_data_dir, stream.source.spec.name)
        input_df.repartition(3, rand(seed=1)).write.parquet(landing_dir)
        run_with_replayed_batch(stream, lake, landing_dir)
        assert_matches_sql(read_result(lake), build_statement(name), small_data_dir)

    return start_concurrent_runs(request, run_and_compare)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_with_out_of_order_and_replayed_batches(
    name, shuffled_runs
):
    shuffled_runs[name].result()


def test_replaying_empty_table_returns_empty_result(spark, lake):
    tvl.TVL_CHANGES.replay(lake, raw_rows(spark, "tvl_versions", []))
    assert tvl.read_history(lake).isEmpty()


def test_watermark_finalizes_day_and_evicts_state(spark, lake, deliver, tmp_path):
    stream = markets.WATERMARKED_MARKET_CLOSES
    deliver(stream, [{"fetched_at": at(day, 1)} for day in range(1, 11)], market_id="m")
    query = deliver(
        stream,
        [{"fetched_at": ts} for ts in (at(6, 23), at(7), at(8, 5))],
        market_id="m",
    )
    closes_df = markets.read_watermarked_closes(lake).filter(
        col("day").between(make_date(6), make_date(8))
    )
    assert collect_rows(closes_df, "as_of", "snapshots", "is_final") == [
        (at(6, 1), 1, True),
        (at(7, 1), 2, False),
        (at(8, 5), 2, False),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 4
    ignored_df = markets.record_ignored_snapshots(
        lake, spark.read.parquet(str(tmp_path / "landing"))
    )
    assert collect_rows(ignored_df, "day", "ignored") == [(make_date(6), 1)]


def test_late_reading_recomputes_alerts(lake, deliver):
    def ingest_and_get_alerts(*readings):
        loan = {
            "market_id": "m",
            "user_address": "0xA",
            "side": "borrow",
            "borrow_assets_usd": 1.0,
        }
        deliver(
            alerts.HEALTH_ALERTS,
            [
                {"fetched_at": at(day), "health_factor": health_factor}
                for day, health_factor in readings
            ],
            **loan,
        )
        return collect_rows(
            alerts.read_alerts(lake), "fetched_at", "previous_health_factor"
        )

    assert ingest_and_get_alerts((1, 1.5), (29, 1.0)) == [(at(29), 1.5)]
    assert ingest_and_get_alerts((28, None)) == [(at(29), 1.5)]
    # The reading that precedes this one is weeks older.
    assert ingest_and_get_alerts((25, 1.01)) == [(at(25), 1.5)]
    # This reading itself arrives weeks late.
    assert ingest_and_get_alerts((2, 1.02)) == [(at(2), 1.5)]
    assert ingest_and_get_alerts((26, 1.05)) == [(at(2), 1.5), (at(29), 1.05)]
    assert ingest_and_get_alerts((20, 1.0)) == [(at(2), 1.5), (at(29), 1.05)]
    assert any(
        f"day={make_date(25)}" in path for (path,) in collect_rows(lake.retired_files())
    )


def test_alerts_skip_history_for_in_order_data_and_scan_only_recent_days_for_late_data(
    spark, lake, deliver
):
    def ingest_polls(days, health_factor, wallets=("0xA",)):
        rows = [
            {"fetched_at": at(day), "user_address": wallet}
            for day in days
            for wallet in wallets
        ]
        loan = {
            "market_id": "m",
            "side": "borrow",
            "borrow_assets_usd": 1.0,
            "health_factor": health_factor,
        }
        return get_stream_job_ids(spark, deliver(alerts.HEALTH_ALERTS, rows, **loan))

    def get_current_alerts():
        return collect_rows(
            alerts.read_alerts(lake), "fetched_at", "string(previous_health_factor)"
        )

    ingest_polls(range(1, 21), 1.5, ["0xa", *map(str, range(200))])
    ingest_polls([27], float("nan"))
    files_before = list_data_files(lake.root)
    job_ids = ingest_polls([29, 30], 1.0)
    assert get_current_alerts() == [(at(29), "NaN")]
    assert (
        files_before < list_data_files(lake.root)
        and 0 < count_scanned_rows(spark, job_ids) < 50
    )
    job_ids = ingest_polls([28], 1.01)
    assert (
        get_current_alerts() == [(at(28), "NaN")]
        and count_scanned_rows(spark, job_ids) < 200
    )
    # A second row for the latest poll overwrites its reading and becomes the previous value for the next poll.
    ingest_polls([30], 2.0)
    next_poll = {
        "fetched_at": at(1, month=10),
        "user_address": "0xa",
        "health_factor": 0.9,
    }
    deliver(
        alerts.HEALTH_ALERTS,
        [next_poll],
        market_id="m",
        side="borrow",
        borrow_assets_usd=1.0,
    )
    assert get_current_alerts() == [(at(28), "NaN"), (at(1, month=10), "2.0")]


def test_hot_loan_key_is_preaggregated_before_state_store(spark, lake, tmp_path):
    loan = {
        "market_id": "m",
        "user_address": "0xA",
        "side": "borrow",
        "borrow_assets_usd": 1.0,
        "fetched_at": at(29),
    }
    replicated_df = raw_rows(spark, "position_snapshots", [loan]).withColumn(
        "n", expr("explode(sequence(1L, 60000L))")
    )
    poll_columns = {
        "fetched_at": expr("fetched_at + make_dt_interval(0, 0, 0, n)"),
        "health_factor": col("n") / 1000,
    }
    polls_df = replicated_df.withColumns(poll_columns | {"snapshot_id": col("n")})
    landing_dir = str(tmp_path / "landing")
    batches = []
    stream = replace(
        alerts.HEALTH_ALERTS,
        sink=lambda lake, batch_df, _: batches.append(lake.root.store(batch_df)),
    )
    for batch_filter in ("n BETWEEN 2 AND 30000", "n > 30000", "n = 1"):
        polls_df.filter(batch_filter).drop("n", "day").repartition(3).write.mode(
            "append"
        ).parquet(landing_dir)
        (query := stream.start(lake, landing_dir)).awaitTermination()
        assert 0 < count_shuffled_rows(spark, get_stream_job_ids(spark, query)) < 10
        assert (
            query.lastProgress.numInputRows
            == stream.scans * polls_df.filter(batch_filter).count()
        )
    assert [batch_df.filter("is_new").count() for batch_df in batches] == [
        29_999,
        30_000,
        1,
    ]
    previous_readings = [
        collect_rows(batch_df.filter("NOT is_new"), "health_factor", "has_late")
        for batch_df in batches
    ]
    assert previous_readings == [[], [(30.0, False)], [(60.0, True)]]


def test_small_batch_updates_state_incrementally(spark, lake):
    def make_event(day):
        return {"event_id": str(day), "protocol": "p", "ts": at(day)}

    def make_deposit(day):
        item = {
            "account": str(day),
            "tokenId": "t",
            "type": "SYNC_DEPOSIT",
            "createdAt": at(day).timestamp(),
        }
        return make_response(
            "fund_transactions", make_page_body("investorTransactions", [item])
        )

    streams = liquidations.LIQUIDATION_TOTALS, investors.INVESTOR_BALANCES
    for stream, make_row in zip(streams, (make_event, make_deposit)):
        table_name = stream.source.spec.name
        stream.sink(lake, raw_rows(spark, table_name, map(make_row, range(1, 21))), 0)
        files_before = list_data_files(lake.root)
        with counted_jobs(spark) as job_ids:
            stream.sink(lake, raw_rows(spark, table_name, [make_row(21)]), 1)
        assert (
            files_before < list_data_files(lake.root)
            and count_shuffled_rows(spark, job_ids) < 20
        ), stream.name


def test_earlier_fetched_duplicate_replaces_event_across_days(lake, deliver):
    event = {"event_id": "e", "protocol": "P"}
    deliver(
        liquidations.LIQUIDATION_TOTALS,
        [{"ts": at(1), "fetched_at": at(5), "collateral_usd": 9.0}],
        **event,
    )
    assert collect_rows(liquidations.read_totals(lake)) == [
        (make_date(1), "p", 0, 1, 0, 0)
    ]
    assert collect_rows(lake.table(liquidations.LATE_EVENTS).read(), "event_id") == [
        ("e",)
    ]

    deliver(
        liquidations.LIQUIDATION_TOTALS,
        [{"ts": at(2), "fetched_at": at(4), "collateral_usd": 5.0}],
        **event,
    )
    assert collect_rows(liquidations.read_totals(lake)) == [
        (make_date(2), "p", 1, 0, 5, 0)
    ]
    assert lake.table(liquidations.LATE_EVENTS).read().isEmpty()


def test_balance_is_exact_after_intermediate_overflow(lake, deliver):
    def ingest_and_get_balances(*transactions):
        items = [
            {
                "account": "0xA",
                "tokenId": "t",
                "createdAtTxHash": tx_hash,
                "type": tx_type,
                "tokenAmount": str(amount),
            }
            for tx_hash, tx_type, amount in transactions
        ]
        deliver(
            investors.INVESTOR_BALANCES,
            [
                make_response(
                    "fund_transactions", make_page_body("investorTransactions", items)
                )
            ],
        )
        return collect_rows(
            investors.read_balances(lake), "transactions", "net_token_amount"
        )

    half_decimal_limit = 5 * 10**37
    assert ingest_and_get_balances(
        ("a", "SYNC_DEPOSIT", half_decimal_limit),
        ("b", "SYNC_DEPOSIT", half_decimal_limit),
    ) == [(2, None)]
    assert ingest_and_get_balances(
        ("b", "SYNC_DEPOSIT", half_decimal_limit), ("c", "SYNC_REDEEM", 1)
    ) == [(3, 10**38 - 1)]
    redemptions = [
        ("d", "SYNC_REDEEM", 10**38 - 1),
        ("e", "SYNC_REDEEM", 7),
        ("f", "SYNC_REDEEM", ""),
    ]
    assert ingest_and_get_balances(*redemptions) == [(6, -7)]


def test_balances_are_rewritten_only_on_compaction(spark, lake, monkeypatch):
    monkeypatch.setattr(investors, "CHANGE_SLOTS", 3)
    file_sets = []
    for batch_id in (0, 1, 2, 3, 3, 4):
        investors.INVESTOR_BALANCES.sink(
            lake,
            raw_rows(spark, "api_responses", [make_deposit_page(batch_id)]),
            batch_id,
        )
        assert collect_rows(
            investors.read_balances(lake), "transactions", "net_token_amount"
        ) == [(batch_id + 1,) * 2]
        file_sets.append(list_data_files(lake.table(investors.BALANCES).folder))
    assert file_sets[0] == file_sets[1] == file_sets[2] != file_sets[4] == file_sets[5]


def test_tvl_stream_skips_history_for_in_order_data_and_recomputes_for_late_data(
    spark, lake, deliver
):
    def ingest_versions(run_ids, tvl_usd, days=(1,)):
        rows = [
            {"tvl_date": make_date(day), "run_id": run_id}
            for day in days
            for run_id in run_ids
        ]
        return get_stream_job_ids(
            spark, deliver(tvl.TVL_CHANGES, rows, slug="s", chain="c", tvl_usd=tvl_usd)
        )

    def get_history_run_ids():
        return collect_values(
            tvl.read_history(lake).filter(col("day") == make_date(1)), "run_id"
        )

    ingest_versions(range(0, 2000, 2), None, range(1, 21))
    files_before = list_data_files(lake.root)
    job_ids = ingest_versions([1998, 2000], None) + ingest_versions(
        [2002], float("nan")
    )
    assert get_history_run_ids() == [0, 2002]
    assert (
        files_before < list_data_files(lake.root)
        and count_shuffled_rows(spark, job_ids) < 20
        and 0 < count_scanned_rows(spark, job_ids) < 50
    )
    ingest_versions([7], 1.0)
    assert get_history_run_ids() == [0, 7, 8, 2002]


def test_streamed_transactions_match_batch_loader_after_restart(
    spark, lake, small_data_dir, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    read_input(spark, small_data_dir, "api_responses").repartition(
        3, rand(seed=1)
    ).write.parquet(landing_dir)
    run_with_replayed_batch(TRANSACTION_INGEST, lake, landing_dir)
    order_dependent_columns = [
        "run_id",
        "fetched_at",
        "pool_id",
        "chain_id",
        "chain_name",
        "token_price",
    ]
    actual_df = INVESTOR_TRANSACTIONS.stored(lake)
    expected_df = INVESTOR_TRANSACTIONS.view(Lake.scratch(spark, small_data_dir))
    assert_same_rows(
        actual_df.drop(*order_dependent_columns),
        expected_df.drop(*order_dependent_columns),
    )
    assert (
        sum(collect_values(lake.table(TRANSACTION_INGEST.log).read(), "rows_written"))
        == actual_df.count()
    )


def test_state_store_drops_recent_duplicates_but_keeps_late_new_events(lake, deliver):
    deliver(
        TRANSACTION_INGEST,
        [
            make_deposit_page("a", "a"),
            make_deposit_page("a"),
            make_response("fund_transactions", "{"),
        ],
    )
    query = deliver(
        TRANSACTION_INGEST, [make_deposit_page("a", "b", fetched_at=at(1, month=1))]
    )
    assert collect_rows(
        lake.table(TRANSACTION_INGEST.log).read(), "rows_read", "rows_written"
    ) == [(1, 1), (1, 1)]
    stored_rows = collect_rows(
        INVESTOR_TRANSACTIONS.stored(lake), "tx_hash", "fetched_at"
    )
    assert stored_rows == [("a", at(30)), ("b", at(1, month=1))]
    metrics = query.lastProgress.stateOperators[0].customMetrics
    assert metrics["numDroppedDuplicateRows"] == 1 and "rocksdbPutCount" in metrics


def test_sink_deduplicates_keys_evicted_from_state_store(spark, lake, tmp_path):
    lake = lake.with_settings(recent_key_hours=0)
    landing_dir = str(tmp_path / "landing")
    for tx_hashes in ("abcde", "f", "g", "ah"):
        raw_rows(spark, "api_responses", [make_deposit_page(*tx_hashes)]).write.mode(
            "append"
        ).parquet(landing_dir)
    query = TRANSACTION_INGEST.start(lake, landing_dir, files_per_batch=1)
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ] == [5, 6, 2, 3]
    assert collect_rows(
        lake.table(TRANSACTION_INGEST.log).read([3]), "rows_read", "rows_written"
    ) == [(2, 1)]
    assert collect_values(INVESTOR_TRANSACTIONS.stored(lake), "tx_hash") == list(
        "abcdefgh"
    )


def test_failure_between_log_and_append_loses_no_transactions(lake, deliver):
    with stop_at(Table, "append"), pytest.raises(StreamingQueryException):
        deliver(TRANSACTION_INGEST, [make_deposit_page("a")])
    deliver(TRANSACTION_INGEST, [make_deposit_page("a", "b")])
    assert collect_values(INVESTOR_TRANSACTIONS.stored(lake), "tx_hash") == ["a", "b"]


def test_late_snapshots_are_logged_exactly_once_across_batches(spark, lake, tmp_path):
    lake = lake.with_settings(lookback_days=1)
    landing_dir = str(tmp_path / "landing")
    for batch in (
        [("m", 1, 5), ("m", 2, 0), ("m", 1, 6)],
        [("x", 3, 0), ("m", 1, 2), ("m", 2, 1)],
        [("n", 1, 0)],
    ):
        snapshots = [
            {"market_id": market_id, "fetched_at": at(day, hour)}
            for market_id, day, hour in batch
        ]
        raw_rows(spark, "market_snapshots", snapshots).coalesce(1).write.mode(
            "append"
        ).parquet(landing_dir)
    run_with_replayed_batch(lateness.LATE_MARKET_SNAPSHOTS, lake, landing_dir)
    assert collect_rows(lateness.read_ignored_market_days(lake)) == [
        (make_date(1), 1, "m", 1, 2, at(1, 2), at(1, 6), False),
        (make_date(1), 1, "n", 1, 0, at(1), None, True),
    ]
    assert collect_values(
        lake.table(lateness.LATE_SNAPSHOT_LOG).read(), "fetched_at"
    ) == [at(1), at(1, 2)]


def test_health_check_reports_failed_or_stalled_stream_until_it_makes_progress(
    spark, lake, tmp_path
):
    landing_dir = str(tmp_path / "landing")

    def failing_sink(lake, batch_df, batch_id):
        raise Stopped("the sink is full")

    def run_and_check_health(hour, endpoint=None, stream=markets.MARKET_INGEST):
        if endpoint:
            response = make_response(
                endpoint, make_page_body("markets", [{"marketId": "m", "listed": True}])
            )
            raw_rows(spark, "api_responses", [response]).write.mode("append").parquet(
                landing_dir
            )
        lake_at_hour = lake.with_settings(now=at(30, hour))
        log_entry = run_stream(lake_at_hour, stream, landing_dir)
        findings_df = check_lake_health(lake_at_hour, require_build=False).findings
        return log_entry, collect_values(
            findings_df, "IF(finding = 'failed_job', subject, detail)"
        )

    assert run_and_check_health(0)[1] == ["failed", "stream.market_ingest"]
    failed_run, findings = run_and_check_health(
        1, "markets", replace(markets.MARKET_INGEST, sink=failing_sink)
    )
    assert "the sink is full" in failed_run.error_text and findings == [
        "failed",
        "stream.market_ingest",
    ]
    resumed_run, findings = run_and_check_health(2)
    assert (
        resumed_run.rows_read,
        resumed_run.rows_written,
        json.loads(resumed_run.progress)["batchId"],
        findings,
    ) == (1, 1, 0, [])
    assert run_and_check_health(5)[1] == [] and run_and_check_health(6, "curators")[
        1
    ] == ["stalled"]
