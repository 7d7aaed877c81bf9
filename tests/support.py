"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lendlake.functions.times import utc_day
from lendlake.sources.folder import Folder
from lendlake.sources.literals import create_literal_df
from lendlake.sources.schemas import RAW_TABLES

_ids = count(1)
# On a busy machine, Spark's listener bus can take longer than the default 10-second timeout to record finished jobs.
_EVENT_WAIT_MILLIS = 120_000


def at(day: int, hour: int = 0, minute: int = 0, month: int = 9) -> datetime:
    """Return a UTC timestamp in 2026, defaulting to September."""
    return datetime(2026, month, day, hour, minute, tzinfo=UTC)


def make_date(day: int, month: int = 9) -> date:
    return date(2026, month, day)


def raw_rows(
    spark: SparkSession, table: str, rows: Iterable[dict], **shared
) -> DataFrame:
    """Build synthetic raw table rows. IDs increase in input order; omitted columns use `shared`, a default or null."""
    table_spec = RAW_TABLES[table]
    column_names = StructType.fromDDL(table_spec.schema).names
    records = []
    for row in rows:
        assert set(shared | row) <= set(column_names), set(shared | row) - set(
            column_names
        )
        values = (
            {"run_id": 1, "source_id": "feed", "fetched_at": at(30), "chain_id": 1}
            | shared
            | row
        )
        if table_spec.schema.startswith(f"{column_names[0]} BIGINT"):
            values.setdefault(column_names[0], next(_ids))
        records.append([values.get(name) for name in column_names])
    df = create_literal_df(spark, records, table_spec.schema)
    return df.withColumn("day", utc_day(table_spec.time)) if table_spec.time else df


def make_response(endpoint: str, body: object, **columns) -> dict:
    """Build a synthetic API response row with HTTP status 200. Non-null, non-string bodies are serialized as JSON."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"endpoint": endpoint, "http_status": 200, "body": text} | columns


def make_page_body(name: str, items: Sequence) -> dict:
    """Build the body for one page of a paginated response."""
    return {"data": {name: {"items": items}}}


def abi_encode_numbers(*numbers: int) -> str:
    """ABI-encode integers as the return data of a smart contract call."""
    return "0x" + "".join(f"{number:064x}" for number in numbers)


def abi_encode_string(text: str | bytes) -> str:
    """ABI-encode a string as the return data of a smart contract call."""
    content = text.encode() if isinstance(text, str) else text
    return (
        abi_encode_numbers(32, len(content))
        + content.hex()
        + "00" * (-len(content) % 32)
    )


@contextmanager
def configured(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark config values. On exit, keys revert to their defaults, not their previous values."""
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in conf:
            spark.conf.unset(key)


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = f"counted-{next(_ids)}"
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(_EVENT_WAIT_MILLIS)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def get_stream_job_ids(spark: SparkSession, query: StreamingQuery) -> list[int]:
    """Return the Spark job IDs for a completed streaming query run, including its sink's jobs."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(_EVENT_WAIT_MILLIS)
    return spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))


def count_shuffled_rows(spark: SparkSession, job_ids: Iterable[int]) -> int:
    """Return the number of shuffle records written by the given completed jobs."""
    return sum(stage.shuffleWriteRecords() for stage in _get_stages(spark, job_ids))


def count_scanned_rows(spark: SparkSession, job_ids: Iterable[int]) -> int:
    """Return the number of rows read from files by the given completed jobs."""
    return sum(stage.inputRecords() for stage in _get_stages(spark, job_ids))


def _get_stages(spark: SparkSession, job_ids: Iterable[int]) -> list:
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    # Spark quickly evicts skipped stages from the status store.
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at(owner: object, name: str, after: bool = False) -> Iterator[None]:
    """Temporarily patch a function to raise `Stopped` immediately before or after it runs."""
    original = getattr(owner, name)

    def raise_stopped(*args):
        if after:
            original(*args)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, raise_stopped)
        yield


def start_concurrent_runs(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> dict[str, Future]:
    """Call `run(name)` concurrently for each selected test with a `name` parameter in the requesting fixture's module."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "name" in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run, name)
            for name in [test.callspec.params["name"] for test in tests]
        }


def list_data_files(folder: Folder) -> set[Path]:
    return set(Path(folder.path).rglob("*.parquet"))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, nulls first."""
    return _sorted_rows((df.selectExpr(*columns) if columns else df).toArrow())


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    _assert_same_tables(actual.toArrow(), expected.toArrow())


def query_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in RAW_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    _assert_same_tables(actual.toArrow(), query_duckdb(sql, data_dir))


def _assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    assert sorted(actual.column_names) == sorted(expected.column_names), (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    # Sort by floating-point columns last so that rounding differences do not change the row order.
    column_names = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual.select(column_names)),
        _sorted_rows(expected.select(column_names)),
    ):
        mismatches = {
            name: pair
            for name, *pair in zip(column_names, actual_row, expected_row)
            if not _values_equal(*pair)
        }
        assert not mismatches, f"{mismatches} in {dict(zip(column_names, actual_row))}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def nulls_first_key(values: Sequence) -> list:
        return [
            (
                value is not None,
                nulls_first_key(value) if isinstance(value, list) else value,
            )
            for value in values
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=nulls_first_key
    )


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
