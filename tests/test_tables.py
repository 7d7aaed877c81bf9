"""Tests for table write modes, recovery from interrupted writes, and deletion safeguards."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit, raise_error

from lendlake import Lake
from lendlake.session import get_checkpoint_dir
from lendlake.sources.folder import Folder
from lendlake.sources.literals import create_literal_df
from lendlake.sources.table import Table, TableSpec
from tests.support import (
    Stopped,
    list_data_files,
    make_date,
    collect_rows,
    stop_at,
    collect_values,
)

SPEC = TableSpec("facts", ["day", "key"])
STORED_ROWS = [(make_date(1), "A", 1), (make_date(2), "A", 1), (make_date(2), "B", 1)]


@pytest.fixture
def facts(spark):
    return lambda *rows: create_literal_df(
        spark, rows, "day DATE, key STRING, value INT"
    )


@pytest.fixture
def table(lake, facts):
    table = lake.table(SPEC)
    table.append(facts(*STORED_ROWS))
    return table


def content(table):
    return collect_rows(table.read(), "day", "key", "value")


def test_merge_preserves_unmatched_keys_and_unaffected_partitions(table, facts):
    original_files = list_data_files(table.partition_folder(make_date(1)))
    for _ in range(2):
        table.merge(
            facts((make_date(2), "A", 2), (make_date(2), None, 3), (None, "C", 4))
        )
    assert content(table) == [
        (None, "C", 4),
        (make_date(1), "A", 1),
        (make_date(2), None, 3),
        (make_date(2), "A", 2),
        (make_date(2), "B", 1),
    ]
    assert list_data_files(table.partition_folder(make_date(1))) == original_files


def test_merge_moves_updated_keys_to_new_partition(lake, facts):
    table = lake.table(replace(SPEC, keys=["key"], key_fixes_partition=False))
    table.merge(
        facts((make_date(1), "A", 1), (make_date(2), "B", 1), (make_date(2), "C", 1))
    )
    table.merge(facts((make_date(3), "A", 2), (make_date(3), "B", 2)))
    assert content(table) == [
        (make_date(2), "C", 1),
        (make_date(3), "A", 2),
        (make_date(3), "B", 2),
    ]
    assert table.days() == [make_date(2), make_date(3)]


def test_replace_partitions_drops_existing_rows_in_target_partitions(table, facts):
    table.replace_partitions(facts((make_date(2), "A", 2)))
    assert content(table) == [(make_date(1), "A", 1), (make_date(2), "A", 2)]
    table.replace_partitions(facts(), also=[make_date(1), make_date(9)])
    assert content(table) == [(make_date(2), "A", 2)]


def test_insert_absent_skips_existing_keys(table, facts):
    for _ in range(2):
        table.insert_absent(facts((make_date(2), "A", 2), (None, "C", 2)))
    assert content(table) == [(None, "C", 2), *STORED_ROWS]


@pytest.mark.parametrize("partition", ["day", None])
def test_failed_overwrite_preserves_existing_rows(lake, facts, partition):
    table = lake.table(replace(SPEC, partition=partition))
    table.overwrite(facts(*STORED_ROWS))
    with pytest.raises(PySparkException):
        table.overwrite(
            table.read().withColumn("value", raise_error("no value").cast("int"))
        )
    assert content(table) == STORED_ROWS
    table.overwrite(table.read().filter("key = 'B'"))
    assert content(table) == [(make_date(2), "B", 1)]


def test_merge_interrupted_during_partition_swap_recovers_without_data_loss(
    table, facts
):
    with stop_at(Table, "_replace"), pytest.raises(Stopped):
        table.merge(facts((make_date(2), "A", 2)))
    # Simulate the worst-case failure: the partition's old files are deleted before the new ones are in place.
    for path in list_data_files(table.partition_folder(make_date(2))):
        path.unlink()
    table.merge(facts((make_date(3), "C", 3)))
    table.merge(facts((make_date(2), "A", 4)))
    table.recover()
    assert content(table) == [
        (make_date(1), "A", 1),
        (make_date(2), "A", 4),
        (make_date(2), "B", 1),
        (make_date(3), "C", 3),
    ]


def test_repair_rewrites_only_changed_partitions(table, facts):
    def apply_corrections(df):
        return df.filter("key <> 'C'").withColumn(
            "value", expr("IF(key = 'B', 9, value)")
        )

    table.append(facts((make_date(3), "C", 1)))
    original_files = list_data_files(table.partition_folder(make_date(1)))
    assert table.repair(apply_corrections) == {make_date(2), make_date(3)}
    assert table.repair(apply_corrections) == set()
    assert content(table) == [
        (make_date(1), "A", 1),
        (make_date(2), "A", 1),
        (make_date(2), "B", 9),
    ]
    assert list_data_files(table.partition_folder(make_date(1))) == original_files


def test_schema_evolution_adds_columns_without_rewriting_files(lake, table, facts):
    original_files = list_data_files(table.folder)
    evolved_table = lake.table(replace(SPEC, defaults={"version": 1}))
    evolved_table.append(
        facts((make_date(2), "C", 1)).withColumns({"version": lit(2), "fee": lit(0.5)})
    )
    assert collect_rows(
        evolved_table.read().filter("key <> 'A'"), "key", "version", "fee"
    ) == [("B", 1, None), ("C", 2, 0.5)]
    assert original_files < list_data_files(table.folder)
    with pytest.raises(TypeError, match="facts.value is int"):
        evolved_table.append(facts().withColumn("value", lit("text")))


def test_empty_table_supports_read_and_merge(lake, facts):
    table = lake.table(SPEC)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.merge(facts())
    table.merge(facts())
    assert (
        content(table) == []
        and table.days() == []
        and table.read([make_date(1)]).isEmpty()
    )


def test_table_is_readable_as_plain_parquet(spark, table, facts):
    table.merge(facts((make_date(2), "A", 1)))
    assert (
        collect_rows(spark.read.parquet(table.folder.path), "day", "key", "value")
        == STORED_ROWS
    )


def test_purge_soft_deletes_files_not_owned_by_current_run(table, facts):
    original_files = list_data_files(table.partition_folder(make_date(1)))
    snapshot = table.snapshot()
    table.append(facts((make_date(1), "late", 1)))
    table.purge(snapshot, [make_date(1)])
    assert content(table) == [(make_date(1), "late", 1), *STORED_ROWS[1:]]
    assert (
        set(map(Path, collect_values(table.retired_files(), "path"))) == original_files
    )
    assert all(path.exists() for path in original_files)


def test_purge_hard_deletes_files_in_scratch_lake(spark, facts):
    table = Lake.scratch(spark).table(SPEC)
    table.append(facts(*STORED_ROWS))
    table.purge(table.snapshot(), [make_date(1)])
    assert content(table) == STORED_ROWS[1:]
    assert not table.partition_folder(make_date(1)).exists()


def test_write_rejects_folder_with_unmanaged_files(lake, facts):
    table = lake.table(SPEC)
    facts(*STORED_ROWS).write.partitionBy("day").parquet(table.folder.path)
    with pytest.raises(FileExistsError):
        table.replace_partitions(facts((make_date(2), "A", 2)))


def test_only_folders_created_by_current_run_can_be_removed(spark, tmp_path):
    external_folder = Folder(spark, str(tmp_path))
    for folder in (external_folder, external_folder / "child"):
        with pytest.raises(PermissionError):
            folder.remove()
    with pytest.raises(ValueError):
        external_folder.new_child("own") / "../child"


def test_cluster_requires_configured_checkpoint_dir():
    def make_stub_session(checkpoint_dir):
        spark_context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(
            sparkContext=spark_context,
            conf=SimpleNamespace(get=lambda key, default: checkpoint_dir),
        )

    assert get_checkpoint_dir(make_stub_session("hdfs:///shared")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session(None))


def test_missing_table_reads_as_empty_but_missing_input_folder_raises(spark, tmp_path):
    assert Lake.scratch(spark, str(tmp_path)).raw("market_snapshots").isEmpty()
    with pytest.raises(FileNotFoundError):
        Lake.scratch(spark, str(tmp_path / "mistyped")).raw("market_snapshots")
