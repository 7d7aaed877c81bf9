"""Parquet tables and their write modes: append, insert if absent, upsert, partition overwrite and full overwrite.

A table is a plain folder of Parquet files with one writer at a time. Every write except `append` is idempotent. When a
partition is purged, compacted or emptied, its files are only tombstoned, so other Parquet readers still see those rows
until the files listed by `retired_files` are deleted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit
from pyspark.sql.types import StructType

from lendlake.operators.digest import content_digest
from lendlake.operators.joins import semi_join, anti_join, union_all
from lendlake.session import cached, estimate_source_bytes
from lendlake.sources.folder import Folder, list_input_files
from lendlake.sources.literals import create_literal_df, create_empty_df

# The folder name that Spark gives to a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Batches with at most this many source bytes are written by a fixed number of tasks.
SMALL_BATCH_BYTES = 8 * 2**20
SMALL_BATCH_TASKS = 8

type Resolve = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """A table's keys, partitioning and storage options."""

    name: str
    keys: Sequence[str] = ()
    partition: str | None = "day"
    layer: str = "raw"
    # False if the same key can appear in different partitions; keyed writes must then search all partitions.
    key_fixes_partition: bool = True
    # Defaults for required columns, applied to rows written before the column existed. Other new columns read as null.
    defaults: Mapping[str, object] = field(default_factory=dict)
    compression: str = "snappy"
    # False if every write targets a single partition, so shuffling by the partition column is unnecessary.
    rebalance: bool = True
    # Whether key lookups use per-file Bloom filters instead of scanning whole partitions.
    indexed: bool = False


class Table:
    """A Parquet table. Its schema and any pending write are stored alongside it, under `_state`."""

    def __init__(self, root: Folder, spec: TableSpec) -> None:
        self.spec = spec
        self.spark = root.spark
        self.folder = root / spec.layer / spec.name
        self._state = root / spec.layer / "_state" / spec.name

    def exists(self) -> bool:
        """Return whether the table has been written to, even with an empty batch."""
        return self._schema_file() is not None

    def is_complete(self) -> bool:
        """Return whether at least one write has completed."""
        return (self._state / "complete").exists()

    def days(self) -> list[date]:
        """Return the sorted dates of the non-empty partitions of a table partitioned by day."""
        values = {
            name.removeprefix("day=")
            for name in self.folder.names()
            if name.startswith("day=")
        }
        if days_with_tombstones := {
            name.removeprefix("day=") for name in self._partitions_with_retired_files()
        }:
            values = (values - days_with_tombstones) | {
                folder_of(file).removeprefix("day=")
                for file in self.files(days_with_tombstones)
            }
        return sorted(date.fromisoformat(value) for value in values - {NULL_PARTITION})

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table. If partition values are given, only their folders are listed."""
        return self._with_defaults(self.snapshot(partitions))

    def files(self, partitions: Collection | None = None) -> list[str]:
        """Return the paths of the active data files."""
        return list_input_files(self.snapshot(partitions))

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read the given data files of this table."""
        return self._with_defaults(self._scan(files))

    def read_holding(self, batch: DataFrame) -> DataFrame:
        """Read a subset of the table that includes every row matching a key in the batch."""
        return self.read_partitions_of(batch)

    def read_partitions_of(self, batch: DataFrame) -> DataFrame:
        """Read the partitions that may contain the batch's keys."""
        return self.read(
            self._partitions_of(batch) if self.spec.key_fixes_partition else None
        )

    def snapshot(self, partitions: Collection | None = None) -> DataFrame:
        """Return the current rows, each with its table-relative `_file` path. Later appends are not visible."""
        partitions_with_tombstones = self._partitions_with_retired_files(partitions)
        if partitions is None and not partitions_with_tombstones:
            return self._scan([self.folder.path] if self.folder.exists() else [])
        names = {
            name
            for name in self.folder.names()
            if name.startswith(f"{self.spec.partition}=")
        }
        if partitions is not None:
            names &= {self._partition_name(value) for value in partitions}
        # Folders that still contain tombstoned files are read file by file, so those files are never opened.
        dirty_folders, active_files = set(), []
        if partitions_with_tombstones:
            files_by_name = {
                _file_name(file): file
                for file in list_input_files(
                    self._scan(self._paths(partitions_with_tombstones))
                )
            }
            tombstoned = (
                files_by_name.keys()
                & self._retired(partitions_with_tombstones)
                .toArrow()["_file"]
                .to_pylist()
            )
            dirty_folders = set(map(folder_of, tombstoned))
            active_files = [
                file
                for name, file in files_by_name.items()
                if folder_of(name) in dirty_folders and name not in tombstoned
            ]
        return self._scan([*self._paths(names - dirty_folders), *active_files])

    def append(self, df: DataFrame) -> None:
        """Append rows. New columns are added to the schema without rewriting existing rows."""
        self.recover()
        self._write(df, "append")

    def insert_absent(self, df: DataFrame) -> None:
        """Insert rows whose key is not in the table yet. Existing rows are never updated."""
        if self.exists():
            self.append_with(
                df, lambda existing, batch: anti_join(batch, existing, self.spec.keys)
            )
        else:
            self.append(df)

    def append_with(self, df: DataFrame, resolve: Resolve) -> None:
        """Append `resolve(existing, batch)`, where `existing` is the subset of the table covering the batch's keys."""
        self.recover()
        if not self.exists():
            self._write(resolve(create_empty_df(self.spark, df.schema), df), "append")
            return
        with cached(df) as batch:
            self._write(resolve(self.read_holding(batch), batch), "append")

    def merge(self, df: DataFrame, resolve: Resolve | None = None) -> None:
        """Upsert the batch: replace rows with matching keys, insert new keys and keep all other rows.

        With `resolve`, the rows written for the batch's keys are `resolve(matching existing rows, batch)`. Only
        partitions that contain one of those keys are rewritten.
        """
        self.recover()
        if not self.exists():
            self._write(
                resolve(create_empty_df(self.spark, df.schema), df) if resolve else df,
                "append",
            )
            return
        keys = self.spec.keys
        self._widen_schema(StructType([df.schema[key] for key in keys]))
        with cached(df) as batch:
            affected_partitions, previous_partitions = self._partitions_of(batch), set()
            if affected_partitions is not None and not self.spec.key_fixes_partition:
                previous_partitions = self._partitions_of(
                    semi_join(self.read_holding(batch), batch, keys)
                )
                affected_partitions |= previous_partitions
            if affected_partitions == set():
                return
            existing = self.read(affected_partitions)
            incoming = (
                resolve(semi_join(existing, batch, keys), batch) if resolve else batch
            )
            staging_dir = self._stage(
                union_all([anti_join(existing, batch, keys), incoming]),
                previous_partitions,
            )
        self._publish(staging_dir)

    def replace_groups(self, groups: DataFrame, df: DataFrame) -> None:
        """Replace all rows of the given groups, such as runs, with `df`, which may have no rows for a group.

        `groups` must contain the columns that identify a group, and every partition holding its old or new rows.
        """
        self.recover()
        if self.exists():
            affected_partitions = self._partitions_of(groups)
            existing = self.read(affected_partitions)
            if (
                set(groups.columns) <= set(existing.columns)
                and not semi_join(existing, groups, groups.columns).isEmpty()
            ):
                unmatched = anti_join(existing, groups, groups.columns)
                self._publish(
                    self._stage(union_all([unmatched, df]), affected_partitions or ())
                )
                return
        self._write(df, "append")

    def replace_partitions(self, df: DataFrame, also: Collection = ()) -> None:
        """Overwrite the partitions present in the batch, plus those in `also`, with the batch's rows.

        The batch must not be derived from this table, so that an interrupted write can simply be retried.
        """
        self.recover()
        self._replace(df, [_format_partition_value(value) for value in also])

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Existing rows remain until all new rows have been computed."""
        self.recover()
        if not self.exists():
            self._write(df, "append")
        else:
            self._publish(self._stage(df, self._partitions_of(self.read()) or ()))

    def repair(self, transform: Callable[[DataFrame], DataFrame]) -> set:
        """Apply updates and deletes to the full history, rewriting and returning only the partitions that change."""
        self.recover()
        existing = self.read()
        before, after = (
            content_digest(df, [self.spec.partition])
            for df in (existing, transform(existing))
        )
        changed = self._partitions_of(anti_join(before, after, before.columns))
        if changed:
            self._publish(
                self._stage(self._within(transform(existing), changed), changed)
            )
        return changed

    def purge(self, snapshot: DataFrame, partitions: Collection) -> None:
        """Drop the given partitions from the table.

        Their folders are deleted only if this run created the table. Otherwise their files in `snapshot` are
        tombstoned: reads skip them, and `retired_files` lists them for external cleanup.
        """
        if self.folder.made_here:
            for value in partitions:
                self.partition_folder(value).remove()
        elif partitions:
            files = (
                self._within(snapshot, partitions)
                .select(self.spec.partition, "_file")
                .distinct()
            )
            files.write.mode("append").partitionBy(self.spec.partition).parquet(
                (self._state / "retired").path
            )

    def retire(self, files: Collection[str]) -> None:
        """Tombstone the given files, removing them from the table without deleting them."""
        self._count_retirements(dict.fromkeys(map(_file_name, files), 1))

    def write_aside(
        self, df: DataFrame, options: Mapping[str, object] | None = None
    ) -> Folder:
        """Write rows to a new staging folder hidden from readers, preserving row order and the table's partitioning."""
        self._widen_schema(df.schema)
        staging_dir = self._state.new_child("aside")
        writer = df.write.options(compression=self.spec.compression, **(options or {}))
        writer.partitionBy(self.spec.partition).parquet(staging_dir.path)
        return staging_dir

    def swap(
        self, staging_dir: Folder, prefix: str, replaced_files: Collection[str] = ()
    ) -> None:
        """Commit the staged files in order as `<prefix>-<number>.parquet`, and tombstone `replaced_files`.

        The prefix must be unused. New files start out tombstoned, and one small file per partition then activates them
        and tombstones the old ones. The swap is therefore atomic per partition, wherever it is interrupted.
        """
        staged_files = {}
        for partition in (name for name in staging_dir.names() if "=" in name):
            written = [
                name
                for name in (staging_dir / partition).names()
                if name.endswith(".parquet")
            ]
            for number, name in enumerate(
                sorted(written, key=_parse_task_and_sequence)
            ):
                staged_files[f"{partition}/{prefix}-{number:06}.parquet"] = (
                    staging_dir / partition / name
                )
        self._count_retirements(dict.fromkeys(staged_files, 1))
        for name, file in staged_files.items():
            file.move_to(self.folder / name)
        self._count_retirements(
            dict.fromkeys(staged_files, -1)
            | dict.fromkeys(map(_file_name, replaced_files), 1)
        )

    def recover(self) -> None:
        """Complete any write that was interrupted while publishing its staged rows. Called before every write."""
        for name in self._state.names():
            if name.startswith("staged-"):
                markers = (self._state / name).names()
                if "ready" in markers and "published" not in markers:
                    self._publish(self._state / name)

    def retired_files(self) -> DataFrame:
        """Return the `path` of every tombstoned file whose partition folder still exists."""
        tombstoned = self._retired(self._partitions_with_retired_files())
        return tombstoned.select(
            concat(lit(f"{self.folder.path}/"), "_file").alias("path")
        )

    def retirement_mark(self) -> int:
        """Return a version number that changes whenever a file is tombstoned or restored."""
        tombstone_dir = self._state / "retired"
        return tombstone_dir.size() if tombstone_dir.exists() else 0

    def partition_folder(self, value: object) -> Folder:
        return self.folder / self._partition_name(value)

    def _paths(self, names: Collection[str]) -> list[str]:
        return [(self.folder / name).path for name in sorted(names)]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = self._schema()
        if schema is None:
            raise FileNotFoundError(
                f"table {self.spec.name} has not been written to {self.folder.path}"
            )
        if not paths:
            return create_empty_df(self.spark, schema.add("_file", "string"))
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        return df.selectExpr(
            "*", "substring_index(_metadata.file_path, '/', -2) AS _file"
        )

    def _with_defaults(self, scanned: DataFrame) -> DataFrame:
        df = scanned.drop("_file")
        for name, value in self.spec.defaults.items():
            if name in df.columns:
                df = df.withColumn(
                    name, coalesce(name, lit(value).cast(df.schema[name].dataType))
                )
        return df

    def _write(self, df: DataFrame, mode: str) -> None:
        partition = self.spec.partition
        self._widen_schema(df.schema)
        if partition and self.spec.rebalance:
            df = rebalance_by_partition(df, partition)
        writer = df.write.mode(mode).options(
            compression=self.spec.compression, partitionOverwriteMode="dynamic"
        )
        (writer.partitionBy(partition) if partition else writer).parquet(
            self.folder.path
        )
        self._state.mark("complete")

    def _replace(self, df: DataFrame, covered: Collection[str]) -> None:
        """Overwrite the partitions present in `df`, and purge those in `covered` that receive no rows."""
        existing_folders = set(self.folder.names()) if covered else set()
        covered = {
            value
            for value in covered
            if self._partition_name(value) in existing_folders
        }
        if not covered:
            self._write(df, "overwrite")
            return
        with cached(df) as batch:
            emptied_partitions = covered - {
                _format_partition_value(value) for value in self._partitions_of(batch)
            }
            self._write(batch, "overwrite")
        if emptied_partitions:
            self.purge(self.snapshot(emptied_partitions), emptied_partitions)

    def _stage(self, df: DataFrame, covered: Collection) -> Folder:
        """Write new partition contents to a staging folder, so an interrupted publish loses no data."""
        staging_dir = self._state.new_child("staged")
        try:
            df.write.parquet((staging_dir / "rows").path)
        except Exception:
            staging_dir.remove()
            raise
        manifest = {
            "schema": df.schema.jsonValue(),
            "covered": [_format_partition_value(value) for value in covered],
        }
        staging_dir.write_text("ready", json.dumps(manifest))
        return staging_dir

    def _publish(self, staging_dir: Folder) -> None:
        manifest = json.loads(staging_dir.read_text("ready"))
        df = self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            (staging_dir / "rows").path
        )
        self._replace(df, manifest["covered"])
        if staging_dir.made_here:
            (staging_dir / "ready").remove()
            staging_dir.remove()
        else:
            staging_dir.mark("published")

    def _schema_file(self) -> str | None:
        return max(
            (name for name in self._state.names() if name.startswith("schema-")),
            default=None,
        )

    def _schema(self) -> StructType | None:
        name = self._schema_file()
        return (
            StructType.fromJson(json.loads(self._state.read_text(name)))
            if name
            else None
        )

    def _widen_schema(self, incoming: StructType) -> None:
        """Add the batch's new columns to the schema. Existing column types must stay compatible with older files."""
        existing = {column.name: column for column in self._schema() or ()}
        if not existing and self.folder.names():
            raise FileExistsError(
                f"{self.folder.path} holds files that do not belong to a table of this lake"
            )
        widened = dict(existing)
        for column in incoming:
            expected, actual = (
                col.dataType.simpleString()
                for col in (widened.setdefault(column.name, column), column)
            )
            if (expected, actual) == ("int", "bigint"):
                widened[column.name] = column
            elif actual != expected and (expected, actual) != ("bigint", "int"):
                raise TypeError(
                    f"{self.spec.name}.{column.name} is {expected}, not {actual}"
                )
        if widened != existing:
            version = int(
                (self._schema_file() or "0")
                .removeprefix("schema-")
                .removesuffix(".json")
            )
            self._state.write_text(
                f"schema-{version + 1:05}.json",
                StructType(list(widened.values())).json(),
            )

    def _partitions_of(self, df: DataFrame) -> set | None:
        """Collect the distinct partition values (days or buckets, so low cardinality). Return None if unpartitioned."""
        if self.spec.partition is None:
            return None
        return {
            value for (value,) in df.select(self.spec.partition).distinct().collect()
        }

    def _partition_name(self, value: object) -> str:
        return f"{self.spec.partition}={_format_partition_value(value)}"

    def _within(self, df: DataFrame, partitions: Collection) -> DataFrame:
        partition_str = coalesce(
            F.col(self.spec.partition).cast("string"), lit(NULL_PARTITION)
        )
        return df.filter(
            partition_str.isin([_format_partition_value(value) for value in partitions])
        )

    def _partitions_with_retired_files(
        self, partitions: Collection | None = None
    ) -> set[str]:
        names = {
            name
            for name in (self._state / "retired").names()
            if name.startswith(f"{self.spec.partition}=")
        }
        if partitions is not None:
            names &= {self._partition_name(value) for value in partitions}
        return names and names & set(self.folder.names())

    def _retired(self, partition_names: Collection[str]) -> DataFrame:
        """Return the files that have been tombstoned more often than restored."""
        paths = [(self._state / "retired" / name).path for name in partition_names]
        if not paths:
            return create_empty_df(self.spark, "_file STRING")
        by_file = (
            self.spark.read.schema("_file STRING, _times INT")
            .parquet(*paths)
            .fillna(1)
            .groupBy("_file")
        )
        return (
            by_file.agg(F.sum("_times").alias("_times"))
            .filter("_times > 0")
            .select("_file")
        )

    def _count_retirements(self, deltas: Mapping[str, int]) -> None:
        partition = self.spec.partition
        if rows := [
            (folder_of(name).partition("=")[2], name, delta)
            for name, delta in deltas.items()
        ]:
            deltas_df = create_literal_df(
                self.spark, rows, f"{partition} STRING, _file STRING, _times INT"
            )
            writer = deltas_df.repartition(SMALL_BATCH_TASKS, partition).write.option(
                "maxRecordsPerFile", 0
            )
            writer.mode("append").partitionBy(partition).parquet(
                (self._state / "retired").path
            )


def list_tables_with_tombstones(root: Folder, layers: Sequence[str]) -> list[Table]:
    """Return the tables in the given layers that have ever tombstoned a file."""
    tables = []
    for layer in layers:
        state_dir = root / layer / "_state"
        for name in state_dir.names():
            partition_cols = {
                entry.partition("=")[0]
                for entry in (state_dir / name / "retired").names()
                if "=" in entry
            }
            tables += [
                Table(root, TableSpec(name, partition=partition, layer=layer))
                for partition in partition_cols
            ]
    return tables


def folder_of(file: str) -> str:
    """Return the name of a file's parent folder, such as `day=2026-09-30`."""
    return file.split("/")[-2]


def rebalance_by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition so that a small partition is written as one file and a large one is split across tasks."""
    if estimate_source_bytes(df) > SMALL_BATCH_BYTES:
        return df.hint("rebalance", partition_col)
    # File creation dominates for small batches, and the rebalance hint would leave all of it to one task.
    return df.repartition(SMALL_BATCH_TASKS, partition_col)


def _file_name(file: str) -> str:
    return "/".join(file.split("/")[-2:])


def _parse_task_and_sequence(written: str) -> tuple[int, ...]:
    return tuple(map(int, re.match(r"part-(\d+)-.*\.c(\d+)\.", written).groups()))


def _format_partition_value(value: object) -> str:
    return NULL_PARTITION if value is None else str(value)
