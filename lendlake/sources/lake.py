"""Data lake access: a root directory for all job output, plus a read-only input directory."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendlake.functions.times import start_of_day, utc_day
from lendlake.operators.joins import union_all
from lendlake.session import clone_session
from lendlake.settings import DEFAULTS, Settings
from lendlake.sources.folder import Folder
from lendlake.sources.key_index import IndexedTable
from lendlake.sources.literals import create_empty_df
from lendlake.sources.schemas import RAW_TABLES
from lendlake.sources.table import Table, TableSpec, list_tables_with_tombstones

PARTITIONED_LAYERS = ("raw", "marts", "archive", "streams", "ops/withheld")
METADATA_DIR = "ops/_notes"


def read_input(
    spark: SparkSession,
    data_dir: str | None,
    table_name: str,
    since: date | None = None,
) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` with its declared schema, adding `day` if it has a time column.

    Return an empty DataFrame if `data_dir` is not set.
    """
    table = RAW_TABLES[table_name]
    reader = spark.read.schema(table.schema)
    df = (
        reader.parquet(f"{data_dir}/{table_name}.parquet")
        if data_dir
        else create_empty_df(spark, table.schema)
    )
    if table.spec.defaults:
        df = df.fillna(dict(table.spec.defaults))
    if table.time is None:
        return df
    if since:
        df = df.filter(col(table.time) >= start_of_day(since))
    return df.withColumn("day", utc_day(table.time))


def filter_since_day(df: DataFrame, since: date | None) -> DataFrame:
    """Keep rows on or after `since`. No filter is applied if `since` is None or there is no `day` column."""
    return df.filter(col("day") >= since) if since and "day" in df.columns else df


@dataclass(frozen=True)
class Lake:
    """The tables in the `raw`, `marts`, `ops` and `archive` layers under `root`, along with the run settings."""

    root: Folder
    data_dir: str | None = None
    settings: Settings = DEFAULTS
    listings: Mapping[str, DataFrame | None] = field(
        default_factory=dict, compare=False, repr=False
    )
    # All stored responses with their validation verdicts. Only set while loaders share them during an initial load.
    graded_responses: DataFrame | None = field(
        default=None, compare=False, repr=False, kw_only=True
    )

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        data_dir: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> Lake:
        """Open a persistent lake rooted at `path`."""
        return cls(Folder(spark, path), data_dir, settings)

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        data_dir: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> Lake:
        """Create an empty lake in the cluster's shared checkpoint directory, for a standalone job run."""
        return cls(Folder.scratch(spark, "lake"), data_dir, settings)

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def with_settings(self, **overrides) -> Lake:
        """Return a copy with the given settings overridden."""
        return replace(self, settings=replace(self.settings, **overrides))

    def with_conf(self, conf: Mapping[str, str]) -> Lake:
        """Return a copy that uses a cloned Spark session with the given config overrides."""
        return replace(
            self, root=replace(self.root, spark=clone_session(self.spark, conf))
        )

    def with_listing(self, table_name: str) -> Lake:
        """Return a copy with a cached file listing of a raw table, shared by all consumers.

        Files that arrive later are treated as new in the next listing.
        """
        return replace(
            self,
            listings={
                **self.listings,
                table_name: replace(self, listings={}).raw_files(table_name),
            },
        )

    def table(self, spec: TableSpec) -> Table:
        return (IndexedTable if spec.indexed else Table)(self.root, spec)

    def raw(self, table_name: str, since: date | None = None) -> DataFrame:
        """Read a raw table from `since` onward, as the union of the input directory's rows and lake-managed rows.

        The result is empty if the table exists in neither. A lake-managed registry overrides the input directory's.
        """
        raw_table = RAW_TABLES[table_name]
        lake_table = self.table(raw_table.spec)
        input_df = read_input(
            self.spark,
            self.data_dir if self.is_delivered(table_name) else None,
            table_name,
            since,
        )
        if not lake_table.exists():
            return input_df
        return (
            lake_table.read()
            if raw_table.is_registry
            else union_all([input_df, filter_since_day(lake_table.read(), since)])
        )

    def raw_folders(self, table_name: str) -> list[Folder]:
        """Return a raw table's existing directories across the input directory and the `raw` and `archive` layers."""
        input_folders = (
            [Folder(self.spark, self.data_dir) / f"{table_name}.parquet"]
            if self.data_dir
            else []
        )
        lake_folders = [self.root / layer / table_name for layer in ("raw", "archive")]
        return [folder for folder in input_folders + lake_folders if folder.exists()]

    def raw_files(self, table_name: str) -> DataFrame | None:
        """Return the `path`, `length` and `modificationTime` of a raw table's files, or None if it has no directory."""
        if table_name in self.listings:
            return self.listings[table_name]
        paths = [folder.path for folder in self.raw_folders(table_name)]
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(paths).drop("content") if paths else None

    def retired_files(self) -> DataFrame:
        """Return the `path` of every retired file across all tables. These are no longer read and may be deleted."""
        retired_dfs = [
            table.retired_files()
            for table in list_tables_with_tombstones(self.root, PARTITIONED_LAYERS)
        ]
        return union_all([create_empty_df(self.spark, "path STRING"), *retired_dfs])

    def note(self, key: str) -> Any:
        """Return the metadata cached under `key` by an earlier run, or None if it is missing or truncated."""
        metadata_dir = self.root / METADATA_DIR
        if not (metadata_dir / key).exists():
            return None
        try:
            return json.loads(metadata_dir.read_text(key))
        except (ValueError, Py4JJavaError):
            return None

    def set_note(self, key: str, value: Any) -> None:
        (self.root / METADATA_DIR).replace_text(key, json.dumps(value))

    def add_raw(self, table_name: str, df: DataFrame) -> None:
        """Append rows to a lake-managed raw table, deriving the `day` partition if it has a time column."""
        raw_table = RAW_TABLES[table_name]
        self.table(raw_table.spec).append(
            df.withColumn("day", utc_day(raw_table.time)) if raw_table.time else df
        )

    def is_delivered(self, table_name: str) -> bool:
        """Return whether the raw table exists in the input directory."""
        if self.data_dir is None:
            return False
        input_dir = Folder(self.spark, self.data_dir)
        if not input_dir.exists():
            raise FileNotFoundError(f"the input folder {self.data_dir} does not exist")
        return (input_dir / f"{table_name}.parquet").exists()
