"""Seed data: manually maintained registries of real-world assets and their token deployments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, struct, when

from lendlake.operators.latest import first_per_key
from lendlake.sources.lake import Lake
from lendlake.sources.schemas import ASSET_REGISTRY

# Spreadsheet-style CSV: a header row, doubled quotes, line breaks inside quoted fields, and no whitespace trimming.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Key columns for each registry kind. All other kinds are lists of token addresses and use `ADDRESS_KEY`.
KEYS_BY_KIND = {"asset": ("ticker",), "deployment": ("ticker", "chain_id")}
ADDRESS_KEY = ("chain_id", "address")


def get_registry_entries(registry: DataFrame, kind: str) -> DataFrame:
    """Return the registry entries of the given kind."""
    return registry.filter(col("kind") == kind)


def deduplicate_entries(
    registry: DataFrame, kind: str, keys: Sequence[str] = ADDRESS_KEY
) -> DataFrame:
    """Return the oldest entry per key for the given kind, so duplicate keys cannot cause join fan-out."""
    return first_per_key(get_registry_entries(registry, kind), keys, ["entry_id"])


def write_seeds(registry: DataFrame, seed_dir: str, line_sep: str = "\n") -> None:
    """Export the registries for editing, one CSV file per kind. `seed_dir` must not already exist."""
    partitioned_df = registry.withColumn("registry", col("kind")).repartition(
        "registry"
    )
    writer = partitioned_df.sortWithinPartitions(
        "registry", "entry_id"
    ).write.partitionBy("registry")
    writer.options(**CSV_DIALECT, lineSep=line_sep).csv(seed_dir)


def read_seeds(spark: SparkSession, seed_dir: str, line_sep: str = "\n") -> DataFrame:
    """Read all CSV files under `seed_dir` with the registry schema. Fail on a mismatched header or malformed row."""
    return (
        spark.read.schema(ASSET_REGISTRY.schema)
        .options(
            **CSV_DIALECT,
            lineSep=line_sep,
            multiLine=True,
            recursiveFileLookup=True,
            pathGlobFilter="*.csv",
        )
        .options(
            mode="FAILFAST", enforceSchema=False, unescapedQuoteHandling="RAISE_ERROR"
        )
        .csv(seed_dir)
    )


def flag_duplicate_keys(registry: DataFrame) -> DataFrame:
    """Add a `repeated_key` flag for entries of the same kind that share a key. Key comparison is null-safe."""
    kind = col("kind")
    keys = [
        when(kind == name, struct(*columns)) for name, columns in KEYS_BY_KIND.items()
    ]
    keys.append(when(~kind.isin(*KEYS_BY_KIND) | kind.isNull(), struct(*ADDRESS_KEY)))
    return registry.withColumn(
        "repeated_key", count("*").over(Window.partitionBy(kind, *keys)) > 1
    )


def load_seeds(lake: Lake, seed_dir: str, line_sep: str = "\n") -> DataFrame:
    """Overwrite the lake's registries with the seed CSVs and return them. An invalid file leaves them unchanged."""
    table = lake.table(ASSET_REGISTRY.spec)
    table.overwrite(flag_duplicate_keys(read_seeds(lake.spark, seed_dir, line_sep)))
    return table.read()
