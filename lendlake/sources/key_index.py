"""Per-file Bloom filter index for key lookups without a full table scan.

An event ID does not identify its day partition, so partition pruning cannot help. Data files are immutable, so each is
indexed once, at five bytes per key, and a lookup reads only the files whose filter matches a key in the batch. Bloom
filters have no false negatives, and the caller's join removes the rare false positives.

The index is only a cache. Writers do not maintain it; each lookup first syncs it with the active files.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from lendlake.sources.folder import Folder
from lendlake.sources.literals import create_literal_df
from lendlake.sources.table import Table, TableSpec, folder_of

# Sized for a false positive rate of one in a hundred million, so even a large batch reads few unnecessary files.
BITS_PER_KEY, PROBES = 40, 20
# Files with more keys than this get multiple filters.
KEYS_PER_FILTER = 2**20
# A batch's key hashes are sent to every task, so cap them at 8 MB. Larger batches are joined against all files.
MOST_BATCH_KEYS = 2**20

_FILE_VERSION_SCHEMA = "file STRING, version BIGINT"

# Pickle this module by value so executors do not need lendlake installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class KeyIndex:
    """Per-file Bloom filters on one key of a table, stored under `ops/key_index`."""

    def __init__(self, root: Folder, name: str, keys: Sequence[str]) -> None:
        self._keys, self._spark = keys, root.spark
        spec = TableSpec(
            "-".join([name, *keys]),
            partition=None,
            layer="ops/key_index",
            compression="none",
        )
        self._filters = Table(root, spec)

    def files_holding(
        self, files: Sequence[str], batch: DataFrame, whole_table: bool = True
    ) -> list[str]:
        """Return the files that may contain a key from the batch, using null-safe matching.

        `files` lists the active files of the whole table, or of selected partitions if `whole_table` is False.
        """
        if not files:
            return []
        hashes_df = (
            batch.select(xxhash64(*self._keys)).distinct().limit(MOST_BATCH_KEYS + 1)
        )
        hashes = hashes_df.toArrow().column(0).to_numpy()
        if len(hashes) > MOST_BATCH_KEYS:
            return list(files)

        def probe_filters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for filters in batches:
                yield filters.select(["file"]).filter(
                    [
                        _might_contain_any(bits.as_py(), hashes)
                        for bits in filters["bits"]
                    ]
                )

        partition_predicate = (
            lit(True)
            if whole_table
            else col("folder").isin(sorted(set(map(folder_of, files))))
        )
        filters_df = self._filters_of(
            files, partition_predicate, batch.select(*self._keys).schema
        )
        return sorted(
            {
                row.file
                for row in filters_df.mapInArrow(probe_filters, "file STRING").collect()
            }
        )

    def _filters_of(
        self, files: Sequence[str], partition_predicate: Column, key_schema: StructType
    ) -> DataFrame:
        """Return the filters for `files`, indexing new or replaced files and evicting stale entries as needed."""
        self._filters.recover()
        listing = self._spark.read.format("binaryFile").load(list(files))
        active = set(map(tuple, listing.select(*_file_version()).collect()))
        indexed = set()
        if self._filters.exists():
            indexed = set(
                map(
                    tuple,
                    self._filters.read()
                    .filter(partition_predicate)
                    .select("file", "version")
                    .collect(),
                )
            )
        if new_files := sorted(file for file, _ in active - indexed):
            keys_df = self._spark.read.schema(key_schema).parquet(*new_files)
            hashes_df = keys_df.select(
                *_file_version(), xxhash64(*self._keys).alias("hash")
            )
            new_filters_df = hashes_df.mapInArrow(
                _build_bloom_filters, f"{_FILE_VERSION_SCHEMA}, bits BINARY"
            )
            self._filters.append(
                new_filters_df.withColumn("folder", expr("split_part(file, '/', -2)"))
            )

        def join_filters(versions: set[tuple], how: str) -> DataFrame:
            return self._filters.read().join(
                create_literal_df(self._spark, versions, _FILE_VERSION_SCHEMA),
                ["file", "version"],
                how,
            )

        # Evict only when most filters are stale, to amortize the cost of rewriting the index.
        if (
            len(indexed - active) > len(active)
            and 2 * len(indexed - active) > self._filters.read().count()
        ):
            self._filters.overwrite(join_filters(indexed - active, "left_anti"))
        return (
            join_filters(active, "left_semi")
            .filter(partition_predicate)
            .select("file", "bits")
        )


class IndexedTable(Table):
    """A table whose keyed writes use a `KeyIndex` to read only the files that may contain the batch's keys."""

    def __init__(self, root: Folder, spec: TableSpec) -> None:
        super().__init__(root, spec)
        self._index = KeyIndex(root, f"{spec.layer}-{spec.name}", spec.keys)

    def read_holding(self, batch: DataFrame) -> DataFrame:
        partitions = (
            self._partitions_of(batch) if self.spec.key_fixes_partition else None
        )
        return self.read_files(
            self._index.files_holding(self.files(partitions), batch, partitions is None)
        )


def _file_version() -> list[Column]:
    # File paths are URL-encoded, but a plus sign is literal and must not be decoded as a space.
    path_sql = "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file"
    return [
        expr(path_sql),
        expr(
            "xxhash64(_metadata.file_size, _metadata.file_modification_time) AS version"
        ),
    ]


def _build_bloom_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build Bloom filters for each file. A scan returns each file's rows contiguously, so no shuffle is needed."""

    def iter_hash_chunks():
        row_offset = 0
        for batch in batches:
            run_ends = pc.run_end_encode(batch["file"]).run_ends.to_pylist()
            for start, end in zip([0, *run_ends], run_ends):
                filter_key = (
                    batch["file"][start].as_py(),
                    batch["version"][start].as_py(),
                    row_offset // KEYS_PER_FILTER,
                )
                yield filter_key, batch["hash"][start:end].to_numpy().copy()
            row_offset += batch.num_rows

    for (file, version, _), chunks in groupby(
        iter_hash_chunks(), key=lambda chunk: chunk[0]
    ):
        hashes = np.concatenate([hashes for _, hashes in chunks])
        bits = np.zeros(len(hashes) * BITS_PER_KEY, bool)
        for probe in range(PROBES):
            bits[_bit_positions(hashes, probe, len(bits))] = True
        packed_bits = np.packbits(bits, bitorder="little").tobytes()
        yield pa.record_batch(
            {"file": [file], "version": [version], "bits": [packed_bits]}
        )


def _might_contain_any(packed_bits: bytes, hashes: np.ndarray) -> bool:
    bits = np.frombuffer(packed_bits, np.uint8)
    for probe in range(PROBES):
        positions = _bit_positions(hashes, probe, 8 * len(bits))
        hashes = hashes[bits[positions >> 3] >> (positions & 7) & 1 == 1]
        if not len(hashes):
            return False
    return True


def _bit_positions(hashes: np.ndarray, probe: int, size: int) -> np.ndarray:
    # Multiplicative hashing: each probe uses a different power of the 64-bit golden ratio and keeps the high 32 bits.
    mixed_hashes = hashes.view(np.uint64) * np.uint64(
        pow(0x9E3779B97F4A7C15, probe + 1, 2**64)
    )
    return (mixed_hashes >> np.uint64(32)).astype(np.int64) * size >> 32
