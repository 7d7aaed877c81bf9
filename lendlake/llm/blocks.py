"""Running array code in tasks, on blocks of rows whose size is bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The working arrays for this much text stay in a processor's cache.
BLOCK_BYTES = 2**20


def map_blocks(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run `work` in every task on its rows, cut into blocks of about `block_bytes` of text. It yields lists of columns.

    A row is never split, so a task's memory follows the block size and its longest text, not its partition.
    """
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(declared)

    def run(batches):
        for columns in work(_blocks(batches, block_bytes)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(run, declared)


def with_computed_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    added: str,
    drop: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns declared in `added`, which `compute` makes from one block of each input. There is no shuffle."""
    new = StructType.fromDDL(added)
    kept = rows.drop(*new.names, *drop).columns
    sent = [*(col("`" + name.replace("`", "``") + "`") for name in kept), *inputs]
    numbered = rows.select(
        *[column.alias(f"c{number}") for number, column in enumerate(sent)]
    )
    passed = len(kept)

    def work(blocks):
        return (
            [*block.columns[:passed], *compute(*block.columns[passed:])]
            for block in blocks
        )

    schema = StructType([*numbered.schema.fields[:passed], *new.fields])
    return map_blocks(numbered, work, schema, block_bytes).toDF(*kept, *new.names)


def _blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Workers are reused, and Arrow's allocator would keep the most memory that any task has needed.
        pa.default_memory_pool().release_unused()
        sizes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                sizes += pc.list_value_length(column).fill_null(0).to_numpy()
        _, firsts, counts = np.unique(
            (np.cumsum(sizes) - sizes) // block_bytes,
            return_index=True,
            return_counts=True,
        )
        yield from (batch.slice(first, count) for first, count in zip(firsts, counts))
