"""Small test corpora and helpers. All texts here are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendlake.sources.literals import create_literal_df
from lendlake.statements import build_statement
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
PYTHON_IN_PLAN = re.compile("Python|Pandas|Arrow")
CROSS_JOIN_IN_PLAN = re.compile("CartesianProduct|BroadcastNestedLoopJoin")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "  two  spaces,\ttabs\nand lines  ",
    "no\u00a0break\u2003and\x1cother\x85blanks",
    "Ça c'est l'été ΟΔΥΣΣΕΥΣ İ ß 漢字かな 🙂🙂 e\u0301 \u0301x",
    "nul\x00inside a\x00 a",
    "<|endoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41> ▁marker ▁ ▁▁",
    "x" * 5000,
    " " * 40 + "indented",
    "again " * 200,
]

split_words = re.compile(r"[^\x20\x09-\x0D]+").findall


def random_words(seed: int, length: int, vocabulary: int = 100_000) -> list[str]:
    """Generate `length` seeded random words from a vocabulary of the given size."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(length)]


def documents(
    spark: SparkSession,
    texts: Iterable[str | Sequence[str] | None],
    ids: Iterable | None = None,
) -> DataFrame:
    """Build a documents DataFrame from texts or word lists. IDs default to a sequence starting at 0."""
    texts = [
        text if text is None or isinstance(text, str) else " ".join(text)
        for text in texts
    ]
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return create_literal_df(spark, rows, DOCUMENTS_SCHEMA)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, columns that collide with operators' internal names, and one that needs quoting."""
    return df.withColumns(
        dict.fromkeys([*names, "key", "FOUND", "c0", "rest", "a.b c"], lit("mine"))
    )


def assert_extra_columns_preserved(df: DataFrame, *names: str) -> None:
    distinct_rows = (
        df.select(*names, "key", "FOUND", "c0", "rest", "`a.b c`").distinct().collect()
    )
    assert [set(row) for row in distinct_rows] == [{"mine"}]
    assert len(set(df.columns)) == len(df.columns)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_statement(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `df` matches the DuckDB result of a job's SQL statement, comparing only that result's columns."""
    with duckdb.connect() as connection:
        for view in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        expected = pa.table(connection.sql(build_statement(name)))
    assert_same_rows(
        df.select(*expected.column_names), df.sparkSession.createDataFrame(expected)
    )
