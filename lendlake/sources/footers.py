"""Read column statistics from Parquet footers without scanning the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lendlake.session import clone_session

# Only the DataSource V2 Parquet reader supports aggregate pushdown.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def read_footer_max(
    spark: SparkSession, path: str, schema: str, time_column: str
) -> DataFrame:
    """Return a single row with the maximum physical value of a timestamp column, usually in epoch microseconds.

    Spark does not push down timestamp aggregates, so the column is read as its underlying integer type. Files with a
    different time unit or column order return a different value, and files without statistics fail the read. Treat
    the result as a hint only.
    """
    fields = [
        StructField(time_column, LongType()) if field.name == time_column else field
        for field in StructType.fromDDL(schema)
    ]
    return (
        clone_session(spark, _AGGREGATE_PUSHDOWN_CONF)
        .read.schema(StructType(fields))
        .parquet(path)
        .agg(F.max(time_column))
    )
