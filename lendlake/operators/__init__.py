"""Shared DataFrame operators. Each handles data skew, staying distributed even when one key holds most rows."""

from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.lendlake.taskRows"
DEFAULT_TASK_ROWS = 250_000


def task_rows(spark: SparkSession) -> int:
    """Return the maximum group size for a single task. Operators split larger groups across tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
