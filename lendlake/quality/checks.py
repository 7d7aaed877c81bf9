"""Data quality check definitions and helpers for finding the rows that violate them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, struct, to_json, when, xxhash64

from lendlake.operators.joins import union_all

CHECK_ID_COLUMNS = ("model", "test", "column_name", "rule")


@dataclass(frozen=True)
class Check:
    """A data quality check on one model. Row-level checks set a SQL `condition`; uniqueness checks set `keys`.

    A row passes if the condition is true or null, or if the optional `where` filter excludes it.
    """

    model: str
    test: str
    column_name: str
    condition: str | None = None
    keys: Sequence[str] = ()
    where: str | None = None

    @property
    def rule(self) -> str:
        """A readable description that distinguishes checks of the same type on the same column."""
        rule = self.condition or f"unique ({', '.join(self.keys)})"
        return f"{rule} where {self.where}" if self.where else rule

    @property
    def id(self) -> tuple[str, str, str, str]:
        return self.model, self.test, self.column_name, self.rule

    @property
    def violated(self) -> str:
        """A SQL predicate that is true for rows that fail this row-level check."""
        return f"((({self.where or 'true'}) AND NOT ({self.condition})) IS TRUE)"


def not_null(model: str, column: str, where: str | None = None) -> Check:
    """Create a check that `column` contains no nulls."""
    return Check(model, "not_null", column, f"{column} IS NOT NULL", where=where)


def unique(model: str, *keys: str, where: str | None = None) -> Check:
    """Create a uniqueness check on `keys`. Nulls compare equal; exclude them with `where` to allow repeated nulls."""
    return Check(model, "unique", "key", keys=keys, where=where)


def accepted_values(
    model: str, column: str, values: Iterable[str], where: str | None = None
) -> Check:
    """Create a check that the values of `column` are among the given strings."""
    literals = ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
    return Check(
        model, "accepted_values", column, f"{column} IN ({literals})", where=where
    )


def in_range(
    model: str,
    column: str,
    min_value: float,
    max_value: float | None = None,
    where: str | None = None,
) -> Check:
    """Create a check that `column` is within the given inclusive bounds."""
    condition = (
        f"{column} >= {min_value}"
        if max_value is None
        else f"{column} BETWEEN {min_value} AND {max_value}"
    )
    return Check(model, "range", column, condition, where=where)


def count_failures(df: DataFrame, checks: Sequence[Check]) -> dict[Check, int]:
    """Count the failing rows for each row-level check and the duplicate keys for each uniqueness check.

    Row-level checks share the first uniqueness check's aggregation, so a model with one key needs a single scan of the
    checked columns. Only key hashes are shuffled; if a hash repeats, duplicates are recounted on the actual keys.
    """
    row_checks = [check for check in checks if check.condition]
    count_exprs = [
        f"count_if({check.violated}) AS failed_{i}"
        for i, check in enumerate(row_checks)
    ]
    failure_counts = {}
    for check in checks:
        if check.keys:
            row_count_expr = f"count_if({check.where or 'true'}) AS n"
            hash_counts_df = df.groupBy(xxhash64(*check.keys)).agg(
                *map(expr, [row_count_expr, *count_exprs])
            )
            sum_exprs = [
                f"zeroifnull(sum(failed_{i}))" for i in range(len(count_exprs))
            ]
            failure_counts |= zip(
                [check, *row_checks],
                hash_counts_df.selectExpr("count_if(n > 1)", *sum_exprs).first(),
            )
            if failure_counts[check]:
                failure_counts[check] = find_duplicate_keys(df, check).count()
            count_exprs = []
    if count_exprs:
        failure_counts |= zip(row_checks, df.selectExpr(*count_exprs).first())
    return failure_counts


def find_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per violation, with the failing row or duplicate key serialized as JSON in `offender`.

    All row-level checks are evaluated in a single pass.
    """
    violation_dfs = []
    if row_checks := [check for check in checks if check.condition]:
        failed_check_ids = array(
            *[
                when(expr(check.violated), struct(*_check_id_columns(check)))
                for check in row_checks
            ]
        )
        invalid_df = df.filter(violates_any(row_checks)).select(
            failed_check_ids.alias("failed"), _as_json(df.columns)
        )
        violation_dfs.append(
            invalid_df.selectExpr("inline(array_compact(failed))", "offender")
        )
    for check in checks:
        if check.keys:
            violation_dfs.append(
                find_duplicate_keys(df, check).select(
                    *_check_id_columns(check), _as_json([*check.keys, "count"])
                )
            )
    return union_all(violation_dfs)


def violates_any(checks: Sequence[Check]) -> Column:
    """Return a predicate that is true for rows that fail at least one row-level check."""
    return expr(
        " OR ".join(check.violated for check in checks if check.condition) or "false"
    )


def find_duplicate_keys(df: DataFrame, check: Check) -> DataFrame:
    """Return the keys that fail a uniqueness check, each with its row `count`."""
    filtered_df = df.filter(check.where) if check.where else df
    return filtered_df.groupBy(*check.keys).count().filter("count > 1")


def _check_id_columns(check: Check) -> list[Column]:
    return [lit(value).alias(name) for name, value in zip(CHECK_ID_COLUMNS, check.id)]


def _as_json(columns: Sequence[str]) -> Column:
    return to_json(
        struct(*columns), {"timeZone": "UTC", "ignoreNullFields": "false"}
    ).alias("offender")
