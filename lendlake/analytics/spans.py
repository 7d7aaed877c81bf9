"""Validity intervals derived from snapshots, used for vault terms history and market interest accrual."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, struct, unix_micros

from lendlake.functions.times import MICROS_PER_HOUR
from lendlake.marts import staging
from lendlake.marts.lending import MARKET_KEY
from lendlake.operators.latest import latest_per_key
from lendlake.operators.ordered import apply_with_skew_isolation, with_neighbours
from lendlake.operators.versions import build_scd2_history
from lendlake.sources.table import TableSpec

VAULT_KEYS = ("chain_id", "vault_address")
TERM_COLUMNS = ("listed", "curator", "fee_pct", "management_fee_pct")
VAULT_TERMS = TableSpec(
    "vault_terms_history", [*VAULT_KEYS, "version_no"], partition=None, layer="marts"
)

# Maximum time a reading is carried forward when no newer one supersedes it.
HOLD_HOURS = 24
HOURS_PER_YEAR = 8760

_MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def build_vault_terms_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each vault's listing status, curator and fees.

    Missed polls do not close a version, and reverting to earlier terms opens a new one.
    """
    # Also compare the raw fees, since converting to percent can round distinct fees to the same value.
    staged = staging.vaults(
        snapshots.withColumn("fees", struct("fee", "management_fee"))
    )
    deduplicated = latest_per_key(staged, [*VAULT_KEYS, "fetched_at"], ["snapshot_id"])
    return build_scd2_history(
        deduplicated, VAULT_KEYS, "fetched_at", [*TERM_COLUMNS, "fees"]
    ).drop("fees")


def compute_market_interest(
    snapshots: DataFrame, now: datetime, max_staleness_hours: float = HOLD_HOURS
) -> DataFrame:
    """Compute accrued simple interest and fees per market and day from time-weighted readings.

    Readings with a null or non-finite debt or rate are skipped. Each remaining reading is valid until the next one,
    for at most `max_staleness_hours` and never past `now`. No interest accrues outside these intervals.
    """
    is_finite = (
        "abs(borrow_assets_usd) < double('inf') AND abs(borrow_apy) < double('inf')"
    )
    deduplicated = latest_per_key(
        snapshots.filter(col("fetched_at") < now),
        [*MARKET_KEY, "fetched_at"],
        ["snapshot_id"],
    )
    readings = deduplicated.filter(is_finite).selectExpr(
        *MARKET_KEY,
        "unix_micros(fetched_at) AS start",
        "borrow_assets_usd",
        "borrow_apy",
        "zeroifnull(fee) AS fee",
    )
    start = col("start")
    readings_with_next = apply_with_skew_isolation(
        readings,
        MARKET_KEY,
        lambda df, hot: with_neighbours(df, MARKET_KEY, [start], start, hot),
    )
    end = least(
        "next",
        start + round(max_staleness_hours * MICROS_PER_HOUR),
        unix_micros(lit(now)),
    )
    day_starts = expr(
        f"explode(sequence(start - pmod(start, {_MICROS_PER_DAY}), end - 1, {_MICROS_PER_DAY})) AS midnight"
    )
    daily_intervals = readings_with_next.withColumn("end", end).select("*", day_starts)

    hours = (
        least("end", col("midnight") + _MICROS_PER_DAY) - greatest("start", "midnight")
    ) / MICROS_PER_HOUR
    interest = col("borrow_assets_usd") * col("borrow_apy") * hours / HOURS_PER_YEAR
    return daily_intervals.groupBy(
        expr(f"date_from_unix_date(int(midnight DIV {_MICROS_PER_DAY})) AS day"),
        *MARKET_KEY,
    ).agg(
        F.sum(hours).alias("covered_hours"),
        (F.sum(col("borrow_assets_usd") * hours) / F.sum(hours)).alias(
            "avg_borrow_usd"
        ),
        F.sum(interest).alias("interest_usd"),
        F.sum(interest * col("fee")).alias("fee_usd"),
    )
