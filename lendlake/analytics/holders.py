"""Holder analytics for isolated markets: distinct counts, position turnover and loan health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lower,
    max_by,
    percentile_approx,
    struct,
    unix_date,
)

from lendlake.marts.lending import (
    AT_RISK_THRESHOLD,
    IS_LOAN,
    MARKET_KEY,
    MARKET_DAY_KEY,
)
from lendlake.operators.joins import join_dimension
from lendlake.operators.ordered import apply_with_skew_isolation, with_neighbours

LOAN_KEYS = (*MARKET_KEY, "user_address")

# 2^14 registers give a standard error of 0.8 percent in at most 8 KB per sketch.
HLL_LG_CONFIG_K = 14
TRAILING_DAYS = 7
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def get_health_readings(snapshots: DataFrame) -> DataFrame:
    """Filter position snapshots to loans with a non-null health factor and lowercase the wallet address."""
    loans = snapshots.filter(f"{IS_LOAN} AND health_factor IS NOT NULL")
    return loans.withColumn("user_address", lower("user_address"))


def build_loan_history(
    readings: DataFrame, loans: DataFrame | None = None
) -> DataFrame:
    """Deduplicate readings by loan and poll, and add the `previous` and `next` reading's timestamp and health factor.

    If `loans` is given, the result is restricted to those loans.
    """

    def build_history(df: DataFrame, hot: bool) -> DataFrame:
        if loans is not None:
            df = join_dimension(df, loans, LOAN_KEYS, "left_semi")
        if not hot:
            # Repartition by loan so deduplication and the lag/lead window share one shuffle.
            df = df.repartition(*LOAN_KEYS)
        deduplicated = df.groupBy(*LOAN_KEYS, "fetched_at", "day").agg(
            F.max("snapshot_id").alias("snapshot_id"),
            *[
                max_by(name, "snapshot_id").alias(name)
                for name in ("health_factor", "borrow_assets_usd")
            ],
        )
        return with_neighbours(
            deduplicated,
            LOAN_KEYS,
            ["fetched_at"],
            struct("fetched_at", "health_factor"),
            hot,
        )

    return apply_with_skew_isolation(readings, LOAN_KEYS, build_history)


def detect_health_alerts(readings: DataFrame) -> DataFrame:
    """Return readings where a loan's health factor drops below the at-risk threshold or is first observed below it."""
    at_risk_predicate = f"health_factor < {AT_RISK_THRESHOLD}"
    at_risk_loans = readings.filter(at_risk_predicate).select(*LOAN_KEYS).distinct()
    alerts = build_loan_history(readings, at_risk_loans).filter(
        f"{at_risk_predicate} AND (previous.{at_risk_predicate}) IS NOT TRUE"
    )
    previous_health_expr = "previous.health_factor AS previous_health_factor"
    return alerts.selectExpr(
        *LOAN_KEYS,
        "fetched_at",
        "health_factor",
        previous_health_expr,
        "borrow_assets_usd",
        "day",
    )


def compute_position_turnover_daily(positions: DataFrame) -> DataFrame:
    """Count positions entered, exited, increased, decreased or unchanged between each market's consecutive closes."""
    # Compare each position with its own previous close. Keep empty positions so that every close has a row.
    position_window = Window.partitionBy(*MARKET_KEY, "side", "user_address").orderBy(
        "day"
    )
    lagged_positions = positions.withColumn(
        "shares", expr("IF(side IN ('supply', 'borrow') AND shares > 0, shares, NULL)")
    ).withColumns(
        {
            "held_on": lag("day").over(position_window),
            "held": lag("shares").over(position_window),
        }
    )
    change_predicates = {
        "increased": "shares > held",
        "decreased": "shares < held",
        "unchanged": "shares = held",
    }
    change_counts = lagged_positions.groupBy(*MARKET_DAY_KEY, "held_on").agg(
        count("shares").alias("holders"),
        *[
            count_if(expr(predicate)).alias(name)
            for name, predicate in change_predicates.items()
        ],
    )

    # A holder counts as retained only if its previous close is also the market's previous close.
    prior_days_window = (
        Window.partitionBy(*MARKET_KEY)
        .orderBy(unix_date("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    daily_counts = (
        change_counts.withColumn("previous_day", F.max("day").over(prior_days_window))
        .groupBy(*MARKET_DAY_KEY, "previous_day")
        .agg(
            F.sum("holders").alias("holders"),
            *[
                expr(f"sum(IF(held_on = previous_day, {name}, 0)) AS {name}")
                for name in change_predicates
            ],
        )
        .withColumn(
            "previous_holders",
            lag("holders").over(Window.partitionBy(*MARKET_KEY).orderBy("day")),
        )
    )
    retained_expr = " + ".join(change_predicates)
    turnover_exprs = (
        f"holders - ({retained_expr}) AS entered",
        f"previous_holders - ({retained_expr}) AS exited",
    )
    return daily_counts.filter("previous_day IS NOT NULL").selectExpr(
        *MARKET_DAY_KEY, "previous_day", *turnover_exprs, *change_predicates
    )


def estimate_distinct_holders(snapshots: DataFrame) -> DataFrame:
    """Estimate distinct wallets per chain, daily and over the trailing week.

    A single scan builds daily HyperLogLog sketches, which are merged to produce the weekly estimates.
    """
    daily_sketches = snapshots.groupBy("day", "chain_id").agg(
        count("*").alias("position_rows"),
        hll_sketch_agg(lower("user_address"), HLL_LG_CONFIG_K).alias("sketch"),
    )
    trailing_window = (
        Window.partitionBy("chain_id")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    return daily_sketches.select(
        "day",
        "chain_id",
        "position_rows",
        hll_sketch_estimate("sketch").alias("wallets"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "wallets_7d"
        ),
    )


def estimate_health_quantiles(snapshots: DataFrame) -> DataFrame:
    """Compute the minimum and approximate 5th, 50th and 95th percentile health factor per chain and day."""
    quantiles = percentile_approx("health_factor", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        get_health_readings(snapshots)
        .groupBy("day", "chain_id")
        .agg(
            count("*").alias("readings"),
            F.min("health_factor").alias("min_health_factor"),
            quantiles.alias("q"),
        )
        .selectExpr("* EXCEPT (q)", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95")
    )
