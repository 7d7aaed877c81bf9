"""Debt exposure by borrower and issuer, and collateral price stress tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
)

from lendlake.functions.ratios import ratio, sum_or_zero
from lendlake.marts.lending import (
    AT_RISK_THRESHOLD,
    IS_LOAN,
    MARKET_KEY,
    MARKET_DAY_KEY,
)
from lendlake.operators.joins import union_all
from lendlake.operators.latest import latest_per_key

PRICE_DROPS_PCT = (5, 10, 20, 50)
UNKNOWN_COLLATERAL = "UNKNOWN"


def compute_borrower_exposure_daily(positions: DataFrame) -> DataFrame:
    """Aggregate closing positions across markets into daily debt, collateral and minimum health factor per borrower."""
    return (
        positions.filter(IS_LOAN)
        .groupBy("day", "user_address")
        .agg(
            count("*").alias("loans"),
            count_distinct("chain_id").alias("chains"),
            F.sum("borrow_assets_usd").alias("debt_usd"),
            sum_or_zero("collateral_usd").alias("collateral_usd"),
            F.min("health_factor").alias("min_health_factor"),
            sum_or_zero(
                "borrow_assets_usd", col("health_factor") < AT_RISK_THRESHOLD
            ).alias("debt_at_risk_usd"),
        )
    )


def compute_price_shock_exposure(
    positions: DataFrame,
    market_snapshots: DataFrame,
    drops_pct: Sequence[int] = PRICE_DROPS_PCT,
) -> DataFrame:
    """Compute the liquidatable loan count and debt for each percentage drop in collateral price.

    The health factor is proportional to the collateral price, so a loan is liquidatable after the drop if its current
    health factor is below 100 / (100 - drop).
    """
    is_liquidatable = expr(
        "health_factor < try_divide(100D, 100 - drop_pct) OR drop_pct >= 100"
    )
    aggregations = {
        "loans": count("*"),
        "debt_usd": F.sum("borrow_assets_usd"),
        "liquidatable_loans": count_if(is_liquidatable),
        "liquidatable_debt_usd": sum_or_zero("borrow_assets_usd", is_liquidatable),
    }
    # Pre-aggregate by market so the collateral symbol join does not shuffle individual loans.
    market_totals = (
        positions.filter(f"{IS_LOAN} AND health_factor IS NOT NULL")
        .withColumn("drop_pct", explode(lit(list(drops_pct))))
        .groupBy(*MARKET_DAY_KEY, "drop_pct")
        .agg(*[agg_expr.alias(name) for name, agg_expr in aggregations.items()])
    )
    latest_snapshots = latest_per_key(
        market_snapshots, MARKET_KEY, ["fetched_at", "snapshot_id"]
    )
    return (
        market_totals.join(
            latest_snapshots.select(*MARKET_KEY, "collateral_symbol"),
            list(MARKET_KEY),
            "left",
        )
        .fillna({"collateral_symbol": UNKNOWN_COLLATERAL})
        .groupBy("day", "collateral_symbol", "drop_pct")
        .agg(*[F.sum(name).alias(name) for name in aggregations])
    )


def compute_issuer_exposure_daily(
    assets: DataFrame, markets: DataFrame, cluster_pairs: DataFrame
) -> DataFrame:
    """Compute each issuer's daily assets under management and the market and cluster debt backed by its tokens."""
    amounts = union_all(
        [
            assets.filter("NOT is_stablecoin").select("day", "issuer", "aum_usd"),
            markets.selectExpr("day", "issuer", "borrow_usd AS market_debt_usd"),
            cluster_pairs.selectExpr(
                "day",
                "collateral_issuer AS issuer",
                "debt_backed_usd AS cluster_debt_usd",
            ),
        ]
    )
    return (
        amounts.filter("issuer IS NOT NULL")
        .groupBy("day", "issuer")
        .agg(
            F.sum("aum_usd").alias("aum_usd"),
            sum_or_zero("market_debt_usd").alias("market_debt_usd"),
            sum_or_zero("cluster_debt_usd").alias("cluster_debt_usd"),
        )
        .withColumn(
            "debt_to_aum",
            ratio(col("market_debt_usd") + col("cluster_debt_usd"), "aum_usd"),
        )
    )
