"""Parse an external aggregator's total value locked (TVL) into one daily series per protocol and chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lower,
    max_by,
    posexplode,
    regexp_replace,
    reverse,
    transform,
    unix_micros,
    when,
)

from lendlake.functions.fields import parse_doubles, parse_epoch_seconds
from lendlake.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, utc_day
from lendlake.operators.latest import first_per_key
from lendlake.settings import DEFAULTS
from lendlake.sources.responses import (
    PROVENANCE_COLUMNS,
    get_valid_responses,
    parse_json_path,
    parse_json_array,
)

TVL_KEYS = ("slug", "chain", "tvl_date")
TVL_AMOUNT_COLUMNS = ("tvl_usd", "borrowed_usd")

# Keys the aggregator uses for supplementary totals, either alone or as `<chain>-<key>`.
NON_CHAIN_KEYS = (
    "borrowed",
    "staking",
    "pool2",
    "vesting",
    "offers",
    "treasury",
    "doublecounted",
    "liquidstaking",
)
BORROWED_SUFFIX = "-borrowed"

POINT_SCHEMA = "date STRING, totalLiquidityUSD STRING"

_SERIES_KEYS = ("slug", "chain", "run_id")


def parse_chain_tvl(
    responses: DataFrame, history_days: int = DEFAULTS.tvl_history_days
) -> DataFrame:
    """Return one TVL point per protocol, chain, `tvl_date` and run, with the amount borrowed at the same timestamp.

    The last point of each TVL series is dropped because it covers an incomplete day.
    """
    points = _extract_recent_points(responses, history_days).withColumn(
        "tvl_date", utc_day("ts")
    )
    last_borrowed = max_by("tvl_usd", when(col("is_borrowed"), col("position")))
    timestamp_window = Window.partitionBy(
        *_SERIES_KEYS, "tvl_date", "response_id", "key", "ts"
    )
    with_borrowed = points.withColumn(
        "borrowed_usd", last_borrowed.over(timestamp_window)
    ).filter("NOT is_borrowed")
    deduplicated = first_per_key(
        with_borrowed, [*_SERIES_KEYS, "tvl_date"], ["response_id", "key", "position"]
    )
    return deduplicated.select(
        *TVL_KEYS, *TVL_AMOUNT_COLUMNS, *PROVENANCE_COLUMNS, "response_id"
    )


def _extract_recent_points(responses: DataFrame, history_days: int) -> DataFrame:
    """Return the recent points of each chain's TVL and borrowed series, both under the chain's `key`.

    Series are repartitioned before they are exploded, so pairing and deduplicating points needs no further shuffle.
    """
    key = col("key")
    series = (
        get_valid_responses(responses.filter("subject IS NOT NULL"), "chain_tvl")
        .select(
            "*", explode(parse_json_path("body", "chainTvls", "MAP<STRING, STRING>"))
        )
        .withColumn("is_borrowed", key.endswith(BORROWED_SUFFIX))
        .withColumn("key", regexp_replace(key, rf"{BORROWED_SUFFIX}\z", ""))
        .filter(
            ~lower(key).isin(*NON_CHAIN_KEYS)
            & ~key.rlike(rf"-({'|'.join(NON_CHAIN_KEYS)})\z")
        )
        .withColumns({"slug": col("subject"), "chain": lower(key)})
        .repartition(*_SERIES_KEYS)
    )
    cutoff_seconds = (
        unix_micros("fetched_at") / MICROS_PER_SECOND - history_days * SECONDS_PER_DAY
    )

    def with_numeric_date(point: Column) -> Column:
        return point.withField("date", point["date"].try_cast("double"))

    # Cast dates up front; otherwise every predicate Spark derives from them would parse the string again.
    points = transform(
        parse_json_array("value", "tvl", POINT_SCHEMA), with_numeric_date
    )
    newest_first = reverse(
        F.filter(points, lambda point: point["date"] >= cutoff_seconds)
    )
    return (
        series.select("*", posexplode(newest_first).alias("from_end", "point"))
        .filter("is_borrowed OR from_end > 0")
        .select(
            "slug",
            "chain",
            "key",
            "is_borrowed",
            "response_id",
            *PROVENANCE_COLUMNS,
            (-col("from_end")).alias("position"),
            *parse_epoch_seconds(ts="point.date"),
            *parse_doubles(tvl_usd="point.totalLiquidityUSD"),
        )
        .filter("ts IS NOT NULL")
    )
