"""Third-party total value locked (TVL) of the tracked protocols, from the latest version of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from lendlake.settings import DEFAULTS


def protocol_tvl_daily(newest_tvl: DataFrame, slugs: Sequence[str]) -> DataFrame:
    """Return net and gross TVL per chain and day for the protocols in `slugs`."""
    return newest_tvl.filter(col("slug").isin(list(slugs)))


def lending_tvl_share_daily(
    newest_tvl: DataFrame, slugs: Sequence[str] = DEFAULTS.lending_slugs
) -> DataFrame:
    """Return each tracked lending protocol's TVL and its share of the tracked total per chain and day."""
    # Each window partition holds at most one row per tracked protocol.
    total = F.sum("tvl_net_usd").over(Window.partitionBy("chain", "day"))
    tvl = protocol_tvl_daily(newest_tvl, slugs).drop("as_of")
    return tvl.withColumn("share_of_tracked_lending", try_divide("tvl_net_usd", total))
