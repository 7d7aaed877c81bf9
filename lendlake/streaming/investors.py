"""Each investor's net flow of fund tokens, updated incrementally from overlapping transaction pages.

Even a small batch touches nearly every balance bucket, so each batch writes only its own changes. These are merged on
read and periodically compacted into the balances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from lendlake.ingest.funds import DEPOSIT_TYPES, parse_transactions
from lendlake.operators.joins import union_all
from lendlake.session import cached
from lendlake.sources.lake import Lake
from lendlake.sources.schemas import API_RESPONSES
from lendlake.sources.table import TableSpec
from lendlake.streaming.runner import Stream

# A transaction's key includes its creation time, so deduplication only needs to check that day's partition.
TRANSACTIONS = TableSpec(
    "investor_transactions", ["event_key"], layer="streams", indexed=True
)
BALANCES = TableSpec(
    "investor_balances",
    ["bucket", "account", "token_id"],
    partition="bucket",
    layer="streams",
)
# Batches write their changes round-robin to this many slots. The batch in slot 0 compacts them all into the balances.
CHANGE_SLOTS = 32
CHANGES = TableSpec(
    "investor_balance_changes", partition="slot", layer="streams", rebalance=False
)

# A running sum may temporarily exceed 38 digits, so it is stored as `high * _LIMB_BASE + low` to avoid overflow.
_LIMB_BASE = f"{10**20}BD"


def _update_balances(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    transactions = lake.table(TRANSACTIONS)
    num_buckets = _bucket_count(lake)
    parsed = parse_transactions(batch).dropna(subset=["account", "token_id"])
    with cached(
        parsed.withColumn("batch_id", lit(batch_id).cast("bigint"))
    ) as incoming:
        transactions.insert_absent(incoming)
        stored = transactions.read_holding(incoming)

    # Filtering on `batch_id` finds the batch's new transactions even if an earlier attempt inserted them.
    sign = when(col("tx_type").isin(*DEPOSIT_TYPES), 1).otherwise(-1)
    new_transactions = stored.filter(col("batch_id") == batch_id).withColumn(
        "sign", sign
    )
    flows = new_transactions.selectExpr(
        f"pmod(xxhash64(lower(account)), {num_buckets}) AS bucket",
        "lower(account) AS account",
        "token_id",
        "1 AS transactions",
        f"CAST(sign * (zeroifnull(token_amount) DIV {_LIMB_BASE}) AS DECIMAL(38, 0)) AS high",
        f"CAST(sign * (zeroifnull(token_amount) % {_LIMB_BASE}) AS DECIMAL(38, 0)) AS low",
        "created_at AS last_created_at",
        "batch_id",
    )
    changes = lake.table(CHANGES)
    slot = batch_id % CHANGE_SLOTS
    changes.replace_partitions(_aggregate_flows(flows).withColumn("slot", lit(slot)))
    if slot == 0:
        lake.table(BALANCES).merge(changes.read().drop("slot"), _apply_balance_changes)


def _apply_balance_changes(balances: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes newer than each balance's last applied batch, so an interrupted compaction never double-counts."""
    last_applied = balances.selectExpr(*BALANCES.keys, "batch_id AS folded")
    pending = changes.join(last_applied, list(BALANCES.keys), "left").filter(
        "(batch_id > folded) IS NOT FALSE"
    )
    return _aggregate_flows(union_all([balances, pending]))


def _aggregate_flows(flows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("transactions", "high", "low")]
    latest = [F.max(name).alias(name) for name in ("last_created_at", "batch_id")]
    return flows.groupBy(*BALANCES.keys).agg(*sums, *latest)


def _bucket_count(lake: Lake) -> int:
    """Return the bucket count pinned at the first batch. Changing it would hash accounts to the wrong buckets."""
    state_dir = lake.root / BALANCES.layer / "_buckets"
    if BALANCES.name not in state_dir.names():
        state_dir.write_text(BALANCES.name, str(lake.settings.balance_buckets))
    return int(state_dir.read_text(BALANCES.name))


INVESTOR_BALANCES = Stream("investor_balances", API_RESPONSES, _update_balances)


def read_balances(lake: Lake) -> DataFrame:
    """Return deposits minus redemptions per account and token, in exact base units. Totals over 38 digits are null."""
    normalized = _apply_balance_changes(
        lake.table(BALANCES).read(), lake.table(CHANGES).read()
    ).withColumns(
        {
            "high": expr(f"high + low DIV {_LIMB_BASE}"),
            "low": expr(f"low % {_LIMB_BASE}"),
        }
    )
    # The limbs may differ in sign. Borrowing one unit from `high` keeps the product in range whenever the total is.
    high_sign = "CAST(sign(high) AS INT)"
    total = f"try_add(try_multiply(high - {high_sign}, {_LIMB_BASE}), low + {high_sign} * {_LIMB_BASE})"
    return normalized.selectExpr(
        "account",
        "token_id",
        "transactions",
        f"{total} AS net_token_amount",
        "last_created_at",
    )
