"""Maintain a change history of third-party TVL, storing a version only when its amounts change.

The state store holds the latest version of each (slug, chain, day) key, so in-order versions are compared without
reading any table. A late version can affect whether its successor counts as a change. Only then is the key's history
rebuilt from the log of all fetches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    from_json,
    lit,
    timestamp_micros,
)
from pyspark.sql.streaming.state import GroupStateTimeout

from lendlake.ingest.tvl import TVL_AMOUNT_COLUMNS
from lendlake.operators.joins import broadcast_if_small, semi_join, anti_join
from lendlake.operators.versions import filter_changed_versions
from lendlake.sources.lake import Lake
from lendlake.sources.schemas import TVL_VERSIONS
from lendlake.sources.table import TableSpec
from lendlake.streaming.runner import (
    ROCKSDB_STATE_CONF,
    Stream,
    begin_batch,
    computed_once,
)

_KEYS = ("slug", "chain", "day")

FETCHES = TableSpec("tvl_fetches_by_day", [*_KEYS, "run_id"], layer="streams")
HISTORY = TableSpec("tvl_changes", [*_KEYS, "run_id"], layer="streams")

# Days of one series per state entry. Days are grouped because a fetch restates many and each entry costs a UDF call.
DAYS_PER_STATE = 128

# State schema of a version. Amounts are serialized as JSON to keep null and NaN distinct.
_VERSION_FIELDS = {
    "day": "INT",
    "fetched_at": "BIGINT",
    "run_id": "BIGINT",
    "amounts": "STRING",
}


def _classify_versions(lake: Lake, fetches: DataFrame) -> DataFrame:
    """Set each version's `role` to "next" or "late", and emit each affected key's last known version as "previous"."""
    fields = list(_VERSION_FIELDS)

    def classify_group(key, pdf_iter, state):
        state_pdf = pd.DataFrame(
            dict(zip(fields, state.getOption or [[]] * len(fields)))
        )
        previous_by_day = dict(
            zip(state_pdf.day, zip(state_pdf.fetched_at, state_pdf.run_id))
        )
        latest_pdfs, seen_days = [state_pdf] if previous_by_day else [], set()
        for pdf in pdf_iter:
            versions = zip(pdf.day, zip(pdf.fetched_at, pdf.run_id))
            roles = [
                (
                    "late"
                    if day in previous_by_day and version < previous_by_day[day]
                    else "next"
                )
                for day, version in versions
            ]
            yield pdf[fields].assign(slug=key[0], chain=key[1], role=roles)
            seen_days.update(pdf.day)
            latest_pdfs = [
                pd.concat([*latest_pdfs, pdf[fields]])
                .sort_values(fields)
                .drop_duplicates("day", keep="last")
            ]
        if seen_days & previous_by_day.keys():
            yield state_pdf[state_pdf.day.isin(seen_days)].assign(
                slug=key[0], chain=key[1], role="previous"
            )
        state.update(tuple(latest_pdfs[0][name].tolist() for name in fields))

    serialized_df = fetches.selectExpr(
        "slug",
        "chain",
        f"unix_date(tvl_date) DIV {DAYS_PER_STATE} AS period",
        "unix_date(tvl_date) AS day",
        "unix_micros(fetched_at) AS fetched_at",
        "run_id",
        f"to_json(struct({', '.join(TVL_AMOUNT_COLUMNS)})) AS amounts",
    )
    classified_df = serialized_df.groupBy(
        "slug", "chain", "period"
    ).applyInPandasWithState(
        classify_group,
        ", ".join(
            [
                "slug STRING, chain STRING, role STRING",
                *(f"{name} {data_type}" for name, data_type in _VERSION_FIELDS.items()),
            ]
        ),
        ", ".join(
            f"{name} ARRAY<{data_type}>" for name, data_type in _VERSION_FIELDS.items()
        ),
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return classified_df.withColumns(
        {
            "day": date_from_unix_date("day"),
            "fetched_at": timestamp_micros("fetched_at"),
            "amounts": from_json(
                "amounts", ", ".join(f"{name} DOUBLE" for name in TVL_AMOUNT_COLUMNS)
            ),
        }
    ).selectExpr("* EXCEPT (amounts)", "amounts.*")


def _update_history(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    fetches = lake.table(FETCHES)
    history = lake.table(HISTORY)
    # An earlier attempt may already have written changes, so a retry rebuilds every key in the batch.
    needs_rebuild = (col("role") == "late") | lit(
        begin_batch(lake, TVL_CHANGES, batch_id)
    )
    with computed_once(lake, batch) as versions_df:
        # Appending a version twice is safe: the duplicate sorts next to the original and counts as unchanged.
        fetches.append(versions_df.where("role <> 'previous'").drop("role"))
        in_order_df, rebuild_keys_df = (
            versions_df,
            versions_df.where(needs_rebuild).select(*_KEYS).distinct(),
        )
        if key_count := rebuild_keys_df.count():
            join_keys_df = broadcast_if_small(rebuild_keys_df, key_count)
            all_versions_df = semi_join(
                fetches.read_partitions_of(rebuild_keys_df), join_keys_df, _KEYS
            )
            history.replace_groups(
                rebuild_keys_df,
                filter_changed_versions(all_versions_df, _KEYS, TVL_AMOUNT_COLUMNS),
            )
            in_order_df = anti_join(versions_df, join_keys_df, _KEYS)
        history.append(
            filter_changed_versions(
                in_order_df, _KEYS, TVL_AMOUNT_COLUMNS, known=col("role") == "previous"
            ).drop("role")
        )


TVL_CHANGES = Stream(
    "tvl_changes", TVL_VERSIONS, _update_history, _classify_versions, ROCKSDB_STATE_CONF
)


def read_history(lake: Lake) -> DataFrame:
    """Read the first version and all subsequent changes for each (slug, chain, day) key."""
    return (
        lake.table(HISTORY)
        .read()
        .select(*HISTORY.keys, "fetched_at", *TVL_AMOUNT_COLUMNS)
    )
