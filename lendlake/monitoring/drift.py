"""Schema drift detection: added, removed or retyped response fields, which loaders would silently read as null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lag, lead, lit, zeroifnull

from lendlake.archive.tiers import read_all_tiers
from lendlake.operators.joins import broadcast_if_small, anti_join, union_all
from lendlake.session import checkpoint_df
from lendlake.sources.arrivals import FileCursor
from lendlake.sources.lake import Lake
from lendlake.sources.responses import VALID_VERDICT, validate_responses
from lendlake.sources.shapes import (
    ALLOW_DUPLICATE_KEYS_CONF,
    ROOT_PATH,
    profile_json_paths,
)
from lendlake.sources.table import TableSpec

_RUN_KEY = ["endpoint", "run_id"]

PROFILES = TableSpec(
    "response_profiles", [*_RUN_KEY, "path"], partition=None, layer="ops"
)
PROFILED_RUNS = TableSpec("profiled_runs", _RUN_KEY, partition=None, layer="ops")

# Per endpoint, the JSON paths of objects keyed by chain or address rather than by field name.
DYNAMIC_KEY_PATHS = {
    "chain_tvl": ("$.chainTvls",),
    "open_interest": ("$.data", "$.data.*"),
}


def store_profiles(
    lake: Lake, dynamic_key_paths: Mapping[str, Sequence[str]] = DYNAMIC_KEY_PATHS
) -> DataFrame:
    """Profile valid responses for endpoint runs that are new or have new responses, and return all stored profiles."""
    scoped_lake = lake.with_conf(ALLOW_DUPLICATE_KEYS_CONF)
    profiles = scoped_lake.table(PROFILES)
    log = scoped_lake.table(PROFILED_RUNS)
    log.recover()
    cursor = FileCursor(scoped_lake, "api_responses", PROFILES.name)
    responses = read_all_tiers(scoped_lake, "api_responses")
    if cursor.is_known and log.exists():
        responses = responses.filter(
            col("run_id") >= lit(cursor.rows().agg(F.min("run_id")).first()[0])
        )
    runs = responses.groupBy(*_RUN_KEY).agg(F.count("*").alias("responses"))
    pending = checkpoint_df(
        anti_join(runs, log.read(), runs.columns) if log.exists() else runs
    )
    if (count := pending.count()) or not profiles.exists():
        validated = validate_responses(
            responses.join(broadcast_if_small(pending, count), _RUN_KEY, "left_semi")
        )
        map_paths = [
            f"{endpoint} {path}"
            for endpoint, paths in dynamic_key_paths.items()
            for path in paths
        ]
        is_map = concat_ws(" ", "endpoint", "path").isin(map_paths)
        new_profiles = profile_json_paths(
            validated.filter(col("verdict") == VALID_VERDICT), _RUN_KEY, "body", is_map
        )
        profiles.replace_groups(pending.select(*_RUN_KEY), new_profiles)
        log.merge(pending)
    cursor.advance()
    return lake.table(PROFILES).read()


def schema_drift(profiles: DataFrame) -> DataFrame:
    """Compare each run's JSON paths with the endpoint's previous run and classify the `drift` of every path in either.

    The first matching label applies: `baseline` (first run), `new`, `missing`, `retyped`, `same`. A path with only
    nulls in either run has no types to compare, so it is not marked as retyped.
    """
    # The window has one row per run.
    window = Window.partitionBy("endpoint").orderBy("run_id")
    runs = profiles.filter(col("path") == ROOT_PATH).select(
        *_RUN_KEY,
        lag("run_id").over(window).isNull().alias("is_first"),
        lead("run_id").over(window).alias("next"),
    )
    paths = profiles.filter(col("path") != ROOT_PATH).join(runs, _RUN_KEY)
    previous_paths = paths.filter("next IS NOT NULL").selectExpr(
        "endpoint",
        "next AS run_id",
        "path",
        "value_types AS previous_types",
        "true AS was_there",
    )
    agg_exprs = [
        F.max(name).alias(name)
        for name in ("value_types", "previous_types", "is_first", "was_there")
    ]
    grouped = union_all([paths, previous_paths]).groupBy(*PROFILES.keys)
    return grouped.agg(
        zeroifnull(F.sum("occurrences")).alias("occurrences"), *agg_exprs
    ).selectExpr(
        "* EXCEPT (is_first, was_there)",
        """CASE
            WHEN is_first THEN 'baseline'
            WHEN was_there IS NULL THEN 'new'
            WHEN occurrences = 0 THEN 'missing'
            WHEN value_types <> previous_types THEN 'retyped'
            ELSE 'same'
        END AS drift""",
    )


def latest_schema_changes(drift: DataFrame) -> DataFrame:
    """Return the paths that are new, missing or retyped in each endpoint's latest run."""
    latest_runs = drift.groupBy("endpoint").agg(F.max("run_id").alias("run_id"))
    return drift.filter("drift NOT IN ('baseline', 'same')").join(
        latest_runs, _RUN_KEY, "left_semi"
    )
