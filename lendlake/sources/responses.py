"""Validation and JSON parsing for stored API responses."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    from_json,
    posexplode,
    transform,
    when,
)

from lendlake.functions import ColumnOrName
from lendlake.session import repartition_if_small
from lendlake.sources.folder import Folder

VALID_VERDICT = "good"

# Columns that record the source and fetch time of a loaded row.
PROVENANCE_COLUMNS = ("run_id", "source_id", "fetched_at", "day")

# Failed smart-contract calls still return HTTP 200, but omit `result`.
_IS_CONTRACT_CALL = "endpoint IN ('reserve_list', 'reserve_symbol', 'token_supply') OR startswith(endpoint, 'emode_')"

# Spark's parser ignores content after the first value and accepts non-standard JSON, so the body is parsed strictly
# as an array element between two sentinels. The sentinels contain the body's hash, so the body cannot spoof them.
_SENTINEL_SQL = "CAST(xxhash64(body) AS STRING)"
_JSON_PROBE_SQL = f"""from_json(
    '{{"list":[{{"result":"' || {_SENTINEL_SQL} || '"}},' || body || ',{{"result":"' || {_SENTINEL_SQL} || '"}}]}}',
    'list ARRAY<STRUCT<result STRING>>, corrupt STRING',
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')
)"""
# Skip extracting the keys unless the body contains the literal key or Unicode escapes that could encode it.
_HAS_ERRORS = r"""(contains(body, '"errors"') OR contains(body, '\\u00'))
    AND array_contains(json_object_keys(body), 'errors')"""

# Bind the parsed body to a lambda variable so it is parsed once for all CASE branches.
_VERDICT_SQL = f"""CASE
    WHEN http_status IS NULL THEN 'no_answer'
    WHEN http_status <> 200 THEN 'http_error'
    ELSE transform(array({_JSON_PROBE_SQL}), probe -> CASE
        WHEN probe.corrupt IS NOT NULL OR size(probe.list) <> 3 OR get(probe.list, 1) IS NULL THEN 'bad_json'
        WHEN NOT (get(probe.list, 0).result <=> {_SENTINEL_SQL} AND get(probe.list, 2).result <=> {_SENTINEL_SQL}) THEN 'bad_json'
        WHEN {_HAS_ERRORS} THEN 'api_error'
        WHEN get(probe.list, 1).result IS NULL AND ({_IS_CONTRACT_CALL}) THEN 'no_result'
        ELSE '{VALID_VERDICT}'
    END)[0]
END"""


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add a `verdict` column: the first match of no_answer, http_error, bad_json, api_error or no_result, else good.

    An existing `verdict` column is not recomputed. In both cases, small inputs are first repartitioned across cores.
    """
    repartitioned_df = repartition_if_small(responses, ["response_id"])
    # Using a generator stops Spark from inlining the verdict into a later filter and pushing it below the repartition.
    return (
        repartitioned_df
        if "verdict" in repartitioned_df.columns
        else repartitioned_df.selectExpr(
            "*", f"explode(array({_VERDICT_SQL})) AS verdict"
        )
    )


def store_graded(
    responses: DataFrame, endpoints: Collection[str], folder: Folder
) -> DataFrame:
    """Validate all responses and write them partitioned by endpoint, so readers skip other endpoints' bodies.

    Responses from endpoints not in `endpoints` go to the null `endpoint` partition.
    """
    endpoint = when(col("endpoint").isin(*endpoints), col("endpoint"))
    validated_df = validate_responses(responses).withColumn("endpoint", endpoint)
    return folder.store(validated_df, partition="endpoint").select(
        *validated_df.columns
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that failed validation and must not be loaded, with their `verdict`."""
    return validate_responses(responses).filter(f"verdict <> '{VALID_VERDICT}'")


def get_valid_responses(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return the valid responses for the given endpoints. Other endpoints' bodies are not parsed."""
    validated_df = validate_responses(
        responses.filter(col("endpoint").isin(*endpoints))
    )
    return validated_df.filter(f"verdict = '{VALID_VERDICT}'").drop("verdict")


def parse_json_path(json_column: str, path: str, data_type: str) -> Column:
    """Parse the value at a dotted path in a JSON string column as `data_type`, or return null if it is missing."""
    for field_name in reversed(path.split(".")):
        data_type = f"STRUCT<{field_name} {data_type}>"
    return expr(f"from_json({json_column}, '{data_type}').{path}")


def parse_json_objects(elements: ColumnOrName, schema: str) -> Column:
    """Parse each JSON string in an array. Non-object elements keep their position and have null fields."""
    return transform(elements, lambda element: from_json(element, schema))


def parse_json_array(json_column: str, path: str, schema: str) -> Column:
    """Parse the array of objects at `path`. Declare numbers as strings, since sources quote them inconsistently.

    A single non-object element makes Spark return null for the array, so this falls back to parsing each element. For
    the same reason, declare nested arrays as `ARRAY<STRING>` and parse them with `parse_json_objects`.
    """
    fallback = parse_json_objects(
        parse_json_path(json_column, path, "ARRAY<STRING>"), schema
    )
    return coalesce(
        parse_json_path(json_column, path, f"ARRAY<STRUCT<{schema}>>"), fallback
    )


def explode_json_array(
    responses: DataFrame, path: str, schema: str, keep_json: Column | None = None
) -> DataFrame:
    """Explode the array at `path` in valid responses into rows with the parsed `item` and a 1-based `item_no`.

    If `keep_json` is given, also add `item_json`, the element's raw JSON for responses that match that condition.
    """
    items = parse_json_array("body", path, schema)
    if keep_json is None:
        exploded_df = responses.select("*", posexplode(items).alias("index", "item"))
    else:
        raw_items = when(
            keep_json, parse_json_path("body", path, "ARRAY<STRING>")
        ).otherwise(array())
        zipped = arrays_zip(items.alias("item"), raw_items.alias("item_json"))
        exploded_df = responses.select(
            "*", posexplode(zipped).alias("index", "pair")
        ).selectExpr("* EXCEPT (pair)", "pair.*")
    return exploded_df.selectExpr("* EXCEPT (body, index)", "index + 1 AS item_no")
