"""Allow or block URLs with pattern rules, using only built-in Spark functions.

A rule has a `host`, a `path` and a `verdict`. It matches URLs on its host or any subdomain whose path starts with the
rule's path. In both fields `*` matches any characters and `^` matches a token boundary, where a token is a run of ASCII
letters and digits. For example, the host `*^casino^*` matches `casino-night.example` but not `casinos.example`.

Each rule is indexed by whichever of its whole literal tokens is rarest among the URLs. URLs are joined to candidate
rules by token, and only those regexes are evaluated. Cost therefore scales with candidate pairs, not URLs times rules.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
    zeroifnull,
)

from lendlake.llm.frames import left_join_lookup
from lendlake.operators.joins import broadcast_if_small
from lendlake.session import checkpoint_df

RULE_SCHEMA = "host STRING, path STRING, verdict STRING, priority INT"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
_WHOLE_LITERAL_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
_TOKEN_EDGE = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Added to every URL as the join key for rules that have no whole literal token.
_CATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each `url`, and the best matching `rule` with its `priority` and `verdict`.

    The host runs from the first `://` to the next `/`, `?`, `#` or the end, with A-Z lowercased. The path follows, up
    to `?`, `#` or the end. Both are empty if the URL is null or has no `://`. Every row gets a verdict, including
    duplicates: if no rule matches, the verdict is `default` and `rule` is null. Empty input produces empty output.

    If several rules match, precedence goes to the highest `priority`, then the longest rule, then a block verdict, then
    the last in code point order. A rule without a host matches every host, and one without a path matches every path.
    A missing priority defaults to 0, and rules without a verdict are ignored.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})
    target = concat_ws("#", "host", "path")
    tokens = array_append(
        array_distinct(regexp_extract_all("target", lit(_TOKEN), 0)), _CATCH_ALL_TOKEN
    )
    url_tokens = pages.select(target.alias("target")).select(
        "target", explode(tokens).alias("token")
    )

    rule_index = broadcast_if_small(checkpoint_df(index_rules(rules, url_tokens)))
    matches = url_tokens.join(rule_index, "token").filter(
        regexp_like("target", col("regex"))
    )
    precedence = struct(
        "priority", length("rule"), col("verdict") == "block", "rule", "verdict"
    )
    best_matches = matches.groupBy("target").agg(F.max(precedence).alias("best"))
    joined = left_join_lookup(
        pages,
        best_matches.select("target", "best.rule", "best.priority", "best.verdict"),
        {"target": target},
    )
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its `regex`, keyed by its least frequent literal `token` in `url_tokens`."""
    host = _ascii_lower(coalesce(nullif("host", lit("")), lit("*")))
    path = coalesce("path", lit(""))
    literal_tokens = regexp_extract_all(
        concat(host, lit("#"), path, lit("*")), lit(_WHOLE_LITERAL_TOKEN), 0
    )
    subdomain_regex = when(host.startswith("*"), r"\A").otherwise(r"\A(?:[^#]*\.)?")
    rule_tokens = rules.filter("verdict IS NOT NULL").select(
        concat(host, path).alias("rule"),
        concat(
            subdomain_regex, _pattern_to_regex(host), lit("#"), _pattern_to_regex(path)
        ).alias("regex"),
        "verdict",
        (zeroifnull("priority") if "priority" in rules.columns else lit(0)).alias(
            "priority"
        ),
        explode_outer(literal_tokens).alias("token"),
    )
    distinct_tokens = broadcast_if_small(rule_tokens.select("token").distinct())
    frequencies = (
        url_tokens.join(distinct_tokens, "token", "left_semi").groupBy("token").count()
    )
    rarest_token = min_by(
        "token", struct(zeroifnull("count"), -length("token"), "token")
    )
    by_rule = rule_tokens.join(frequencies, "token", "left").groupBy(
        "rule", "regex", "verdict", "priority"
    )
    return by_rule.agg(coalesce(rarest_token, lit(_CATCH_ALL_TOKEN)).alias("token"))


def _pattern_to_regex(pattern: Column) -> Column:
    """Convert a host or path pattern to a regex. `#` separates the host from the path and occurs in neither.

    Text between two wildcards matches at its first occurrence in an atomic group, which prevents backtracking and keeps
    matching linear.
    """
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = replace(escaped, lit("^"), lit(_TOKEN_EDGE))
    return regexp_replace(
        regexp_replace(with_boundaries, r"\*+([^*]+)(?=\*)", "(?>[^#]{0,}?$1)"),
        r"\*+",
        "[^#]*",
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
