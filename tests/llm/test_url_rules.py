"""URL rule matching tests. All URLs are synthetic."""

from __future__ import annotations

import random
import time
from functools import cache

from lendlake.llm import jobs
from lendlake.llm.url_rules import RULE_SCHEMA, index_rules, apply_url_rules
from lendlake.sources.literals import create_literal_df
from tests.llm.corpus import (
    CROSS_JOIN_IN_PLAN,
    PYTHON_IN_PLAN,
    assert_extra_columns_preserved,
    assert_matches_statement,
    collect_by_id,
    get_physical_plan,
    with_extra_columns,
)
from tests.support import collect_rows


def make_pages(spark, urls):
    return create_literal_df(spark, enumerate(urls), "page_id BIGINT, url STRING")


def make_site_rules(spark):
    return create_literal_df(
        spark, jobs.SITE_RULES, "host STRING, path STRING, verdict STRING"
    )


def matches_pattern(pattern: str, text: str) -> bool:
    """Return whether the pattern matches the entire text, comparing character by character."""

    @cache
    def matches_from(pattern_pos: int, text_pos: int) -> bool:
        if pattern_pos == len(pattern):
            return text_pos == len(text)
        if pattern[pattern_pos] == "*":
            return any(
                matches_from(pattern_pos + 1, next_pos)
                for next_pos in range(text_pos, len(text) + 1)
            )
        if pattern[pattern_pos] == "^":
            return not (
                0 < text_pos < len(text) and text[text_pos - 1 : text_pos + 1].isalnum()
            ) and matches_from(pattern_pos + 1, text_pos)
        return text[text_pos : text_pos + 1] == pattern[pattern_pos] and matches_from(
            pattern_pos + 1, text_pos + 1
        )

    return matches_from(0, 0)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.COM/en/a?x=/fr/": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/#top": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://É\n.net/fr/y://z": ("É\n.net", "/fr/y://z", "net/fr/", "block"),
        "http://net.org/es/": ("net.org", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://net/es/"
        + "a/" * 100_000: ("net", "/es/" + "a/" * 100_000, "net/es/", "block"),
    }
    verdicts_df = apply_url_rules(make_pages(spark, expected), make_site_rules(spark))
    assert {
        url: tuple(rest)
        for url, *rest in collect_rows(
            verdicts_df, "url", "host", "path", "rule", "verdict"
        )
    } == expected
    assert not PYTHON_IN_PLAN.search(
        get_physical_plan(verdicts_df)
    ) and not CROSS_JOIN_IN_PLAN.search(get_physical_plan(verdicts_df))


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def random_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    targets = [
        (
            random_string(["a", "b", "ab", ".", "-"], 5),
            "/" + random_string(["a", "b", "/", "+", "("], 4),
        )
        for _ in range(400)
    ]
    patterns = {
        (random_string([*"ab.-*^", "ab"], 4), "/" + random_string([*"ab/+(*^", ""], 3))
        for _ in range(300)
    }
    rules = [
        (*pattern, rng.choice(["allow", "block"]), rng.randrange(2))
        for pattern in sorted(patterns)
    ]
    pages_df = make_pages(spark, [f"http://{host}{path}" for host, path in targets])
    results = collect_by_id(
        apply_url_rules(pages_df, create_literal_df(spark, rules, RULE_SCHEMA), "none"),
        "page_id",
    )
    for page_id, (host, path) in enumerate(targets):
        matching_rules = [
            (
                priority,
                len(rule_host + rule_path),
                verdict == "block",
                rule_host + rule_path,
                verdict,
            )
            for rule_host, rule_path, verdict, priority in rules
            if (
                matches_pattern(rule_host, host)
                or matches_pattern("*." + rule_host, host)
            )
            and matches_pattern(rule_path + "*", path)
        ]
        assert (results[page_id]["rule"], results[page_id]["verdict"]) == max(
            matching_rules, default=(None, "none")
        )[-2:]
    assert len({row["rule"] for row in results.values()}) > 20


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules = [
        ("shop.com", "/en/par", "block", 0),
        ("*shop.com", "/", "block", 0),
        ("*", "/x", "block", None),
    ]
    tokens_df = create_literal_df(
        spark, [["com"]] * 5 + [["shop"]] * 3 + [["en"]] * 2, "token STRING"
    )
    index_df = index_rules(create_literal_df(spark, rules, RULE_SCHEMA), tokens_df)
    assert collect_rows(index_df, "rule", "token") == [
        ("*/x", ""),
        ("*shop.com/", "com"),
        ("shop.com/en/par", "en"),
    ]


def test_handles_edge_case_rows_and_empty_inputs(spark):
    rules = [
        ("a.com", None, "allow", None),
        *[("a.com", "", "block", 0)] * 2,
        (None, None, None, 9),
    ]
    rules = create_literal_df(spark, rules, RULE_SCHEMA)
    duplicate_pages_df = with_extra_columns(
        create_literal_df(
            spark, [(None, "http://a.com")] * 2, "page_id BIGINT, url STRING"
        ),
        "rule",
        "token",
    )
    verdicts_df = apply_url_rules(duplicate_pages_df, rules)
    assert (
        collect_rows(verdicts_df, "page_id", "rule", "verdict")
        == [(None, "a.com", "block")] * 2
    )
    assert_extra_columns_preserved(verdicts_df, "token")
    assert (
        collect_rows(
            apply_url_rules(duplicate_pages_df, rules.limit(0)), "rule", "verdict"
        )
        == [(None, "allow")] * 2
    )
    assert apply_url_rules(make_pages(spark, []), rules).isEmpty()


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_statement(
        jobs.url_verdicts(spark, data_dir), "url_verdicts", data_dir
    )


def test_very_long_hosts_are_matched_in_linear_time(spark):
    rules_df = create_literal_df(
        spark,
        [("*^casino^*", "/x", "block", 0), ("org", "/casino", "allow", 0)],
        RULE_SCHEMA,
    )
    urls = [
        f"http://{label * 100_000}org/{path}"
        for label in ("a.", "casino.")
        for path in ("casino", "x")
    ]
    start_time = time.monotonic()
    matched_rules = [
        rule
        for _, rule in collect_rows(
            apply_url_rules(make_pages(spark, urls), rules_df), "page_id", "rule"
        )
    ]
    assert (
        matched_rules == ["org/casino", None, "org/casino", "*^casino^*/x"]
        and time.monotonic() - start_time < 60
    )
