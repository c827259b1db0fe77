"""Tests for URL rule matching against a brute-force check of every rule on every URL."""

import random

from pyspark.sql.functions import spark_partition_id

from ledgerloom.llm.queries import URL_RULES
from ledgerloom.llm.url_rules import apply_url_rules
from tests.llm.support import sort_nulls_first, table
from tests.support.compare import tuples_of

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_matches_hosts_and_paths_and_handles_edge_cases(spark):
    long_path = "/en/" + "x" * 500_000
    blocked = ("example.com/en/", "block")
    allowed = ("www.example.com/en/", "allow")
    cases = [
        (1, "http://EXAMPLE.com/en/a?b#c", "example.com", "/en/a", *blocked),
        (1, "http://EXAMPLE.com/en/a?b#c", "example.com", "/en/a", *blocked),
        (2, "x://a.www.example.com/en/", "a.www.example.com", "/en/", *allowed),
        (3, "http://wwww.example.com/en/", "wwww.example.com", "/en/", *blocked),
        (4, "http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (5, "http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (6, "http://example.com?/en/", "example.com", "", None, "review"),
        (7, "http://example.com:80/en/", "example.com:80", "/en/", None, "review"),
        (
            8,
            "://É.net/fr/\nhttp://a.com/",
            "É.net",
            "/fr/\nhttp://a.com/",
            "net/fr/",
            "block",
        ),
        (9, "example.com/en/", "", "", None, "review"),
        (10, None, "", "", None, "review"),
        (None, f"http://example.com{long_path}", "example.com", long_path, *blocked),
    ]
    rules_df = spark.createDataFrame(
        [*URL_RULES, (None, "", "block"), ("com", "/en/a", None)], RULES
    )
    result_df = apply_url_rules(
        table(spark, [case[:2] for case in cases], PAGES), rules_df, default="review"
    )
    assert tuples_of(result_df) == sort_nulls_first(
        (page_id, *expected) for page_id, _, *expected in cases
    )


def test_applies_nested_rules_across_range_partitions_and_splits_skewed_host(
    spark, set_option
):
    set_option("spark.sql.shuffle.partitions", 16)
    rng = random.Random(0)

    def make_host():
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é", "😀"], k=rng.randint(1, 4))
        )

    def make_path():
        return "/".join(["", *rng.choices(["", "x", "xy", "y"], k=rng.randint(0, 3))])

    rules = [
        (make_host(), make_path() or None, rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    urls = [
        ("a.b.a" if page_id % 3 == 0 else make_host(), make_path())
        for page_id in range(3000)
    ]

    def find_longest_match(host, path):
        matches = [
            (
                len(rule_host + (prefix or "")),
                len(rule_host),
                verdict,
                rule_host + (prefix or ""),
            )
            for rule_host, prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix or "")
        ]
        return max(matches, default=("allow", None))[-2:]

    pages_df = table(
        spark, enumerate(f"https://{host}{path}" for host, path in urls), PAGES
    )
    result_df = apply_url_rules(pages_df, spark.createDataFrame(rules, RULES))
    expected = [
        (page_id, *find_longest_match(*url)) for page_id, url in enumerate(urls)
    ]
    assert tuples_of(result_df, "page_id", "verdict", "rule") == expected
    assert (
        max(
            count
            for _, count in result_df.groupBy(spark_partition_id()).count().collect()
        )
        < 500
    )


def test_handles_empty_pages_or_rules(spark):
    rules_df = spark.createDataFrame(list(URL_RULES), RULES)
    assert apply_url_rules(table(spark, [], PAGES), rules_df).collect() == []
    result_df = apply_url_rules(
        table(spark, [(1, "http://a.net/es/")], PAGES), rules_df.limit(0)
    )
    assert tuples_of(result_df) == [(1, "a.net", "/es/", None, "allow")]
