"""Tests for URL allow/block rules. All URLs are synthetic."""

from itertools import product

import pytest

from chartloom.llm.jobs import URL_RULES
from chartloom.llm.urls import apply_url_rules, create_rules_df
from tests.llm.support import assert_native_plan, with_conflicting_columns, table
from tests.support import setting, collect_tuples


def make_pages_df(spark, urls):
    return table(spark, "page_id bigint, url string", enumerate(urls))


def test_handles_edge_case_urls(spark):
    long_host = "a." * 5000 + "com"
    long_path = "/de/\n" + "x" * 9000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("https://example.org", "example.org", "", None, "allow"),
        ("https://A.ÉXAMPLE.Org/ES/?q#f", "a.Éxample.org", "/ES/", "org/", "allow"),
        (
            "x://m.example.org/en/12?u=y://com/fr/",
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            "x://m.example.org/en/12?u=y://com/fr/",
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://com#/de/", "com", "", None, "allow"),
        (f"://{long_host}{long_path}", long_host, long_path, "com/de/", "block"),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [row[0] for row in expected]),
        "host",
        "rule",
        "verdict",
        "place",
    )
    result_df = apply_url_rules(pages_df, create_rules_df(spark, URL_RULES))
    assert [
        row[1:]
        for row in collect_tuples(
            result_df, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == expected
    assert {"place", "_spare_0"} < set(result_df.columns) and len(
        set(result_df.columns)
    ) == len(result_df.columns)
    assert_native_plan(result_df)


@pytest.mark.parametrize("prefix_bytes", [4, 1])
def test_applies_longest_matching_rule_despite_hash_prefix_collisions(
    spark, prefix_bytes
):
    hosts = [
        ".".join(labels)
        for size in (1, 2, 3)
        for labels in product(["a", "b", "ab"], repeat=size)
    ]
    host_paths = list(product(hosts, ["/", "/x", "/x/", "/xy", "/y/x"]))
    rules = [("allow", *pair) for pair in host_paths[::7]] + [
        ("block", *pair) for pair in host_paths[::11]
    ]

    def get_expected_match(host, path):
        matches = [
            (
                len(domain + path_prefix),
                verdict == "block",
                len(domain),
                domain + path_prefix,
                verdict,
            )
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return max(matches)[-2:] if matches else (None, "block")

    pages_df = make_pages_df(
        spark, [f"http://{host}{path}" for host, path in host_paths]
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        result_df = apply_url_rules(
            pages_df,
            create_rules_df(spark, rules),
            default="block",
            prefix_bytes=prefix_bytes,
        )
        assert [
            row[1:] for row in collect_tuples(result_df, "page_id", "rule", "verdict")
        ] == [get_expected_match(*pair) for pair in host_paths]


def test_handles_invalid_rules_and_empty_tables(spark):
    rules_df = create_rules_df(
        spark,
        [
            ("block", None, "/"),
            (None, "org", "/"),
            ("maybe", "org", "/"),
            ("block", "COM", None),
        ],
    )
    pages_df = make_pages_df(spark, ["http://a.org/", "http://a.com/x"])
    assert collect_tuples(apply_url_rules(pages_df, rules_df), "page_id", "rule") == [
        (0, None),
        (1, "com/"),
    ]
    assert (
        collect_tuples(apply_url_rules(pages_df, create_rules_df(spark, [])), "verdict")
        == [("allow",)] * 2
    )
    assert apply_url_rules(make_pages_df(spark, []), rules_df).collect() == []
