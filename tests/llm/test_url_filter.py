"""Tests for URL filtering with indexed rules."""

from __future__ import annotations

from collections import Counter
from fnmatch import fnmatchcase
from itertools import product
from random import Random

from ebbflow.llm.production import URL_RULES
from ebbflow.llm.url_filter import apply_url_rules, build_rule_index, create_rule_table
from tests.comparing import to_multiset
from tests.llm.corpus import with_clashing_columns


def pages(spark, rows):
    return spark.createDataFrame(list(rows), "page_id long, url string")


def test_indexed_lookup_matches_brute_force(spark):
    hosts = [
        "ads.example",
        "a.ads.example",
        "bads.example",
        "ads.example.test",
        "x-1.test",
        "test",
        "adsxexample",
    ]
    paths = [
        "",
        "/",
        "/img",
        "/img/ad.gif",
        "/images/bad.gif",
        "/a+b/(c)",
        "/aab/c",
        "/IMG/x",
    ]
    host_patterns = [
        "ads.example",
        "example",
        "*ads*",
        "x-*.test",
        "",
        "test",
        "a*s.example",
    ]
    path_patterns = ["", "/", "/im", "/img/", "/*ad.gif", "/a+b/(", "/*/c"]
    patterns = [
        pattern for pattern in product(host_patterns, path_patterns) if any(pattern)
    ]
    rules = [
        (Random(str(pattern)).choice(["allow", "block"]), *pattern)
        for pattern in Random(1).sample(patterns, 25)
    ]

    def evaluate_rules(host: str, path: str) -> tuple:
        matches = [
            (len(rule_host + rule_path), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if fnmatchcase(f".{host}", f"*.{rule_host or '*'}")
            and fnmatchcase(path, f"{rule_path}*")
        ]
        _, verdict, rule = max(matches, default=(0, "unlisted", None))
        return host, path, rule, verdict

    addresses = list(product(hosts, paths))
    urls_df = pages(
        spark,
        enumerate(f"https://{host}{path}?ads.example/img/" for host, path in addresses),
    )
    rules_df = create_rule_table(
        spark, [(verdict, host + path) for verdict, host, path in rules]
    )
    result_df = apply_url_rules(urls_df, rules_df, otherwise="unlisted")
    assert to_multiset(result_df) == {
        (id_, *evaluate_rules(*address)): 1 for id_, address in enumerate(addresses)
    }


def test_indexes_rule_by_rarest_complete_token(spark):
    rules_df = create_rule_table(
        spark,
        [("block", rule) for rule in ("shop.com/en/cart", "common.com/rare/", "*ads*")],
    )
    url_tokens = ["com"] * 9 + ["en"] * 5 + ["common"] * 4 + ["shop"] * 3 + ["cart"]
    index_df = build_rule_index(
        rules_df,
        spark.createDataFrame([(token,) for token in url_tokens], "token string"),
    )
    token_by_rule = dict(index_df.select("rule", "token").collect())
    assert token_by_rule == {
        "shop.com/en/cart": "shop",
        "common.com/rare/": "rare",
        "*ads*": "",
    }


def test_handles_edge_case_rows_and_extra_columns(spark):
    long_path = "/es/" + "x/" * 50_000
    cases = [
        (
            1,
            "HTTP://WWW.Example.COM/en/Ä",
            "www.example.com",
            "/en/Ä",
            "www.example.com/en/",
            "allow",
        ),
        (
            2,
            "http://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            2,
            "http://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (3, "http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        (4, "http://example.com?next=/en/", "example.com", "", None, "allow"),
        (
            5,
            "http://É.net/fr/\nhttp://b.com/",
            "É.net",
            "/fr/\nhttp://b.com/",
            "net/fr/",
            "block",
        ),
        (6, f"http://a.net{long_path}", "a.net", long_path, "net/es/", "block"),
        (7, "a.net/es/", "", "", None, "allow"),
        (8, "http://tied.org/", "tied.org", "/", "org/", "block"),
        (9, "", "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
    ]
    rules_df = create_rule_table(
        spark,
        [
            *URL_RULES,
            *URL_RULES,
            ("allow", "org/"),
            ("block", "org/"),
            (None, "tied.org/"),
        ],
    )
    urls_df = with_clashing_columns(pages(spark, (case[:2] for case in cases)))
    assert to_multiset(
        apply_url_rules(urls_df, with_clashing_columns(rules_df))
    ) == Counter((id_, *expected) for id_, _, *expected in cases)


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        pages(spark, []), create_rule_table(spark, URL_RULES)
    ).isEmpty()
    unmatched_df = apply_url_rules(
        pages(spark, [(1, "http://a.net/es/")]), create_rule_table(spark, [])
    )
    assert to_multiset(unmatched_df) == {(1, "a.net", "/es/", None, "allow"): 1}
