"""Test URL filtering against brute-force matching of every rule on every URL."""

import re
from itertools import product
from random import Random

from footfall.llm.url_filter import index_rules, apply_url_rules
from tests.llm.corpus import PAGES, with_clashing_columns
from tests.tables import make_df, sort_rows, collect_sorted

# The hosts are made up for the test.
RULES = [
    ("test/", "allow"),
    ("shop.test", "block"),
    ("www.shop.test/en/", "allow"),
    ("Bets*.test/", "block"),
    ("*/*.exe$", "block"),
    ("invalid/a+b(", "block"),
    ("invalid/do", "allow"),
    ("invalid/do", "block"),
    ("*/~", "block"),
    (None, "block"),
    ("example/", None),
]


def run_url_filter(spark, pages, rules=RULES):
    rules_df = make_df(spark, rules, rule="string", verdict="string")
    return collect_sorted(
        apply_url_rules(
            with_clashing_columns(make_df(spark, pages, **PAGES.columns)), rules_df
        )
    )


def matches_rule(rule: str, host: str, path: str) -> bool:
    rule_host, slash, rule_path = rule.removesuffix("$").partition("/")
    parts = rule_host.lower(), slash + rule_path
    host_regex, path_regex = (
        ".*".join(map(re.escape, part.split("*"))) for part in parts
    )
    labels = host.split(".")
    domains = (".".join(labels[start:]) for start in range(len(labels)))
    match_path = re.fullmatch if rule.endswith("$") else re.match
    return any(
        re.fullmatch(host_regex, domain) and match_path(path_regex, path)
        for domain in domains
    )


def test_index_finds_every_matching_rule(spark, either_plan):
    rng, pages, expected = Random(1), [], []
    labels = ["", "www.", "shop.", "myshop.", "bets.", "bets24."]
    hosts = map("".join, product(labels, labels, ["test", "invalid", "example"]))
    paths = ["", "/", "/en", "/en/1", "/a.exe", "/a.exe/b", "/a+b(c", "/door", "/~x"]
    for page_id, (host, path) in enumerate(product(hosts, paths)):
        suffix = rng.choice(["", "?q=/en/", "#x"])
        pages.append((page_id, f"https://{host.upper()}{path}{suffix}"))
        matching_rules = [
            (len(r), v, r) for r, v in RULES if r and v and matches_rule(r, host, path)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "allow", None))
        expected.append((page_id, host, path, rule, verdict))
    assert run_url_filter(spark, pages) == sort_rows(expected)
    assert len({rule for *_, rule, _ in expected}) == 9


def test_edge_case_urls(spark):
    long_path = "/en/" + "x/" * 100_000
    pages = [
        (None, "a://test/"),
        *[(1, None)] * 2,
        (2, "shop.test/"),
        (3, "://"),
        (4, "x://É.Test?y://shop.test/"),
        (5, f"x://www.shop.test{long_path}"),
    ]
    assert run_url_filter(spark, pages) == [
        (None, "test", "/", "test/", "allow"),
        (1, "", "", None, "allow"),
        (2, "", "", None, "allow"),
        (3, "", "", None, "allow"),
        (4, "É.test", "", None, "allow"),
        (5, "www.shop.test", long_path, "www.shop.test/en/", "allow"),
    ]


def test_no_pages_or_no_rules(spark):
    assert run_url_filter(spark, []) == []
    assert run_url_filter(spark, [(1, "a://b/c")], rules=[]) == [
        (1, "b", "/c", None, "allow")
    ]


def test_rule_is_indexed_by_rarest_complete_token(spark):
    token_counts = [("", 9), ("test", 9), ("en", 5), ("shop", 2)]
    counts_df = make_df(spark, token_counts, token="string", urls="int")
    rules = [
        ("shop.test/en/", ""),
        ("test/en/", ""),
        ("test/en", ""),
        ("shop*/*en", ""),
    ]
    index = index_rules(
        make_df(spark, rules, rule="string", verdict="string"), counts_df
    )
    assert dict(collect_sorted(index.select("rule", "token"))) == {
        "shop.test/en/": "shop",
        "test/en/": "en",
        "test/en": "test",
        "shop*/*en": "",
    }
