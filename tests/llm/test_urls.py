"""Tests for URL rules and their propagation to aliases. All URLs and pages are synthetic."""

import random

import pytest

from tallystar import Tables
from tallystar.llm.page_links import extract_url_aliases
from tallystar.llm.queries import url_verdicts
from tallystar.llm.queries_sql import URL_VERDICTS
from tallystar.llm.urls import filter_urls
from tests.comparing import assert_matches_sql, sort_rows, collect_sorted


@pytest.fixture
def pages(frame, cluttered):
    return lambda *rows: cluttered(
        frame("page_id long, url string, html string", *rows)
    )


@pytest.fixture
def rules(frame):
    valid_rules = [
        ("bad.test", None, "block"),
        ("Good.test", "/", "allow"),
        ("good.test", "/", "block"),
    ]
    ignored_rules = [(None, "/", "block"), ("a.test", "/", None)]
    return frame(
        "host string, path string, verdict string", *valid_rules, *ignored_rules
    )


def canonical(target: str) -> str:
    return f'<link rel="canonical" href="{target}">'


def test_sample_matches_sql(spark, sample_folder):
    assert_matches_sql(url_verdicts(spark, sample_folder), sample_folder, URL_VERDICTS)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, pages):
    cases = {
        None: ("", "", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "http://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?u=http://a.net/": ("example.net", "", None, "allow"),
        "://net/\n": ("net", "/\n", "net/", "block"),
        "http://É.example.com:80/de/": ("É.example.com:80", "/de/", None, "allow"),
        "http://example.com/de/#x": ("example.com", "/de/", "example.com/de/", "block"),
        f"x://{'a.' * 20_000}org/fr/": (
            f"{'a.' * 20_000}org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
    }
    rows = [(n or None, url, None) for n, url in enumerate(cases)] * 2
    result_df = url_verdicts(spark, Tables.from_frames(spark, pages=pages(*rows))).drop(
        "alias_rule"
    )
    assert collect_sorted(result_df) == sort_rows(
        (n, *cases[url]) for n, url, _ in rows
    )


def test_rules_skewed_to_one_host_match_brute_force(frame, pages):
    rng = random.Random(3)

    def random_host_and_path(max_length: int) -> tuple[str, str]:
        host = rng.choice(
            ["big.test"] * 6 + ["a.big.test", "b.a.big.test", "test", "abig.test"]
        )
        return host, "/" + "".join(rng.choices("abé😀/", k=rng.randint(2, max_length)))

    rule_rows = [
        (*random_host_and_path(7), rng.choice(["allow", "block"])) for _ in range(1500)
    ]
    page_urls = [random_host_and_path(9) for _ in range(1500)]

    def reference_match(host: str, path: str) -> tuple[str | None, str]:
        matches = [
            (len(domain + prefix), verdict == "allow", domain + prefix, verdict)
            for domain, prefix, verdict in rule_rows
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches)[2:] if matches else (None, "allow")

    pages_df = pages(
        *((n, f"http://{host}{path}", None) for n, (host, path) in enumerate(page_urls))
    )
    result_df = filter_urls(
        pages_df, frame("host string, path string, verdict string", *rule_rows)
    )
    expected = [
        (n, *reference_match(*url_parts)) for n, url_parts in enumerate(page_urls)
    ]
    assert collect_sorted(result_df, "page_id", "rule", "verdict") == expected


def test_verdicts_on_random_alias_graph_match_brute_force(frame, pages, rules):
    rng = random.Random(8)
    hosts = rng.choices(["a.test", "bad.test", "good.test"], [30, 4, 1], k=400)
    urls = [f"http://{host}/{node}" for node, host in enumerate(hosts)]
    canonical_links = {n: rng.randrange(400) for n in rng.sample(range(300), 110)}
    redirects = [(rng.randrange(400), rng.randrange(400)) for _ in range(70)]
    components = [{node} for node in range(400)]
    for src, dst in (*canonical_links.items(), *redirects):
        merged = components[src] | components[dst]
        components = [
            merged if node in merged else component
            for node, component in enumerate(components)
        ]

    def reference_verdict(node: int) -> str:
        matched_hosts = {hosts[node]} - {"a.test"} or {
            hosts[n] for n in components[node]
        } - {"a.test"}
        return "block" if matched_hosts == {"bad.test"} else "allow"

    html = {node: canonical(urls[target]) for node, target in canonical_links.items()}
    pages_df = pages(*((node, urls[node], html.get(node)) for node in range(300)))
    redirects_df = frame(
        "url string, target string", *((urls[a], urls[b]) for a, b in redirects)
    )
    result_df = filter_urls(pages_df, rules, redirects_df)
    assert collect_sorted(result_df, "page_id", "verdict") == [
        (n, reference_verdict(n)) for n in range(300)
    ]
    assert result_df.filter("alias_rule IS NOT NULL AND verdict = 'block'").count() > 10


def test_blocks_propagate_to_aliases_unless_one_is_allowed(frame, pages, rules):
    pages_df = pages(
        (1, "http://a.test/1", canonical("https://HOP.test/x#top")),
        (2, "http://a.test/2", '<meta http-equiv="refresh" content="0; url=/1">'),
        (3, "http://a.test/1?other", None),
        (4, "http://a.test/4", canonical("http://good.test/")),
        (5, "http://bad.test/5", canonical("http://a.test/4")),
        (6, "http://bad.test/6", canonical("http://a.test/7")),
        (7, "http://a.test/7", "<p>" * 100_000),
        (8, None, canonical("http://bad.test/")),
    )
    redirects = [
        ("http://hop.test/x", "http://www.bad.test"),
        (None, "http://bad.test/"),
    ]
    result_df = filter_urls(
        pages_df, rules, frame("url string, target string", *redirects)
    )
    assert collect_sorted(result_df, "page_id", "verdict", "alias_rule") == [
        (1, "block", "bad.test"),
        (2, "block", "bad.test"),
        (3, "allow", None),
        (4, "allow", "good.test/"),
        (5, "block", None),
        (6, "block", None),
        (7, "block", "bad.test"),
        (8, "allow", None),
    ]


def test_alias_tags_are_parsed_like_a_browser(pages):
    cases = {
        "<LINK HREF='../up?a=1&amp;b=2' REL='Canonical alternate'/>": "http://a.test/up?a=1&b=2",
        "<link\nrel=canonical href=//b.test/>": "http://b.test/",
        "<meta content=\"5;URL='next'\" http-equiv=Refresh>": "http://a.test/d/next",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="stylesheet" href="canonical.css">': None,
        f"<!-- {canonical('/x')} --><script>'{canonical('/y')}'</script>": None,
        canonical("http://[broken"): None,
    }
    pages_df = pages(
        *((n, f"http://a.test/d/{n}", html) for n, html in enumerate(cases))
    )
    targets = [target for _, target in collect_sorted(extract_url_aliases(pages_df))]
    assert targets == list(filter(None, cases.values()))


def test_empty_pages_return_no_rows_and_empty_rules_allow_all(pages, rules):
    assert not collect_sorted(filter_urls(pages(), rules))
    result_df = filter_urls(pages((1, "http://bad.test/", "")), rules.limit(0))
    assert collect_sorted(result_df, "verdict") == [("allow",)]
