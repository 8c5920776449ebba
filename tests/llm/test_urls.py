"""Tests for URL filtering. All URLs and pages are synthetic."""

import random
import re

import pytest

from stargauge.llm.queries import URL_RULES
from stargauge.llm.urls import apply_url_rules, extract_link_targets, create_rule_table
from stargauge.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.made_up import find_connected_components, with_conflicting_columns

BLOCKED_URL = "https://a.com/de/x"


def judged(spark, rows, redirects=()):
    pages_df = create_local_df(spark, rows, "page_id bigint, url string, html string")
    redirects_df = create_local_df(spark, redirects, "url string, target string")
    return apply_url_rules(
        with_conflicting_columns(pages_df),
        create_rule_table(spark, URL_RULES),
        redirects_df,
    )


def build_canonical_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def plain_rule(url: str | None) -> tuple[str, str, str | None]:
    """Return the URL's host, path and longest matching rule."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in URL_RULES
        for domain, path_prefix in [rule.split("/", 1)]
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}")
    ]
    return host, path, max(matching_rules, key=len, default=None)


def test_verdicts_match_reference_for_random_links_and_redirects(shuffling):
    rng = random.Random(24)
    hosts = [
        "a.net",
        "b.net",
        "c.net",
        "d.info",
        "x.com",
        "example.org",
        "m.example.org",
    ]
    folders = ["de", "en", "es", "fr", "it", "nl", "pt"]
    url_keys = [f"{rng.choice(hosts)}/{rng.choice(folders)}/{n}" for n in range(900)]
    templates = [
        "http://{}",
        "https://WWW.{}",
        "http://{}/#top",
        "http://{}?utm_source=feed",
    ]
    key_by_url = {
        template.format(key): key for key in url_keys for template in templates
    }
    urls = list(key_by_url)
    pages = [
        (rng.choice(urls), rng.choice([None, rng.choice(urls)])) for _ in range(500)
    ]
    redirects = [tuple(rng.sample(urls, 2)) for _ in range(150)]

    edges = [
        (key_by_url[url], key_by_url[target])
        for url, target in pages + redirects
        if target
    ]
    roots = find_connected_components(url_keys, edges)
    known_urls = {url for pair in pages + redirects for url in pair if url}
    blocked_roots = {
        roots[key_by_url[u]]
        for u in known_urls
        if URL_RULES.get(plain_rule(u)[2]) == "block"
    }
    expected = []
    for page_id, (url, _) in enumerate(pages):
        inherited_verdict = (
            "block" if roots[key_by_url[url]] in blocked_roots else "allow"
        )
        expected.append(
            (
                page_id,
                *plain_rule(url),
                URL_RULES.get(plain_rule(url)[2], inherited_verdict),
            )
        )
    assert 30 < sum(row[3:] == (None, "block") for row in expected) < 200

    rows = [
        (i, url, target and build_canonical_html(target))
        for i, (url, target) in enumerate(pages)
    ]
    assert_same_rows(
        judged(shuffling, rows, redirects).drop("blocked_by", "url"), expected
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://WWW.Example.ORG/es/1": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "x://example.org/en/12?a#b": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?u=http://a.com/de/": ("example.org", "", None, "allow"),
        "://com/de/\n"
        + "a" * 50_000: ("com", "/de/\n" + "a" * 50_000, "com/de/", "block"),
        "http://É.com:8080/de/": ("É.com:8080", "/de/", None, "allow"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = judged(spark, [(None, url, None) for url in cases] * 2)
    assert_same_rows(
        actual.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(shuffling):
    meta_refresh = "<META content='0; URL=//b.net/1' HTTP-EQUIV=refresh>"
    pages = [
        (
            1,
            "http://b.net/1",
            "<p>filler</p>" * 20_000 + build_canonical_html(BLOCKED_URL),
        ),
        (2, "http://c.net/2", meta_refresh),
        (3, "https://www.c.net:443/2/?utm_source=feed#top", ""),
        (4, "http://d.com/fr/4", build_canonical_html("http://c.net/2")),
        (5, "http://e.net/5", None),
        (
            6,
            "http://c.net/2?page=2",
            f"<!-- {build_canonical_html(BLOCKED_URL)} --><a href='{BLOCKED_URL}'>",
        ),
        (7, "http://f.net/7", build_canonical_html("http://f.net/8")),
        (8, None, build_canonical_html(BLOCKED_URL)),
    ]
    actual = judged(
        shuffling, pages, [("http://e.net/5", "http://d.com/fr/4"), (None, BLOCKED_URL)]
    )

    expected = [(page_id, "block", BLOCKED_URL) for page_id in (1, 2, 3, 5)]
    expected += [(page_id, "allow", None) for page_id in (4, 6, 7, 8)]
    assert_same_rows(actual.select("page_id", "verdict", "blocked_by"), expected)


def test_relative_links_are_resolved(spark):
    cases = {
        "/x?a=1&amp;b=2": "https://s.net/x?a=1&b=2",
        "x": "https://s.net/p/q/x",
        "./../x": "https://s.net/p/x",
        "../../../../x": "https://s.net/x",
        "?z": "https://s.net/p/q/r?z",
        "#z": "https://s.net/p/q/r?y#z",
    }
    rows = [(build_canonical_html(link), "https://s.net/p/q/r?y") for link in cases]
    pages_df = create_local_df(spark, rows, "html string, url string")
    assert_same_rows(
        pages_df.select(extract_link_targets(pages_df.html, pages_df.url)[0]),
        zip(cases.values()),
    )


def test_empty_input_returns_no_verdicts(spark):
    assert judged(spark, []).isEmpty()


def test_unknown_verdict_is_rejected(spark):
    with pytest.raises(ValueError, match="allow or block"):
        create_rule_table(spark, {"net/": "deny"})
