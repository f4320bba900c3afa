"""Test URL rules against plain string matching, and alias propagation. All sites are fictional."""

import re
from collections import Counter
from itertools import product

from tallybank.llm import jobs
from tallybank.llm.url_filter import (
    DEFAULT_RULES,
    extract_declared_links,
    evaluate_urls,
    create_rule_table,
)
from tests.llm.support import (
    collect_row_counts,
    read_sample_rows,
    add_conflicting_columns,
)

COLUMNS = "page_id", "host", "path", "rule", "verdict"


def reference_verdict(page_id, url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in DEFAULT_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def _run_url_filter(spark, pages, redirects=(), rules=DEFAULT_RULES):
    pages_df = add_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, url string, html string")
    )
    redirects_df = spark.createDataFrame(list(redirects), "url string, target string")
    links_df = extract_declared_links(pages_df).union(redirects_df).coalesce(2)
    return evaluate_urls(
        pages_df.coalesce(2), create_rule_table(spark, rules), links_df
    )


def _make_canonical_link(target):
    return f'<link rel="canonical" href="{target}">'


def test_rules_match_reference_on_edge_case_urls(spark):
    hosts = [
        "",
        "net",
        "a.NET",
        "example.net",
        "x.Example.com",
        "myexample.com",
        "É.org",
        "a.net:80",
    ]
    paths = [
        "",
        "/",
        "/en/",
        "/en",
        "/EN/1",
        "/de/1?x=/fr/",
        "?/de/",
        "#/fr/",
        "/fr/a://b\nc",
    ]
    urls = [f"http://{host}{path}" for host, path in product(hosts, paths)]
    urls += [None, "", "a.net/", "://net/", "http://" + "a." * 50_000 + "net/"]
    pages = [*enumerate(urls), *[(None, "http://a.net/")] * 2]
    verdicts_df = _run_url_filter(spark, [(*page, None) for page in pages])
    assert collect_row_counts(verdicts_df, *COLUMNS[:4]) == Counter(
        reference_verdict(*page)[:4] for page in pages
    )
    assert collect_row_counts(
        verdicts_df.where("rule IS NOT NULL"), *COLUMNS
    ) == Counter(row for page in pages if (row := reference_verdict(*page))[3])


def test_block_propagates_to_aliases_unless_one_is_allowlisted(spark):
    meta_refresh = "<META CONTENT='0; URL=/one?utm_source=x' HTTP-EQUIV=Refresh>"
    expected_by_page = {
        ("https://a.example/one", _make_canonical_link("http://spam.example.net/1")): (
            "block",
            "alias",
        ),
        ("https://a.example/two", meta_refresh): ("block", "alias"),
        ("http://www.a.example/two/#top", None): ("block", "alias"),
        ("https://a.example/two?page=2", None): ("allow", "default"),
        ("https://hop.example/0", None): ("block", "alias"),
        ("https://b.example/", _make_canonical_link("//example.org/fr/?a&amp;b")): (
            "allow",
            "alias",
        ),
        ("https://example.net/x", _make_canonical_link("https://b.example")): (
            "block",
            "rule",
        ),
        (
            "https://example.org/fr/?a&b",
            _make_canonical_link("https://example.net/y"),
        ): ("allow", "rule"),
        ("https://c.example/", f"<!-- {_make_canonical_link('//example.net/')} -->"): (
            "allow",
            "default",
        ),
        ("https://d.example/", _make_canonical_link("http://[broken")): (
            "allow",
            "default",
        ),
        (None, _make_canonical_link("http://example.net/z")): ("allow", "default"),
    }
    hops = [f"https://hop.example/{n}" for n in range(200)] + [
        "https://example.net/end"
    ]
    redirects = [*zip(hops, hops[1:]), (hops[9], hops[3]), (None, hops[0])]
    verdicts_df = _run_url_filter(
        spark, [(n, *page) for n, page in enumerate(expected_by_page)], redirects
    )
    assert [row[-2:] for row in verdicts_df.orderBy("page_id").collect()] == list(
        expected_by_page.values()
    )


def test_allow_takes_precedence_among_equal_length_rules(spark):
    rules = [
        ("block", "a.example", "/"),
        ("allow", "Example", "/ab"),
        ("block", None, "/"),
    ]
    verdicts_df = _run_url_filter(spark, [(1, "http://a.example/abc", "")], rules=rules)
    assert collect_row_counts(verdicts_df, "rule", "verdict") == {
        ("example/ab", "allow"): 1
    }


def test_handles_empty_page_and_rule_tables(spark):
    assert _run_url_filter(spark, []).isEmpty()
    assert (
        _run_url_filter(spark, [(1, "http://example.net/", "")], rules=[])
        .first()
        .verdict
        == "allow"
    )


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url")
    expected = Counter(reference_verdict(*page) for page in pages)
    assert (
        collect_row_counts(jobs.url_verdicts(spark, sample_dir), *COLUMNS) == expected
    )
