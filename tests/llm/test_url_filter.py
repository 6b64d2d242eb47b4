"""Tests for URL filter rules and score propagation over the link graph. All hosts are fictitious."""

import numpy as np

from tastemill.llm.queries import URL_RULES, url_verdicts
from tastemill.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    UrlRule,
    propagate_host_scores,
    classify_urls,
)
from tests.compare import assert_rows, physical_plan
from tests.llm.corpus import create_documents_df, sort_null_safe

PAGE_SCHEMA = "page_id long, url string, html string, host string, verdict string"
URL_CASES = {
    "https://A.Example.COM/en/1?x=/es/": (
        "a.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    "https://b.www.example.com/en/#top": (
        "b.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://bare.com?next=http://x.net/es/": ("bare.com", "", None, ALLOW),
    "://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", BLOCK),
    "http://ÜBER.magnet/fr/": ("Über.magnet", "/fr/", None, ALLOW),
    "http://best-casino.test/": ("best-casino.test", "/", None, BLOCK),
    "http://alphabets.test/": ("alphabets.test", "/", None, ALLOW),
    "example.com/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def create_pages_df(spark, rows):
    return create_documents_df(
        spark, [(*row, "theirs", "theirs") for row in rows], PAGE_SCHEMA
    )


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    rows = [(page_id, url, None) for page_id, url in enumerate(URL_CASES)] + [
        (None, None, "")
    ] * 2
    classified_df = classify_urls(create_pages_df(spark, rows), URL_RULES).drop(
        "trust", "distrust"
    )
    assert sort_null_safe(classified_df.collect()) == sort_null_safe(
        (page_id, *URL_CASES[url]) for page_id, url, _ in rows
    )


def test_penalises_links_to_blocked_hosts_but_not_links_from_them(spark):
    rows = [
        (1, "http://bad.test/", '<a href="http://victim.test/">'),
        (
            2,
            "http://victim.test/",
            "<a href=/home> <img src='//bad.test/x'> <a href='//victim.test/'>",
        ),
        (
            3,
            "http://feeder.test/",
            "filler " * 100_000
            + "<A class=x HREF='//BAD.test/a'> <a href=//bad.test/b>",
        ),
        (4, "http://good.test/", '<a href="https://vouched.test">'),
        (5, "http://vouched.test/", '<a href="https://feeder.test?x">'),
        (6, "http://stranger.test/", '<a href="https://feeder.test#x">'),
    ]
    seeds_df = spark.createDataFrame(
        [("Good.test", ALLOW), (None, BLOCK)], "host string, verdict string"
    )
    conflicting_rules = [
        UrlRule(ALLOW, "bad.test", "/"),
        UrlRule(BLOCK, "bad.test", "/"),
    ]
    classified_df = classify_urls(
        create_pages_df(spark, rows),
        conflicting_rules,
        seeds_df,
        propagation=PropagationConfig(damping=0.7, steps=2),
    )
    assert {row.page_id for row in classified_df.collect() if row.verdict == BLOCK} == {
        1,
        3,
        6,
    }


def test_host_scores_match_power_series_on_skewed_graph(spark, tight_limits):
    adjacency = np.random.default_rng(1).random((40, 40)) < 0.05
    adjacency[:, 0] = True
    np.fill_diagonal(adjacency, False)
    links_df = spark.createDataFrame(
        [(str(a), str(b)) for a, b in np.argwhere(adjacency)],
        "source string, target string",
    )
    seeds_df = spark.createDataFrame(
        [("3", ALLOW, 1.0), ("0", BLOCK, 1.0)],
        "host string, verdict string, mass double",
    )

    def compute_personalised_pagerank(edges: np.ndarray, seed: int) -> np.ndarray:
        transitions = 0.85 * edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        return 0.15 * sum(
            np.linalg.matrix_power(transitions, steps)[seed] for steps in range(4)
        )

    expected = zip(
        map(str, range(40)),
        compute_personalised_pagerank(adjacency, 3),
        compute_personalised_pagerank(adjacency.T, 0),
        strict=True,
    )
    assert_rows(
        propagate_host_scores(links_df, seeds_df, PropagationConfig(steps=3)),
        [row for row in expected if any(row[1:])],
    )


def test_classifies_all_sample_pages_without_python_udfs(spark, sample_tables):
    result_df = url_verdicts(spark, sample_tables)
    n_pages = spark.read.parquet(f"{sample_tables}/pages.parquet").count()
    assert result_df.filter("verdict IN ('allow', 'block')").count() == n_pages
    assert "Python" not in physical_plan(result_df) and "Arrow" not in physical_plan(
        result_df
    )


def test_empty_input_and_no_rules(spark):
    assert classify_urls(
        create_pages_df(spark, []), rules=[], suspect_words=[]
    ).isEmpty()
