"""Test that URLs are classified by rules first, falling back to the link graph. All hosts are fictional."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from moundline.llm import queries, queries_sql
from moundline.llm.pagerank import personalised_pagerank
from moundline.llm.url_filter import RULE_SCHEMA, classify_urls
from moundline.sources.tables import create_small_df
from tests.builders import values
from tests.compare import assert_same_rows
from tests.llm.corpora import run_sql


def _run_url_filter(spark, rows, rules=queries.URL_RULES, **options):
    pages = create_small_df(spark, rows, "page_id bigint, url string, html string")
    conflicting_columns = dict.fromkeys(
        ["host", "path", "rule", "verdict", "links"], lit("extra")
    )
    return classify_urls(
        pages.withColumns(conflicting_columns),
        create_small_df(spark, rules, RULE_SCHEMA),
        **options,
    )


def test_rule_verdicts_match_reference_sql(spark, small_dir):
    verdicts = queries.url_verdicts(spark, small_dir)
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    expected = run_sql(small_dir, "pages", queries_sql.URL_RULE_VERDICTS)
    assert_same_rows(
        verdicts.select("page_id", "host", "path", "rule", rule_verdict), expected
    )


def test_parses_and_classifies_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://É.Example.NET/en/A?b#c": (
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/a://b\nc": ("net", "/a://b\nc", "net/", "block"),
        "http://"
        + "a." * 100_000
        + "net/": ("a." * 100_000 + "net", "/", "net/", "block"),
        "http://planet/"
        + "x" * 100_000: ("planet", "/" + "x" * 100_000, None, "allow"),
    }
    verdicts = _run_url_filter(
        spark, [(page_id, url, None) for page_id, url in enumerate(cases)]
    )
    assert values(verdicts, "host", "path", "rule", "verdict", by="page_id") == list(
        cases.values()
    )


def test_suspicious_hostname_seeds_distrust_unless_overridden_by_rule(spark):
    rows = [
        (0, "http://m.Casino24-fun.test/", None),
        (1, "http://fan.test/", '<a href="//m.casino24-fun.test/">'),
        (2, "http://alphabets.test/casino", None),
        (3, "http://poker.org/fr/", None),
    ]
    assert values(_run_url_filter(spark, rows), "verdict", by="page_id") == [
        "block",
        "block",
        "allow",
        "allow",
    ]
    assert (
        values(_run_url_filter(spark, rows, suspect_words=()), "verdict", by="page_id")
        == ["allow"] * 4
    )


def test_links_propagate_distrust_backward_and_trust_forward(spark):
    outlinks = {
        "bad": ["victim"],
        "farm": ["bad"],
        "feeder": ["FARM"],
        "good": ["news"],
        "news": ["bad"],
        "victim": [],
        "alone": ["alone"],
    }
    rows = [
        (
            page_id,
            f"http://{host}.test/",
            "".join(f"<A class=x href='//{target}.test/p'>x</a>" for target in targets),
        )
        for page_id, (host, targets) in enumerate(outlinks.items())
    ]
    verdicts = _run_url_filter(
        spark,
        rows,
        [
            ("block", "bad.test", "/"),
            ("allow", "bad.test", "/"),
            ("allow", "good.test", None),
        ],
    )
    assert values(verdicts, "verdict", by="page_id") == ["block"] * 3 + ["allow"] * 4


@pytest.mark.parametrize("rows", [[], [(None, "http://a.net/", "")] * 2])
def test_classifies_all_rows_when_rules_are_empty(spark, rows):
    assert values(_run_url_filter(spark, rows, []), "verdict", by="page_id") == [
        "allow"
    ] * len(rows)


def test_pagerank_matches_closed_form_solution(spark):
    rng = random.Random(4)
    edges = sorted(
        {(rng.randrange(18), rng.choice([0, rng.randrange(20)])) for _ in range(80)}
    )
    adjacency = np.zeros((20, 20))
    adjacency[tuple(zip(*edges))[::-1]] = 1
    expected = np.linalg.solve(
        np.eye(20) - 0.4 * adjacency / np.maximum(adjacency.sum(axis=0), 1),
        0.6 * np.eye(20)[3],
    )

    edges_df = create_small_df(
        spark, [("g", *edge) for edge in edges], "graph string, node int, target int"
    )
    seeds_df = create_small_df(
        spark, [("g", 3, 1.0)], "graph string, node int, mass double"
    )
    actual = dict(
        personalised_pagerank(edges_df, seeds_df, damping=0.4, tolerance=1e-4)
        .drop("graph")
        .collect()
    )
    assert [actual.get(node, 0.0) for node in range(20)] == pytest.approx(
        expected, abs=1e-4
    )
