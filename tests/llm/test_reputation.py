"""Tests for URL rules and host reputation scores. All hosts and outcomes are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import urls
from shelfmark.llm.jobs import URL_RULES
from shelfmark.llm.reputation import Rule, compute_host_reputations, classify_urls
from shelfmark.operators.literals import literal_table
from tests.comparing import assert_rows_equal
from tests.llm.builders import assert_columns_preserved, with_conflicting_columns


def make_pages(spark, page_urls):
    return literal_table(spark, [(url,) for url in page_urls], "url string")


def make_host_outcomes(spark, host_counts: dict[str, tuple[int, int]]):
    """Build labelled pages from (bad, total) page counts per host, plus one unlabelled page."""
    rows = [
        (f"https://{host}/{i}", i < bad_count)
        for host, (bad_count, total_count) in host_counts.items()
        for i in range(total_count)
    ]
    return literal_table(
        spark, [*rows, ("https://unjudged.example/", None)], "url string, bad boolean"
    )


def test_longest_matching_rule_takes_precedence(spark, as_if_large):
    long_path = "/de/" + "x" * 500_000
    expected = [
        (
            "HTTP://WWW.Example.ORG/es/1?x=/",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19#top",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=a://b.com/de/", "example.org", "", None, "allow"),
        ("http://É.telecom/de/", "É.telecom", "/de/", None, "allow"),
        (f"x://com{long_path}", "com", long_path, "com/de/", "block"),
        ("example.com/de/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 40,
    ]
    pages_df = with_conflicting_columns(make_pages(spark, [row[0] for row in expected]))
    classified_df = classify_urls(
        pages_df, with_conflicting_columns(make_host_outcomes(spark, {})), URL_RULES
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert_columns_preserved(classified_df, "path")


def test_host_verdict_uses_domain_prior(spark, as_if_large):
    host_counts = {f"h{i}.spam.example": (19, 20) for i in range(6)}
    host_counts |= {f"h{i}.site{i % 5}.example": (i % 3, 20) for i in range(30)}
    host_counts |= {"unlucky.site0.example": (2, 2), "hacked.site1.example": (95, 100)}
    expected = {
        "https://h0.spam.example/": "block",
        "https://user@NEW.spam.example.:8080/": "block",
        "https://h0.spam.example/about": "allow",
        "https://unlucky.site0.example/": "allow",
        "https://hacked.site1.example/": "block",
        "https://new.site1.example/": "allow",
        "https://unknown.test/": "allow",
    }
    rules = [
        Rule("allow", "spam.example", "/about"),
        Rule("block", "spam.example", "/about"),
    ]
    classified_df = classify_urls(
        make_pages(spark, expected), make_host_outcomes(spark, host_counts), rules
    )
    assert_rows_equal(classified_df.select("url", "verdict"), expected.items())
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(0)
    true_rates = {}
    host_counts = {}
    for domain, domain_mean in enumerate(rng.beta(3, 5, 30)):
        for host, rate in enumerate(
            rng.beta(20 * domain_mean, 20 * (1 - domain_mean), 15)
        ):
            hostname = f"h{host}.d{domain}.example"
            true_rates[hostname], host_counts[hostname] = rate, (
                int(rng.binomial(8, rate)),
                8,
            )
    estimates = compute_host_reputations(
        make_pages(spark, []), make_host_outcomes(spark, host_counts)
    ).collect()
    estimates = [
        (true_rates[row.machine], host_counts[row.machine][0] / 8, row)
        for row in estimates
        if row.machine in true_rates
    ]
    shrinkage_mse = np.mean([(row.bad_rate - rate) ** 2 for rate, _, row in estimates])
    assert shrinkage_mse < 0.45 * np.mean(
        [(raw_rate - rate) ** 2 for rate, raw_rate, _ in estimates]
    )
    assert (
        0.9
        < np.mean([row.bad_rate_bound <= rate for rate, _, row in estimates])
        < 0.995
    )


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = [
        ("a.b.example.com", "example.com", "com"),
        ("shop.example.co.uk", "example.co.uk", "co.uk"),
        ("ada.pages.example", "ada.pages.example", "pages.example"),
        ("localhost", "localhost", "localhost"),
        ("192.0.2.7", "192.0.2.7", ""),
    ]
    hosts_df = make_pages(spark, [row[0] for row in expected])
    extra_suffixes = ["pages.example"]
    columns = [
        extract(F.col("url"), extra_suffixes)
        for extract in (urls.registered_domain, urls.public_suffix)
    ]
    assert_rows_equal(hosts_df.select("url", *columns), expected)


def test_empty_input_returns_no_rows_and_unknown_verdict_raises(spark):
    assert classify_urls(
        make_pages(spark, []), make_host_outcomes(spark, {}).limit(0)
    ).isEmpty()
    with pytest.raises(ValueError):
        classify_urls(
            make_pages(spark, []),
            make_host_outcomes(spark, {}),
            [Rule("deny", "example")],
        )
