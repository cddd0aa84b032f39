import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from nodelens.llm.host_reputation import (
    beta_lower_bound,
    compute_host_reputation,
    classify_urls,
)
from nodelens.llm.queries import URL_RULES, url_verdicts
from nodelens.llm.urls import extract_domain_and_suffix
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import create_df, read_table_rows, with_conflicting_columns

OUTCOME_SCHEMA = pa.schema({"url": pa.string(), "bad": pa.bool_()})


def reference_url_verdict(url):
    """Return a URL's host, path, longest matching rule and verdict, ignoring host reputation."""
    host_and_path = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return (
        (host, path, rule.name, rule.verdict) if rule else (host, path, None, "allow")
    )


def make_outcome_rows(counts):
    return [
        (f"http://{host}/", page < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for page in range(n_pages)
    ]


def test_rules_classify_edge_case_urls_without_labels(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "x://WWW.Example.COM/en/a?b://c",
        "http://É.example.com/en/#x",
    ]
    urls += [
        "http://a.com",
        "http://a.com?/en/",
        "http://notexample.com/en/",
        "http://net/es/",
        "http://a.net/ES/",
    ]
    urls += [
        "http://a.net:80/fr/",
        "http://a\n.net/fr/\n",
        "http://a.net/fr/" + "x" * 300_000,
        None,
    ]
    pages_df = with_conflicting_columns(create_df(spark, zip(urls), OUTCOME_SCHEMA))
    classified_df = classify_urls(
        pages_df, create_df(spark, [], OUTCOME_SCHEMA), URL_RULES
    )
    expected = [(url, *reference_url_verdict(url), 0.5) for url in urls]
    assert_same_rows(
        collect_rows(
            classified_df, "url", "host", "path", "rule", "verdict", "bad_rate"
        ),
        expected,
    )
    assert "Python" not in get_physical_plan(classified_df)


def test_hosts_with_few_labels_inherit_parent_reputation(spark):
    counts = {f"{host}.site{n}.org": (n % 3, 30) for n in range(12) for host in "ab"}
    counts |= {f"{host}.spam.org": (28, 30) for host in "abcde"} | {
        f"site{n}.junk": (29, 30) for n in range(25)
    }
    counts |= {
        "unlucky.site1.org": (1, 1),
        "hacked.site2.org": (190, 200),
        "reformed.spam.org": (5, 200),
    }
    counts |= {"spam.com": (30, 30)}
    expected = {
        "unlucky.site1.org": "allow",
        "hacked.site2.org": "block",
        "new.site2.org": "allow",
        "a.spam.org": "block",
        "reformed.spam.org": "allow",
        "new.spam.org": "allow",
        "unseen.org": "allow",
        "unseen.junk": "allow",
        "spam.com": "allow",
    }
    pages_df = create_df(
        spark, [(f"https://{host}/page",) for host in expected], OUTCOME_SCHEMA
    )
    classified_df = classify_urls(
        pages_df,
        create_df(
            spark,
            [*make_outcome_rows(counts), ("http://a.spam.org/", None)],
            OUTCOME_SCHEMA,
        ),
        URL_RULES,
    )
    assert dict(collect_rows(classified_df, "host", "verdict")) == expected
    rates = dict(collect_rows(classified_df, "host", "bad_rate"))
    assert (
        rates["unseen.junk"] > 0.8
        and rates["new.spam.org"] > 0.5
        and rates["unseen.org"] < 0.3
    )


def test_shrinkage_estimates_have_lower_mse_than_raw_rates(spark):
    rng = np.random.default_rng(0)
    domain_rates = rng.beta(2, 4, 40)
    host_rates = {
        f"h{n}.d{d}.com": rng.beta(30 * p, 30 * (1 - p))
        for d, p in enumerate(domain_rates)
        for n in range(8)
    }
    counts = {host: (rng.binomial(8, rate), 8) for host, rate in host_rates.items()}
    outcomes_df = create_df(
        spark, make_outcome_rows(counts), OUTCOME_SCHEMA
    ).selectExpr("split(url, '/')[2] AS host", "bad")
    hosts, estimated_rates, lower_bounds = zip(
        *collect_rows(compute_host_reputation(outcomes_df))
    )
    true_rates, raw_rates = np.array(
        [(host_rates[host], counts[host][0] / 8) for host in hosts]
    ).T
    assert np.mean((estimated_rates - true_rates) ** 2) < 0.4 * np.mean(
        (raw_rates - true_rates) ** 2
    )
    assert np.mean(lower_bounds <= true_rates) == pytest.approx(0.95, abs=0.05)


def test_lower_bound_approximates_beta_quantile(spark):
    cases = [(0.5, 10.0), (0.9, 20.0), (0.1, 50.0), (0.6, 1000.0)]
    df = create_df(
        spark, cases, pa.schema({"mean": pa.float64(), "strength": pa.float64()})
    )
    for mean, strength, bound in collect_rows(
        df, "*", beta_lower_bound(col("mean"), col("strength"), 0.95)
    ):
        samples = np.random.default_rng(0).beta(
            mean * strength, (1 - mean) * strength, 100_000
        )
        assert bound == pytest.approx(np.quantile(samples, 0.05), abs=0.035)


def test_extracts_domain_and_suffix(spark):
    expected = [
        ("a.b.example.com", "example.com", "com"),
        ("me:x@www.example.co.uk.:8080", "example.co.uk", "co.uk"),
        ("localhost", "localhost", "localhost"),
        ("192.0.2.1:80", "192.0.2.1", ""),
        ("[::1]", "[::1]", ""),
        ("", "", ""),
    ]
    hosts_df = create_df(spark, expected, pa.schema({"host": pa.string()}))
    assert_same_rows(
        collect_rows(hosts_df, "host", *extract_domain_and_suffix(col("host"))),
        expected,
    )


def test_empty_input_returns_no_verdicts(spark):
    assert (
        collect_rows(
            classify_urls(
                create_df(spark, [], OUTCOME_SCHEMA),
                create_df(spark, [], OUTCOME_SCHEMA),
            )
        )
        == []
    )


def test_query_applies_rules_before_reputation(spark, data_dir):
    rows_by_page_id = {
        row.page_id: row for row in url_verdicts(spark, data_dir).collect()
    }
    for page in read_table_rows(data_dir, "pages"):
        row, (host, path, rule, verdict) = rows_by_page_id.pop(
            page["page_id"]
        ), reference_url_verdict(page["url"])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (
            "block" if rule is None and row.bad_rate_bound > 0.5 else verdict
        )
    assert not rows_by_page_id
