"""All URLs in these tests are synthetic."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from airloom.llm.host_reputation import (
    beta_lower_bound,
    host_reputations,
    classify_urls,
)
from airloom.llm.jobs import URL_RULES
from airloom.llm.labels import page_outcomes
from airloom.llm.tables import SCHEMAS
from tests.llm.corpus import (
    collect_multiset,
    make_documents,
    no_python_in_plans,
    make_pages,
    prose,
)
from tests.support import frame, collect_sorted_rows


def make_outcomes(spark, counts, *extra_rows):
    """Build a page outcomes DataFrame from per-host (bad, good) page counts and any extra rows."""
    rows = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n_good) in counts.items()
        for i in range(n_bad + n_good)
    ]
    return frame(spark, [*rows, *extra_rows], "url string, bad boolean")


def make_host_pages(spark, hosts):
    return make_pages(
        spark, [(i, f"https://{host}/p", None) for i, host in enumerate(hosts)]
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://example.com/de/://net/#": (
            "example.com",
            "/de/://net/",
            "example.com/de/",
            "block",
        ),
        "://Ä.org/fr/\nx": ("Ä.org", "/fr/\nx", "org/fr/", "allow"),
        "http://internet/"
        + "a" * 50_000: ("internet", "/" + "a" * 50_000, None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for url in cases for page_id in (7, 7, None)]
    with no_python_in_plans(spark):
        classified_df = classify_urls(
            make_pages(spark, rows), make_outcomes(spark, {}), URL_RULES
        )
        actual = collect_multiset(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        )
    assert actual == Counter((page_id, *cases[url]) for page_id, url, _ in rows)


def test_hosts_inherit_domain_reputation_until_they_have_enough_labels(spark):
    counts = {f"h{i}.good{d}.test": (1, 29) for d in range(6) for i in range(4)}
    counts |= {f"h{i}.spam.test": (28, 2) for i in range(8)}
    counts |= {"unlucky.good0.test": (1, 0), "hacked.good1.test": (57, 3)}
    counts |= {"honest.spam.test": (0, 60)}
    expected = {
        "new.good0.test": "allow",
        "unlucky.good0.test": "allow",
        "hacked.good1.test": "block",
        "user@hacked.good1.test.:8080": "block",
        "h0.spam.test": "block",
        "honest.spam.test": "allow",
        "stranger.example": "allow",
    }
    outcomes_df = make_outcomes(
        spark, counts, ("http://h0.spam.test/", None), (None, True)
    )
    classified_rows = classify_urls(
        make_host_pages(spark, [*expected, "new.spam.test"]), outcomes_df
    ).collect()
    assert {
        row.host: row.verdict for row in classified_rows if row.host in expected
    } == expected
    rates = {row.host: row.bad_rate for row in classified_rows}
    assert rates["new.good0.test"] < 0.1 < 0.7 < rates["new.spam.test"]
    assert all(0 <= row.bad_rate_low < row.bad_rate < 1 for row in classified_rows)


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(6)
    true_rates = {}
    counts = {}
    for domain, mean in enumerate(rng.beta(2, 4, 30)):
        for host, rate in enumerate(rng.beta(20 * mean, 20 * (1 - mean), 20)):
            n_bad = int(rng.binomial(n := int(rng.integers(1, 20)), rate))
            site = f"h{host}.d{domain}.test"
            true_rates[site], counts[site] = rate, (n_bad, n - n_bad)
    sites = host_reputations(
        make_host_pages(spark, []), make_outcomes(spark, counts)
    ).collect()
    shrunk_mse = np.mean([(row.bad_rate - true_rates[row.site]) ** 2 for row in sites])
    raw_mse = np.mean(
        [(row.n_bad / row.n_labelled - true_rates[row.site]) ** 2 for row in sites]
    )
    assert shrunk_mse < raw_mse / 3
    assert (
        0.92
        < np.mean([row.bad_rate_low <= true_rates[row.site] for row in sites])
        < 0.98
    )


def test_extracts_domain_and_suffix(spark):
    expected = [
        ("10.0.0.1", "10.0.0.1", ""),
        ("a.b.example.co.uk", "example.co.uk", "co.uk"),
        ("intranet", "intranet", "intranet"),
        ("www.example.org", "example.org", "org"),
    ]
    sites_df = host_reputations(
        make_host_pages(spark, [row[0] for row in expected]), make_outcomes(spark, {})
    )
    assert collect_sorted_rows(sites_df, "site", "domain", "suffix") == expected


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [
        (a, b)
        for a in (0.1, 1.0, 2.5, 30.0, 900.0)
        for b in (0.1, 0.6, 1.0, 8.0, 400.0)
    ]
    bounds_df = frame(spark, shapes, "a double, b double").select(
        beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    )
    rng = np.random.default_rng(7)
    grid = (np.arange(200_000) + 0.5) / 200_000
    for (a, b), (bound,) in zip(shapes, bounds_df.collect(), strict=True):
        if min(a, b) < 1:
            assert 0 <= bound <= np.quantile(rng.beta(a, b, 200_000), 0.05) + 0.01
        else:
            log_density = (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid)
            cumulative_mass = np.exp(log_density - log_density.max()).cumsum()
            assert (
                abs(
                    bound
                    - grid[cumulative_mass.searchsorted(0.05 * cumulative_mass[-1])]
                )
                <= 0.01
            )


def test_page_inherits_label_of_contained_document(spark):
    texts = [
        "Hi\nsalt & pepper, to taste",
        "a rude remark at length",
        "unlabelled",
        "",
        None,
    ]
    label_rows = [(0, 1, 0), (1, 1, 1), (2, None, 0), (3, 0, 0), (4, 0, 0)]
    labels_df = frame(spark, label_rows, SCHEMAS["labels"])
    htmls = [
        f"<script>{'x' * 99}</script><p>Hi<p>salt &amp; <b>pepper</b>, to taste</p>",
        "<li>menu</li><div>a rude\n remark at length</div>",
        *("<p>unlabelled", "<p>", None),
    ]
    pages_df = make_pages(
        spark, [(None, f"u{i}", html) for i, html in enumerate(htmls)]
    )
    outcomes_df = page_outcomes(
        pages_df, make_documents(spark, enumerate(texts)), labels_df
    )
    assert collect_sorted_rows(outcomes_df) == [("u0", False), ("u1", True)]


def test_long_boilerplate_does_not_affect_page_label(spark):
    notice = " ".join(prose(1, 80).split())
    texts = [
        "buy pills\ncheap now",
        "win cash\nclick here",
        notice,
        "Yes",
        f"{notice}\nyou fool",
    ]
    label_rows = [(0, 0, 0), (1, 0, 0), (2, 1, 0), (3, 0, 0), (4, 1, 1)]
    cases = {
        "http://a.test/0": (f"<p>buy pills<p>cheap now<div>{notice}</div>", True),
        "http://a.test/1": (f"<p>win cash<p>click here<div>{notice}</div>", True),
        "http://a.test/2": (f"<p>Yes<p>nobody has rated this<div>{notice}</div>", None),
        "http://b.test/": (
            f"<article><p>win cash<p>click here</article><footer>{notice}",
            True,
        ),
        "http://c.test/": (f"<article><p>{notice}<p>you fool</article>", True),
        "http://d.test/": (f"<article><p>{notice}</article>", False),
    }
    pages_df = make_pages(
        spark, [(None, url, html) for url, (html, _) in cases.items()]
    )
    docs_df = make_documents(spark, enumerate(texts))
    labels_df = frame(spark, label_rows, SCHEMAS["labels"])
    expected = [
        (url, is_bad) for url, (_, is_bad) in cases.items() if is_bad is not None
    ]
    assert collect_sorted_rows(page_outcomes(pages_df, docs_df, labels_df)) == expected


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(
        make_host_pages(spark, []), make_outcomes(spark, {}), URL_RULES
    ).isEmpty()
