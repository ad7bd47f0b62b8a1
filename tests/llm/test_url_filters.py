"""URL rules and host reputation. All hosts are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from statcube.llm import queries
from statcube.llm.reference_sql import URL_RULES_SQL
from statcube.llm.url_filters import fit_reputation, classify_urls
from tests.llm.support import run_sql
from tests.support.compare import assert_same_rows

# (bad, good) page counts per host.
HOST_COUNTS = {
    "a.spam.co.uk": (40, 1),
    **{f"mirror{i}.spam.co.uk": (9, 0) for i in range(30)},
    "honest.spam.co.uk": (1, 60),
    "news.co.uk": (3, 200),
    "unlucky.fine.org": (1, 0),
    "www.fine.org": (2, 90),
    "10.0.0.1": (50, 0),
}


def make_outcomes_df(spark, host_counts: dict):
    rows = [
        (f"https://{host}/{page}", page < bad_count)
        for host, (bad_count, good_count) in host_counts.items()
        for page in range(bad_count + good_count)
    ]
    invalid_rows = [(None, True), ("no scheme", True), ("https://www.fine.org/", None)]
    return spark.createDataFrame(rows + invalid_rows, "url string, bad boolean")


def test_url_rules_match_reference_sql_without_python_udfs(spark, corpus_dir):
    columns, expected = run_sql(corpus_dir, URL_RULES_SQL)
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    assert_same_rows(verdicts_df.select(columns), expected)
    for row in verdicts_df.collect():
        assert row.verdict in (
            [queries.URL_RULES[row.rule]] if row.rule else ["allow", "block"]
        )
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("large", [False, True])
def test_reputation_propagates_from_domains_to_hosts(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    expected = {
        "http://ann@A.spam.co.uk.:8080/": "block",
        "http://unseen.spam.co.uk/": "block",
        "http://a.spam.co.uk/excused/1": "allow",
        "http://honest.spam.co.uk/": "allow",
        "http://unseen.co.uk/": "allow",
        "http://unlucky.fine.org/": "allow",
        "http://10.0.0.1/": "block",
        "http://99.0.0.1/": "allow",
        None: "allow",
    }
    df = spark.createDataFrame([(url,) for url in expected] * 2, "url string")
    df = df.withColumns(
        {name: F.lit(7) for name in ("name", "page", "verdict", "bad_share")}
    )
    reputation = fit_reputation(make_outcomes_df(spark, HOST_COUNTS))
    classified_df = classify_urls(df, reputation, {"spam.co.uk/excused/": "allow"})
    expected_rows = [(*url_verdict, 7, 7) for url_verdict in expected.items()] * 2
    assert_same_rows(
        classified_df.select("url", "verdict", "name", "page"), expected_rows
    )


def test_posterior_matches_manual_calculation(spark):
    reputation = fit_reputation(
        make_outcomes_df(spark, {"a.x.org": (8, 2), "b.x.org": (3, 17)})
    )
    domain_weight, host_weight = (
        reputation.levels[level].prior_pages for level in ("domain", "host")
    )
    sibling_weight = 10 * (host_weight + 1) / (host_weight + 10)
    prior = (0.5 * domain_weight + 0.8 * sibling_weight) / (
        domain_weight + sibling_weight
    )
    alpha = host_weight * prior + 3
    beta = host_weight * (1 - prior) + 17
    mean = alpha / (alpha + beta)
    stddev = (alpha * beta / (alpha + beta) ** 2 / (alpha + beta + 1)) ** 0.5
    row = classify_urls(spark.sql("SELECT 'http://b.x.org' AS url"), reputation).first()
    assert (row.bad_share, row.bad_share_bound) == pytest.approx(
        (mean, mean - 1.645 * stddev)
    )


@pytest.mark.parametrize("weight", [4, 30])
def test_fit_reputation_recovers_prior_weight(spark, weight):
    rng = random.Random(0)
    bad_counts = [
        rng.binomialvariate(40, rng.betavariate(0.3 * weight, 0.7 * weight))
        for _ in range(400)
    ]
    host_counts = {
        f"h{i}.example.org": (count, 40 - count) for i, count in enumerate(bad_counts)
    }
    fitted_weight = (
        fit_reputation(make_outcomes_df(spark, host_counts)).levels["host"].prior_pages
    )
    assert fitted_weight == pytest.approx(weight, rel=0.3)
