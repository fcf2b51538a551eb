"""Test URL classification by rules and host reputation.

Rules take precedence. Otherwise the verdict comes from the host's share of bad labels, shrunk
towards that of related hosts. All hosts and labels are synthetic test data.
"""

import pytest
from pyspark.sql.functions import lit

from changeloom.llm import expressions, queries
from changeloom.llm.url_reputation import Rule, classify_urls
from tests.support.compare import assert_same_rows, physical_plan, collect_rows


def pages(spark, labeled_urls):
    rows = [
        (page_id, url, is_bad) for page_id, (url, is_bad) in enumerate(labeled_urls)
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    return df.withColumns(
        {name: lit("x") for name in ("host", "rule", "pages", "prior")}
    )


def make_labeled_urls(host, num_bad, num_good, num_unlabeled=1):
    labels = [True] * num_bad + [False] * num_good + [None] * num_unlabeled
    return [(f"http://{host}/", label) for label in labels]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.COM/en/a?q=/fr/#x",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.example.com/en/",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "allow"),
        ("x://net/es/1://b.com/", "net", "/es/1://b.com/", "net/es/", "block"),
        ("http://ÉA.net/fr/\n1", "Éa.net", "/fr/\n1", "net/fr/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("http://tie.org/", "tie.org", "/", "tie.org/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (f"http://{'a.' * 100_000}org/", f"{'a.' * 100_000}org", "/", None, "allow"),
    ]
    rules = [*queries.URL_RULES, Rule("allow", "tie.org"), Rule("block", "tie.org")]
    classified_df = classify_urls(
        pages(spark, [(case[0], None) for case in cases]), rules
    )
    columns = ("page_id", "host", "path", "rule", "verdict")
    expected = [
        dict(zip(columns, (page_id, *case[1:]))) for page_id, case in enumerate(cases)
    ]
    assert_same_rows(collect_rows(classified_df), expected)


@pytest.mark.parametrize("rows_per_salt", [100_000, 3])
def test_domain_prior_dominates_only_for_hosts_with_few_labels(
    spark, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(expressions, "_ROWS_PER_SALT", rows_per_salt)
    urls = (
        make_labeled_urls("new.spam.co.uk", 0, 0)
        + make_labeled_urls("unlucky.fine0.co.uk", 1, 0)
        + make_labeled_urls("10.0.0.1", 0, 9)
    )
    urls += make_labeled_urls("hijacked.fine1.co.uk:8080", 190, 10) + make_labeled_urls(
        "stranger.example", 0, 0
    )
    for host_index in range(12):
        urls += make_labeled_urls(f"h{host_index}.spam.co.uk", 19, 1)
        for domain_index in range(6):
            urls += make_labeled_urls(f"h{host_index}.fine{domain_index}.co.uk", 2, 38)
    actual = collect_rows(classify_urls(pages(spark, urls)))
    assert len(actual) == len(urls)
    rows_by_host = {row["host"]: row for row in actual}
    blocked_hosts = {
        host for host, row in rows_by_host.items() if row["verdict"] == "block"
    }
    assert blocked_hosts == {
        host for host in rows_by_host if "spam" in host or "hijacked" in host
    }
    assert 0.05 < rows_by_host["unlucky.fine0.co.uk"]["bad_share"] < 0.4
    base_rate = sum(label is True for _, label in urls) / sum(
        label is not None for _, label in urls
    )
    assert rows_by_host["stranger.example"]["bad_share"] == pytest.approx(
        base_rate, abs=0.001
    )
    assert all(0 <= row["lower_bound"] <= row["bad_share"] < 1 for row in actual)


def test_classify_urls_handles_duplicates_null_ids_and_empty_input(spark):
    df = pages(spark, make_labeled_urls("a.org", 0, 1, 0)).withColumn(
        "page_id", lit(None).cast("long")
    )
    assert [row.verdict for row in classify_urls(df.union(df)).collect()] == [
        "allow"
    ] * 2
    assert classify_urls(pages(spark, [])).count() == 0


def test_url_verdicts_query_covers_every_page_without_python_udfs(spark, sample_dir):
    classified_df = queries.url_verdicts(spark, sample_dir)
    assert "Python" not in physical_plan(classified_df)
    page_ids_df = queries.read_table(spark, sample_dir, "pages").select("page_id")
    assert_same_rows(collect_rows(classified_df), collect_rows(page_ids_df))
