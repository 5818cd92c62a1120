"""Tests for URL rule matching and the propagation of block verdicts through redirects and canonical links."""

from collections import Counter

import pytest

from duskwatt.llm.queries import URL_RULES
from duskwatt.llm.url_filter import RULE_SCHEMA, classify_urls
from duskwatt.sources.tables import create_local_dataframe
from tests.llm.texts import projected_row_counts

BLOCKED_URL = "https://example.com/de/bad"


@pytest.fixture
def rules(spark):
    conflicting_rules = [("tie.test", "/", "block"), ("tie.test", "/", "allow")]
    return create_local_dataframe(spark, [*URL_RULES, *conflicting_rules], RULE_SCHEMA)


def canonical(url):
    return f'<head><LINK href="{url}" rel="Canonical"></head>'


def test_longest_matching_rule_takes_precedence(pages_of, rules):
    cases = [
        (
            "https://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?next=/es/", "example.org", "", None, "allow"),
        ("x://com/de/a://b", "com", "/de/a://b", "com/de/", "block"),
        ("http://Éxample.net#/de/", "Éxample.net", "", None, "allow"),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "allow"),
        (
            f"http://{'a.' * 20_000}com/de/",
            f"{'a.' * 20_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    verdicts_df = classify_urls(
        pages_of([(page_id, case[0], None) for page_id, case in cases_with_ids]), rules
    )
    actual = projected_row_counts(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert actual == Counter((page_id, *case[1:]) for page_id, case in cases_with_ids)


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, pages_of, rules):
    pages = [
        (1, "https://mirror.test/a", canonical(BLOCKED_URL)),
        (
            2,
            "https://mirror.test/dir/b",
            "<meta http-equiv=Refresh content='0; URL=../a'>",
        ),
        (3, "http://www.mirror.test:80/a?utm_source=feed#top", None),
        (4, "https://example.com/fr/fine", canonical(BLOCKED_URL)),
        (5, "https://hop.test/0", None),
        (
            6,
            "https://mirror.test/a?page=2",
            f"<!-- {canonical(BLOCKED_URL)} --><a href='{BLOCKED_URL}'>canonical</a>",
        ),
        (7, "https://loop.test/x", canonical("/y")),
        (8, "https://loop.test/y", canonical("/x")),
        (9, None, canonical(BLOCKED_URL)),
        (10, "https://odd.test/", canonical("http://[broken")),
    ]
    redirect_rows = [
        (f"https://hop.test/{n}", f"https://hop.test/{n + 1}") for n in range(300)
    ]
    redirect_rows += [
        ("https://hop.test/300", "https://mirror.test/dir/b"),
        (None, BLOCKED_URL),
        ("https://odd.test/", None),
    ]
    redirects_df = create_local_dataframe(
        spark, redirect_rows, "url string, location string"
    ).repartition(4)
    verdicts_df = classify_urls(pages_of(pages), rules, redirects_df)
    expected = {(n, "block", BLOCKED_URL) for n in (1, 2, 3, 5)} | {
        (n, "allow", None) for n in (4, 6, 7, 8, 9, 10)
    }
    assert (
        set(projected_row_counts(verdicts_df, "page_id", "verdict", "blocked_by"))
        == expected
    )


def test_handles_skew_from_shared_canonical_url(pages_of, rules):
    pages = [
        (n, f"https://site.test/{n}", canonical(BLOCKED_URL) if n % 3 == 0 else "")
        for n in range(6000)
    ]
    assert projected_row_counts(classify_urls(pages_of(pages), rules), "verdict") == {
        ("block",): 2000,
        ("allow",): 4000,
    }
