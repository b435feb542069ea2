"""Tests for URL filtering. The URLs and allow/block lists are synthetic."""

import pytest

from tablewright.llm.url_filter import classify_urls
from tests.llm.documents import sort_rows
from tests.support import make_frame, collect_sorted_rows

PAGES = "page_id long, url string, host string, verdict int"
LIST = "host string, path string, verdict string"
ENTRIES = [
    ("com", "/", "allow"),
    ("Example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("example.org", "/page", "block"),
    ("example.net", "/", "allow"),
    ("example.net", "/", "block"),
    ("a.test", "/", "allow"),
    ("test", "/a/", "block"),
    (None, "/", "block"),
    ("", "", "block"),
]
CASES = [
    (
        "https://EXAMPLE.com/en/x?a=/b#c",
        "example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    (
        "https://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com/en", "example.com", "/en", "com/", "allow"),
    ("https://example.com?/en/", "example.com", "", None, "unlisted"),
    ("https://example.com:80/en/", "example.com:80", "/en/", None, "unlisted"),
    (
        "x://É.example.org/page#top",
        "É.example.org",
        "/page",
        "example.org/page",
        "block",
    ),
    ("x://example.org/pages", "example.org", "/pages", None, "unlisted"),
    ("x://example.net//y://com/", "example.net", "//y://com/", "example.net/", "block"),
    ("x://a.test/a/", "a.test", "/a/", "a.test/", "allow"),
    (
        "x://" + "a." * 5000 + "com" + "/b" * 5000,
        "a." * 5000 + "com",
        "/b" * 5000,
        "com/",
        "allow",
    ),
    ("example.com/en/", "", "", None, "unlisted"),
    ("", "", "", None, "unlisted"),
    (None, "", "", None, "unlisted"),
]


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_classifies_each_row_by_longest_matching_entry(request, session):
    spark = request.getfixturevalue(session)
    rows = [(page_id, *case) for case in CASES for page_id in (1, 1, None)]
    pages_df = make_frame(
        spark, PAGES, [(page_id, url, "other", 0) for page_id, url, *_ in rows]
    )
    classified_df = classify_urls(
        pages_df, make_frame(spark, LIST, ENTRIES), unlisted="unlisted"
    )
    assert collect_sorted_rows(classified_df) == sort_rows(
        (page_id, *expected) for page_id, _, *expected in rows
    )


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    blocklist_df = spark.range(0, 6000, 3).selectExpr(
        "'s' || id || '.test' AS host", "'/p' AS path", "'block' AS verdict"
    )
    pages_df = spark.range(6000).selectExpr(
        "id AS page_id", "'http://s' || id || '.test/p' AS url"
    )
    blocked_df = (
        classify_urls(pages_df, blocklist_df, bits_per_key=1)
        .filter("verdict = 'block'")
        .select("page_id")
    )
    assert collect_sorted_rows(blocked_df) == list(zip(range(0, 6000, 3)))


def test_handles_empty_pages_or_empty_url_list(frame):
    assert (
        collect_sorted_rows(classify_urls(frame(PAGES, []), frame(LIST, ENTRIES))) == []
    )
    pages_df = frame(PAGES, [(1, "x://com/", None, None)])
    assert collect_sorted_rows(classify_urls(pages_df, frame(LIST, []))) == [
        (1, "com", "/", None, "allow")
    ]
