"""Test boilerplate removal based on the fraction of a host's pages that contain each line."""

import re

import pytest

from ledger_audit.llm import queries
from ledger_audit.llm.boilerplate import drop_boilerplate, extract_host
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import assert_matches_sql, make_documents

# (ID, text, host, expected text). Lines on over half of a host's pages (at least two) are dropped.
PAGES = [
    (1, "Menu\nfirst\nHalf\n\nMenu", "a", "first\nHalf\n"),
    (2, " Menu\r\nHalf\nsecond\nsecond\nsecond", "a", "Half\nsecond\nsecond\nsecond"),
    (3, "Menu", "a", ""),
    (4, None, "a", None),
    (3, "Menu", "b", "Menu"),
    (6, "", "b", ""),
    (None, "twice\n\nover", None, ""),
    (None, "twice\n\nover", None, ""),
    (None, "other", None, "other"),
]


@pytest.mark.parametrize("large", [False, True])
def test_drops_boilerplate_per_host(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    docs = make_documents(spark, PAGES, "source string, expected string")
    cleaned = drop_boilerplate(docs, max_ratio=0.5, min_pages=2)
    assert cleaned.columns == [*docs.columns, "n_dropped"]
    line_counts = [
        (5, 2),
        (5, 1),
        (1, 1),
        (0, 0),
        (1, 0),
        (0, 0),
        (3, 2),
        (3, 2),
        (1, 0),
    ]
    expected = [
        (page[0], page[3], *counts, "extra") for page, counts in zip(PAGES, line_counts)
    ]
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped", "line"), expected
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_corpus"])
def test_query_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cleaned = queries.boilerplate_free_texts(spark, data_dir)
    assert_matches_sql(cleaned, queries.BOILERPLATE_FREE_TEXTS_SQL, data_dir)
    assert not cleaned.where("n_dropped > 0").isEmpty()
    assert not re.search(
        "Python|Arrow|Pandas", cleaned._jdf.queryExecution().toString()
    )


def test_drops_many_lines_from_large_pages(spark):
    pages = [
        (i, "\n".join(f"common {j}\npage {i}" for j in range(50_000)), "a")
        for i in range(3)
    ]
    cleaned = drop_boilerplate(make_documents(spark, pages, "source string"))
    expected = [(i, "\n".join([f"page {i}"] * 50_000)) for i in range(3)]
    assert_rows_equal(cleaned.select("doc_id", "text"), expected)


def test_groups_by_host_extracted_from_url(spark):
    urls = [
        "https://Example.org/a",
        "http://example.org:80/",
        "https://example.com",
        "a b",
        None,
    ]
    docs = make_documents(
        spark, [(i, f"Menu\n{i}", url) for i, url in enumerate(urls)], "url string"
    )
    cleaned = drop_boilerplate(docs, extract_host("url"), min_pages=2)
    assert_rows_equal(
        cleaned.select("text"), [("0",), ("1",), ("Menu\n2",), ("3",), ("4",)]
    )


def test_empty_table(spark):
    assert rows(drop_boilerplate(make_documents(spark, [], "source string"))) == []
