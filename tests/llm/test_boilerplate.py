"""Tests for removing boilerplate lines repeated across a site's pages."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col

from ebbflow.llm.boilerplate import drop_boilerplate
from ebbflow.llm.url_filter import extract_host
from tests.comparing import to_multiset
from tests.llm.corpus import documents, with_clashing_columns


def test_drops_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    menu_page_counts = {
        "http://a.example": 6,
        "https://B.example": 5,
        "http://c.example": 1,
    }
    rows = [
        (
            10 * site + page,
            f"menu\nbody {page}" if page < count else f"body {page}",
            f"{url}/{page}",
        )
        for site, (url, count) in enumerate(menu_page_counts.items())
        for page in range(10)
    ]
    cleaned = drop_boilerplate(
        documents(spark, rows, "url string"), extract_host("url"), max_ratio=0.5
    )
    assert to_multiset(cleaned) == Counter(
        (id_, f"body {id_}" if id_ < 10 else text, url) for id_, text, url in rows
    )


def test_handles_edge_cases_and_extra_columns(spark):
    long_text = "\n".join(f"line {number}" for number in range(30_000))
    cases = [
        ((1, "menu\n\nown\n menu\r", None), "\nown", 2),
        ((2, "menu", None), "", 1),
        ((2, "menu", None), "", 1),
        ((2, "other\n\nmenu", None), "other\n", 1),
        ((None, "menu\n\nnameless", None), "\nnameless", 1),
        ((3, None, None), None, 0),
        ((4, "", None), "", 0),
        ((5, f"{long_text}\nmenu", None), long_text, 1),
        ((6, "echo\necho\necho\necho", None), "echo\necho\necho\necho", 0),
        ((7, "menu\nsmall", "small"), "menu\nsmall", 0),
        ((8, "menu\nsite", "small"), "menu\nsite", 0),
    ]
    docs = with_clashing_columns(
        documents(spark, [row for row, *_ in cases], "source string")
    )
    cleaned = drop_boilerplate(
        docs, col("source"), max_ratio=0.2, count_as="lines_dropped"
    )
    extra_values = docs.first()[3:]
    assert cleaned.columns == [*docs.columns, "lines_dropped"]
    assert to_multiset(cleaned) == Counter(
        (row[0], text, row[2], *extra_values, dropped) for row, text, dropped in cases
    )


def test_handles_empty_input(spark):
    assert drop_boilerplate(
        documents(spark, [], "source string"), col("source")
    ).isEmpty()
