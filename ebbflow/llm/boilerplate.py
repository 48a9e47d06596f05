"""Remove boilerplate lines repeated across a site's pages, such as menus, banners and footers.

Lines are counted by hash with map-side partial aggregation, so large sites and common lines do not
cause skew. Each text is joined only to the indices of its dropped lines, on a per-page join key.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ebbflow.operators.joins import lookup_join
from ebbflow.sources.folders import ScratchSpace

MAX_RATIO = 0.01
MIN_PAGES = 3


def find_boilerplate_lines(
    docs: DataFrame,
    site: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return the ``site`` and hash (``line``) of lines that appear on more than ``max_ratio`` of a site's pages.

    A line must also appear on at least ``min_pages`` pages; otherwise every line of a small site
    would be flagged as boilerplate.
    """
    pages = docs.select(site.alias("site"), "text")
    site_totals = pages.groupBy("site").agg(count("*").alias("site_pages"))
    repeated_lines = (
        pages.select(
            "site",
            explode_outer(array_distinct(_hash_lines(col("text")))).alias("line"),
        )
        .where("line IS NOT NULL")
        .groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    with_totals = lookup_join(
        repeated_lines, site_totals, ["site"], "inner", nulls_match=True
    )
    return with_totals.where(col("pages") / col("site_pages") > max_ratio)


def drop_boilerplate(
    docs: DataFrame,
    site: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines flagged by :func:`find_boilerplate_lines` from ``text``, preserving all rows and columns.

    Lines are split on line feeds and trimmed for comparison. Blank lines and lines exactly at
    ``max_ratio`` are kept. A line is counted once per page, but all of its occurrences are removed.
    Every row counts as a page, including duplicates and rows with a null ``doc_id`` or text. Rows
    with a null site are grouped as one site. Null text stays null, and text containing only
    boilerplate becomes empty. Empty input returns an empty DataFrame. ``count_as`` names an optional
    output column for the number of lines removed.
    """
    boilerplate_keys = find_boilerplate_lines(docs, site, max_ratio, min_pages).select(
        "site", "line"
    )
    # Materialize the lines so Spark knows their size and broadcasts them only if they are small enough.
    boilerplate = ScratchSpace(docs.sparkSession).keep(
        boilerplate_keys.hint("rebalance")
    )

    page_key = struct("doc_id", xxhash64(site, lit(0), "text").alias("content"))
    pages = docs.select(
        struct("*").alias("row"), site.alias("site"), page_key.alias("page")
    )
    lines = pages.select(
        "page",
        "site",
        posexplode_outer(_hash_lines(col("row.text"))).alias("number", "line"),
    )
    dropped_indices = (
        lookup_join(
            lines.where("line IS NOT NULL"),
            boilerplate,
            ["site", "line"],
            "left_semi",
            nulls_match=True,
        )
        .groupBy("page")
        .agg(collect_set("number").alias("dropped"))
    )

    # array_except takes one pass, whereas a filter lambda would scan the dropped indices for every line.
    joined = lookup_join(pages.drop("site"), dropped_indices, ["page"]).withColumn(
        "lines", split("row.text", "\n")
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    row = col("row").withField("text", coalesce(cleaned_text, "row.text"))
    if count_as:
        row = row.withField(count_as, coalesce(array_size("dropped"), lit(0)))
    return joined.select(row.alias("row")).select("row.*")


def _hash_lines(text: Column) -> Column:
    """Return an array with the hash of each trimmed line, or null for blank lines."""
    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")))
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))
