"""Tests for reconciling order lines with order headers when line IDs are skewed."""

from __future__ import annotations

from functools import partial

from ebbflow.audits import orders
from tests.comparing import to_multiset
from tests.rows import make_source_df, header, line


def test_hot_key_partial_counts_merge_without_double_counting_orders(
    spark, monkeypatch
):
    monkeypatch.setattr(orders, "hot_keys", partial(orders.hot_keys, rows_per_task=3))
    lines = [
        line(line_id, "2023-01-01") for line_id in ("shared", "matched", "unlisted")
    ] * 10
    headers = [header(i % 7, "2023-01-01", "shared;unbilled") for i in range(20)]
    headers += [header(99, "2023-01-01", "matched")] * 5
    lines_df = make_source_df(spark, "order_lines", lines)
    headers_df = make_source_df(spark, "order_headers", headers)
    assert to_multiset(
        orders.reconcile_lines(lines_df.repartition(4), headers_df.repartition(4))
    ) == {
        ("shared", "several_orders", 10, 7): 1,
        ("unlisted", "no_order", 10, 0): 1,
        ("unbilled", "no_line", 0, 7): 1,
    }
