"""Tests for the jobs that maintain stored tables: output, untouched partitions and idempotency."""

from __future__ import annotations

import shutil
from datetime import date

import pytest

from ebbflow.definitions import render_definition
from ebbflow.jobs import order_headers, state_history
from ebbflow.lifecycle.movements import compute_state_intervals
from ebbflow.period import Period
from ebbflow.plans.sales import to_sales, read_sales
from ebbflow.sources.folders import ScratchSpace
from ebbflow.sources.tables import Table
from tests.comparing import assert_matches_sql, to_multiset, list_partition_files
from tests.rows import make_source_df, header, line


def assert_contains_months(
    table: Table, source_dir: str, first_month: str, last_month: str
) -> None:
    sql = f"{render_definition('customer_classification')} WHERE analysis_month BETWEEN '{first_month}' AND '{last_month}'"
    assert assert_matches_sql(table.read(), sql, source_dir) > 0


@pytest.mark.parametrize("sequence", [(0, 1), (1, 0, 1)])
def test_upsert_keeps_latest_header_regardless_of_batch_order(
    spark, tmp_path, sequence
):
    batches = [
        [
            header(
                1, "2022-01-01", "a", order_status="OPEN", fulfilled_product_ids="z"
            ),
            header(-7_000_000, "2022-01-01", "b", order_status="OPEN"),
        ],
        [
            header(
                1, "2022-01-01", "a", order_status="CANCELLED", loaded_at="2022-01-02"
            ),
            header(
                -7_000_000,
                "2022-01-01",
                "b",
                order_status=None,
                fulfilled_product_ids="",
            ),
            header(3, "2022-01-01", None),
        ],
    ]
    table = order_headers.current_orders_table(spark, str(tmp_path))
    for batch_index in sequence:
        order_headers.upsert_orders(
            make_source_df(spark, "order_headers", batches[batch_index]), table
        )
    assert to_multiset(
        table.read().select("order_id", "order_status", "fulfilled_product_ids")
    ) == {
        (1, "CANCELLED", None): 1,
        (-7_000_000, None, ""): 1,
        (3, "FULFILLED", None): 1,
    }


def test_incremental_history_merge_matches_full_rebuild(spark, messy_dir, tmp_path):
    sales_df = read_sales(spark, messy_dir)
    table = state_history.history_table(spark, str(tmp_path))
    state_history.rebuild(sales_df, Period(date(2022, 1, 1), date(2023, 12, 1)), table)
    closed_partitions = {
        month: files
        for month, files in list_partition_files(table).items()
        if month < "2023-12-01"
    }
    for month in (1, 2, 2):
        period = Period(date(2022, 1, 1), date(2024, month, 1))
        state_history.merge_month(sales_df, period, table)
        assert to_multiset(table.read()) == to_multiset(
            compute_state_intervals(sales_df, period)
        )
    assert closed_partitions.items() <= list_partition_files(table).items()


@pytest.mark.parametrize("month", [2, 5])
def test_history_merge_rejects_out_of_order_months(spark, tmp_path, month):
    sales_df = to_sales(make_source_df(spark, "order_lines", [line("a", "2022-01-10")]))
    table = state_history.history_table(spark, str(tmp_path))
    state_history.rebuild(sales_df, Period(date(2022, 1, 1), date(2022, 3, 1)), table)
    with pytest.raises(ValueError, match="ends in 2022-03"):
        state_history.merge_month(
            sales_df, Period(date(2022, 1, 1), date(2022, month, 1)), table
        )
