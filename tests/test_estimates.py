"""Tests comparing estimates with exact results, on edge-case rows and on data that exceeds sketch capacity."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from ebbflow.definitions import render_definition
from ebbflow.estimates import customers, distributions, queries
from ebbflow.sources.folders import ScratchSpace
from tests.comparing import run_sql


@pytest.fixture(params=["messy_dir", "medium_dir"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_overlaps(estimates_df, customers_by_store: dict[str, set]) -> None:
    estimates_by_pair = {
        (row.store_a, row.store_b): row for row in estimates_df.collect()
    }
    assert sorted(estimates_by_pair) == list(
        combinations(sorted(customers_by_store), 2)
    )
    for (store_a, store_b), row in estimates_by_pair.items():
        union_size = len(customers_by_store[store_a] | customers_by_store[store_b])
        intersection_size = len(
            customers_by_store[store_a] & customers_by_store[store_b]
        )
        assert abs(row.union_estimate - union_size) <= max(0.05 * union_size, 2)
        assert abs(row.shared_estimate - intersection_size) <= max(0.02 * union_size, 2)
        assert 0 <= row.shared_estimate <= row.union_estimate


def test_rolling_customer_counts_are_within_five_percent(spark, source_dir):
    sql = f"""
        SELECT analysis_month, if(grouping(brand_name) = 0, 'brand', 'all'), brand_name, count(DISTINCT customer_cpf)
        FROM ({render_definition("slices")}) WHERE age < 24 GROUP BY analysis_month, ROLLUP (brand_name)"""
    exact = {row[:3]: row[3] for row in run_sql(sql, source_dir)}
    estimated = {
        row[:3]: row[3]
        for row in queries.approx_rolling_customers(spark, source_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)
    assert min(estimated.values()) >= 1


def test_spend_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, source_dir
):
    sql = f"""
        SELECT analysis_month, lifecycle_overall, list(window_revenue ORDER BY window_revenue)
        FROM ({render_definition("overall_states")}) GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in run_sql(sql, source_dir)}
    rows = queries.approx_spend_quantiles(spark, source_dir).collect()
    assert {row[:2]: row.customers for row in rows} == {
        group: len(spends) for group, spends in exact.items()
    }
    for row in rows:
        for quantile, spend in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lower_rank = bisect_left(exact[row[:2]], spend)
            upper_rank = bisect_right(exact[row[:2]], spend)
            assert lower_rank < upper_rank
            assert (
                upper_rank >= (quantile - 0.01) * row.customers
                and lower_rank <= (quantile + 0.01) * row.customers
            )


def test_store_overlap_covers_every_pair(spark, source_dir):
    sql = f"SELECT store_name, list(customer_cpf) FROM ({render_definition('sales')}) GROUP BY ALL"
    customers_by_store = {
        store: set(tax_ids)
        for store, tax_ids in run_sql(sql, source_dir)
        if store is not None
    }
    assert_overlaps(queries.approx_store_overlap(spark, source_dir), customers_by_store)


def test_store_overlap_stays_within_error_bounds_beyond_sketch_capacity(spark):
    id_ranges = {
        "all": (0, 400_000),
        "most": (20_000, 400_000),
        "half": (0, 200_000),
        "few": (399_990, 400_010),
    }
    sql = " UNION ALL ".join(
        f"SELECT '{store}', string(id) FROM range{id_range}"
        for store, id_range in id_ranges.items()
    )
    estimates_df = customers.estimate_store_overlap(
        spark.sql(sql).toDF("store", "customer_cpf"), ScratchSpace(spark)
    )
    assert_overlaps(
        estimates_df,
        {store: set(range(*id_range)) for store, id_range in id_ranges.items()},
    )


def test_heavy_hitter_tax_ids_match_frequency_threshold(spark, source_dir):
    sql = """
        SELECT year(order_date), customer_cpf, count(*), sum(count(*)) OVER (PARTITION BY year(order_date))
        FROM order_lines WHERE order_date IS NOT NULL AND customer_cpf IS NOT NULL GROUP BY 1, 2"""
    heavy_hitters = {
        row[:2]: row
        for row in queries.approx_heavy_tax_ids(spark, source_dir).collect()
    }
    for year, tax_id, row_count, year_total in run_sql(sql, source_dir):
        if row := heavy_hitters.pop((year, tax_id), None):
            assert (
                row_count >= 0.004 * year_total
                and abs(row.rows_estimate - row_count) <= 0.001 * year_total
            )
            assert (row.year_rows, row.is_placeholder) == (
                year_total,
                tax_id in ("-2", "-1", "0"),
            )
        else:
            assert 200 * row_count < year_total
    assert not heavy_hitters


def test_detects_heavy_hitter_tax_ids_beyond_sketch_capacity(spark):
    tax_id_expr = """CASE
        WHEN id % 200 = 0 THEN 'just' WHEN id % 400 = 1 THEN 'light' WHEN id % 3 = 0 THEN '-1' ELSE string(id)
    END"""
    lines_df = spark.range(0, 600_000, 1, 6).selectExpr(
        "DATE '2024-05-05' AS order_date", f"{tax_id_expr} AS customer_cpf"
    )
    heavy_hitters = {
        row.customer_cpf: row.rows_estimate
        for row in distributions.find_frequent_tax_ids(lines_df).collect()
    }
    assert heavy_hitters == pytest.approx({"just": 3_000, "-1": 198_500}, abs=600)
