"""Backtest the models against simple baselines, and check for data leakage and dependence on row order."""

from __future__ import annotations

from collections.abc import Callable
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, collect_set, to_date

from ebbflow.definitions import render_definition
from ebbflow.models import queries, recommendations
from ebbflow.models.outlook import CustomerForecast
from ebbflow.models.queries import BACKTEST_CUTOFF
from ebbflow.models.recommendations import recommend_categories
from ebbflow.models.segments import FEATURES, segment_customers
from ebbflow.models.uplift import UpliftModel
from ebbflow.period import REPORTING_PERIOD
from ebbflow.plans.sales import to_sales, read_sales
from ebbflow.sources.folders import ScratchSpace
from ebbflow.sources.warehouse import read_source
from tests.comparing import assert_matches_sql, to_multiset, run_sql
from tests.rows import make_source_df, line, make_send

SALES = f"(SELECT *, order_date > '2025-06-30' AS later FROM ({render_definition('sales')}) WHERE year(order_date) <= 2025)"
ACTIVE = f"FROM {SALES} GROUP BY customer_cpf HAVING bool_or(order_date >= '2023-07-01' AND NOT later)"


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_repeat_purchase_model_beats_recency_baseline_and_is_calibrated(
    spark, medium_dir
):
    result_pdf = queries.repeat_purchase_model(spark, medium_dir).toPandas()
    last_order_dates = dict(
        run_sql(
            f"SELECT customer_cpf, epoch(max(order_date) FILTER (NOT later)) {ACTIVE}",
            medium_dir,
        )
    )
    baseline_auc = area_under_curve(
        result_pdf.customer_cpf.map(last_order_dates), result_pdf.bought
    )
    assert area_under_curve(result_pdf.probability, result_pdf.bought) > baseline_auc
    assert result_pdf.probability.mean() == pytest.approx(
        result_pdf.bought.mean(), abs=0.05
    )


def test_future_spend_model_beats_mean_baseline_and_approximates_total(
    spark, medium_dir
):
    result_pdf = queries.future_spend_model(spark, medium_dir).toPandas()
    line_counts = dict(
        run_sql(
            f"SELECT customer_cpf, count(*) FILTER (NOT later) {ACTIVE}", medium_dir
        )
    )
    inliers_pdf = result_pdf[result_pdf.customer_cpf.map(line_counts) < 100]
    actual = inliers_pdf.actual_revenue.astype(float)
    assert ((inliers_pdf.predicted_revenue - actual) ** 2).mean() < 0.9 * actual.var(
        ddof=0
    )
    assert inliers_pdf.predicted_revenue.sum() == pytest.approx(actual.sum(), rel=0.25)


@pytest.mark.parametrize(
    ("predict", "outcome", "highest"),
    [
        (CustomerForecast.repeat_purchase, "bool_or(later) AS bought", 1),
        (
            CustomerForecast.future_spend,
            "sum(if(later, amount, 0)) AS actual_revenue",
            1e9,
        ),
    ],
)
def test_predictions_cover_all_active_customers_and_ignore_rows_after_cutoff(
    spark, messy_dir, scratch, predict, outcome, highest
):
    sales_df = read_sales(spark, messy_dir)
    result_df = predict(CustomerForecast(sales_df, BACKTEST_CUTOFF, scratch))
    _, prediction_col, label_col = result_df.columns
    assert_matches_sql(
        result_df.drop(prediction_col),
        f"SELECT customer_cpf, {outcome} {ACTIVE}",
        messy_dir,
    )

    predictions = to_multiset(result_df.drop(label_col))
    assert all(0 <= value <= highest for _, value in predictions)
    history_df = sales_df.where(col("order_date") <= BACKTEST_CUTOFF).repartition(3)
    assert (
        to_multiset(
            predict(CustomerForecast(history_df, BACKTEST_CUTOFF, scratch)).drop(
                label_col
            )
        )
        == predictions
    )


def test_models_handle_single_customer(spark, scratch):
    sales_df = to_sales(
        make_source_df(
            spark, "order_lines", [line("a", "2025-01-01", revenue_amount=None)]
        )
    )
    forecast = CustomerForecast(sales_df, BACKTEST_CUTOFF, scratch)
    assert forecast.repeat_purchase().collect() == [("ana", 0.0, False)]
    assert forecast.future_spend().collect() == [("ana", 0.0, 0)]
    assert segment_customers(sales_df, REPORTING_PERIOD, scratch).select(
        "segment"
    ).collect() == [(0,)]
    assert recommend_categories(sales_df, scratch).isEmpty()


def test_segmentation_cost_is_close_to_best_kmeans_restart(spark, medium_dir):
    segments_pdf = queries.customer_segments(spark, medium_dir).toPandas()
    points = segments_pdf[list(FEATURES)].to_numpy() / segments_pdf[
        list(FEATURES)
    ].to_numpy().std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    costs = []
    for seed in range(20):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(40):
            labels = compute_squared_distances(labels).argmin(axis=1)
        costs.append(compute_squared_distances(labels).min(axis=1).sum())

    model_distances = compute_squared_distances(segments_pdf.segment.to_numpy())
    assert set(segments_pdf.segment) == set(range(5))
    assert (model_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert model_distances[segments_pdf.index, segments_pdf.segment].sum() <= 1.1 * min(
        costs
    )


def test_segments_have_exact_features_and_ignore_row_order(spark, messy_dir, scratch):
    sales_df = read_sales(spark, messy_dir)
    segments_df = segment_customers(sales_df, REPORTING_PERIOD, scratch)
    sql = f"""
        SELECT
            customer_cpf, ln(1 + (DATE '2025-12-31' - max(order_date))) AS recency,
            ln(1 + count(DISTINCT order_date)) AS frequency, ln(1 + greatest(sum(amount), 0)) AS spend
        FROM {SALES} WHERE year(order_date) >= 2024 GROUP BY customer_cpf"""
    assert_matches_sql(segments_df.drop("segment"), sql, messy_dir)
    assert to_multiset(
        segment_customers(sales_df.repartition(3), REPORTING_PERIOD, scratch)
    ) == to_multiset(segments_df)


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium_dir):
    sql = f"SELECT DISTINCT customer_cpf, product_category, later FROM {SALES} WHERE product_category IS NOT NULL"
    sales_pdf = pd.DataFrame(
        run_sql(sql, medium_dir), columns=["customer", "category", "later"]
    )
    history, future = (
        sales_pdf[sales_pdf.later == later].groupby("customer").category.agg(set)
        for later in (False, True)
    )
    popular = list(sales_pdf[~sales_pdf.later].category.value_counts().index)
    recs_pdf = queries.next_category_recommendations(spark, medium_dir).toPandas()
    recs_by_customer = recs_pdf.groupby("customer_cpf").product_category.agg(set)

    returning = history.index.intersection(future.index)
    hits = sum(
        bool(future[customer] & recs_by_customer[customer]) for customer in returning
    )
    baseline_hits = sum(
        bool(
            future[customer]
            & set([c for c in popular if c not in history[customer]][:3])
        )
        for customer in returning
    )
    assert hits > 1.2 * baseline_hits


def test_recommends_up_to_three_unpurchased_categories_per_customer(
    spark, messy_dir, scratch
):
    sales_df = read_sales(spark, messy_dir).dropna(subset="product_category")
    history = dict(
        sales_df.groupBy("customer_cpf").agg(collect_set("product_category")).collect()
    )
    all_categories = set().union(*history.values())
    recs = to_multiset(recommend_categories(sales_df, scratch))

    for customer, purchased in history.items():
        recs_by_rank = {
            rank: category
            for rec_customer, rank, category in recs
            if rec_customer == customer
        }
        unpurchased = all_categories - set(purchased)
        assert sorted(recs_by_rank) == [1, 2, 3][: len(unpurchased)]
        assert len(set(recs_by_rank.values()) & unpurchased) == len(recs_by_rank)
    assert recs.total() == sum(
        min(3, len(all_categories) - len(purchased)) for purchased in history.values()
    )
    assert (
        to_multiset(
            recommend_categories(sales_df.union(sales_df).repartition(3), scratch)
        )
        == recs
    )


def test_recommends_long_tail_categories(spark, scratch):
    purchases = [
        (f"regular {i}", f"common {(i + offset) % 300}")
        for i in range(3000)
        for offset in range(4)
    ]
    purchases += [
        (f"fan {i}", category)
        for i in range(30)
        for category in ("rare tea", "rare pot")
    ]
    purchases += [
        ("newcomer", "rare tea"),
        *(("house", f"common {i}") for i in range(300)),
    ]
    history_df = spark.createDataFrame(
        purchases, "customer_cpf string, product_category string"
    )
    recs = to_multiset(recommend_categories(history_df, scratch))
    assert ("newcomer", 1, "rare pot") in recs
    assert {category for customer, _, category in recs if customer == "house"} == {
        "rare tea",
        "rare pot",
    }


def test_candidate_pruning_rarely_falls_back_and_preserves_recommendations(
    spark, scratch, monkeypatch
):
    rng = Random(3)
    original_best_of = recommendations._best_of
    customer_counts = []
    purchases = [
        (f"regular {i}", f"common {category}")
        for i in range(900)
        for category in rng.sample(range(12), 3)
    ]
    purchases += [
        (f"regular {rng.randrange(900)}", f"rare {i % 100}") for i in range(150)
    ]
    purchases += [(f"other {i}", f"niche {i % 30}") for i in range(900)]
    purchases += [
        (f"fan {i}", f"set {category}")
        for i in range(20)
        for category in rng.sample(range(9), 8)
    ]
    purchases += [("house", f"common {i}") for i in range(12)]
    history_df = spark.createDataFrame(
        purchases, "customer_cpf string, product_category string"
    )

    def spy_best_of(candidates, purchases_df, customer_sizes_df, *args):
        customer_counts.append(customer_sizes_df.count())
        return original_best_of(candidates, purchases_df, customer_sizes_df, *args)

    monkeypatch.setattr(recommendations, "_best_of", spy_best_of)
    recs = to_multiset(recommend_categories(history_df, scratch))
    assert 0 < customer_counts[1] < customer_counts[0] / 10
    assert any(category.startswith("set") for _, _, category in recs)
    monkeypatch.setattr(recommendations, "FIRST_CHOICE", 1000)
    assert recs == to_multiset(recommend_categories(history_df, scratch))


def estimate_uplifts(
    spark, scratch, journeys: list[str], treatment_effect: Callable[[str, str], float]
) -> dict:
    """Return predicted uplift by customer type and journey, simulating one trial per entry in `journeys`."""
    rng, sends = Random(5), []
    lines = [
        line(day, day, "regular") for day in ("2025-01-01", "2025-02-01", "2025-06-30")
    ]
    lines.append(line("only", "2025-06-30", "first"))
    for i, journey in enumerate(journeys):
        customer_type, treated = rng.choice(["first", "regular"]), rng.random() < 0.5
        order_dates = ["2025-03-01"] + (
            ["2024-09-01", "2024-10-01"] if customer_type == "regular" else []
        )
        if rng.random() < 0.2 + treated * treatment_effect(customer_type, journey):
            order_dates.append("2025-04-01")
        lines += [
            line(f"{i} {day}", day, f"{customer_type} {i}") for day in order_dates
        ]
        sends.append(make_send(f"{customer_type} {i}", "2025-03-02", journey, treated))
        # Selection bias: staff targeted customers who would buy anyway, so the model must ignore these sends.
        sends.append(
            make_send(
                f"{customer_type} {i}",
                "2025-03-03",
                journey,
                "2025-04-01" in order_dates,
                is_randomized=False,
            )
        )
    sales_df = to_sales(make_source_df(spark, "order_lines", lines))
    targets_df = UpliftModel(
        sales_df, make_source_df(spark, "crm_sends", sends), BACKTEST_CUTOFF, scratch
    ).targets()
    return {
        row[:2]: row.uplift
        for row in targets_df.where("customer_cpf IN ('first', 'regular')").collect()
    }


def test_uplift_model_recovers_simulated_effect_on_first_time_buyers(spark, scratch):
    expected = {
        ("first", "welcome"): 0.4,
        ("first", "idle"): 0,
        ("regular", "welcome"): 0,
        ("regular", "idle"): 0,
    }
    uplifts = estimate_uplifts(
        spark, scratch, ["welcome", "idle"] * 4000, lambda *key: expected[key]
    )
    assert uplifts == pytest.approx(expected, abs=0.06)


def test_uplift_model_predicts_uniform_uplift_for_constant_effect(spark, scratch):
    first_time, regular = estimate_uplifts(
        spark, scratch, ["welcome"] * 6000, lambda *_: 0.15
    ).values()
    assert first_time == pytest.approx(0.15, abs=0.03) and regular == pytest.approx(
        first_time, abs=0.02
    )


def test_uplift_model_detects_effect_in_smallest_of_forty_journeys(spark, scratch):
    journeys = [f"idle {i}" for i in range(39)] * 200 + ["small"] * 190
    uplifts = estimate_uplifts(
        spark, scratch, journeys, lambda _, journey: 0.7 * (journey == "small")
    )
    assert len(uplifts) == 80
    assert {key for key, uplift in uplifts.items() if uplift > 0.4} == {
        ("first", "small"),
        ("regular", "small"),
    }


def test_uplift_model_scores_all_journeys_and_selects_best_per_active_customer(
    spark, messy_dir, scratch
):
    targets_df = queries.crm_uplift_model(spark, messy_dir)
    sql = f"SELECT customer_cpf, unnest(['welcome', 'refill', 'it''s time']) AS journey {ACTIVE}"
    assert_matches_sql(targets_df.select("customer_cpf", "journey"), sql, messy_dir)
    rows = sorted(
        targets_df.collect(), key=lambda row: (-row.uplift, row.journey), reverse=True
    )
    assert all(
        0 <= row.control_probability <= 1 and 0 <= row.treated_probability <= 1
        for row in rows
    )

    expected = {
        row.customer_cpf: (row.journey, row.uplift) if row.uplift > 0 else (None, None)
        for row in rows
    }
    sales_df = read_sales(spark, messy_dir).where(col("order_date") <= BACKTEST_CUTOFF)
    sends_df = (
        read_source(spark, messy_dir, "crm_sends")
        .where(to_date("sent_at") <= BACKTEST_CUTOFF)
        .repartition(3)
    )
    best_journeys_df = UpliftModel(
        sales_df, sends_df, BACKTEST_CUTOFF, scratch
    ).next_best_journeys()
    assert to_multiset(best_journeys_df) == {
        (customer, *best): 1 for customer, best in expected.items()
    }


def test_predicted_lift_matches_observed_lift_after_cutoff(spark, medium_dir):
    bands = queries.crm_uplift_validation(spark, medium_dir).orderBy("band").collect()
    assert bands[0].lift - bands[-1].lift > 2 * bands[0].standard_error
    assert all(
        abs(band.lift - band.predicted_lift) < 3 * band.standard_error for band in bands
    )
