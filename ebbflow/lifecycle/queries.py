"""Entry points that run the lifecycle reports against a directory of source tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ebbflow.lifecycle import dimensions, distributions, monthly, movements
from ebbflow.period import REPORTING_PERIOD, Period
from ebbflow.plans.sales import read_sales


def analysis_calendar(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each analysis month with its window bounds and order line count per window segment."""
    return monthly.build_analysis_calendar(read_sales(spark, source_dir), period)


def lifecycle_monthly_states(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return rolling purchase counts and the overall state per customer and month."""
    return monthly.overall_states(read_sales(spark, source_dir), period)


def lifecycle_by_dimension(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each customer's monthly counts and state for each brand, payment method, product type and modality."""
    return monthly.compute_dimension_states(read_sales(spark, source_dir), period)


def lifecycle_full_history(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute states with unbounded lookback: churned customers never age out and count as recovered if they return."""
    states = monthly.overall_states(
        read_sales(spark, source_dir), replace(period, history_months=None)
    )
    return states.drop("first_order_date", "last_order_date")


def lifecycle_late_restatement(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Find published states changed by late-arriving order lines, to identify the months to backfill."""
    return monthly.find_restated_states(read_sales(spark, source_dir), period)


def lifecycle_window_sensitivity(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compare monthly state counts for 6-, 12- and 24-month windows to help choose a churn horizon."""
    return distributions.compute_window_sensitivity(
        read_sales(spark, source_dir), period
    )


def lifecycle_true_revenue(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute monthly and window revenue per month and state, counting each sale once."""
    return distributions.compute_revenue_by_state(read_sales(spark, source_dir), period)


def lifecycle_store_rollup(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count distinct customers per month and state at the store, region and grand total levels."""
    return distributions.compute_store_rollup(read_sales(spark, source_dir), period)


def lifecycle_buyer_demographics(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Summarize each month's buyers by state, gender and age bracket."""
    return distributions.compute_buyer_demographics(
        read_sales(spark, source_dir), period
    )


def lifecycle_transitions(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count customers per month-over-month state transition."""
    return movements.count_transitions(read_sales(spark, source_dir), period)


def lifecycle_state_forecast(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Forecast customers per state for the next 12 months from the last 12 months' transition rates."""
    return movements.forecast_states(read_sales(spark, source_dir), period)


def brand_churn_by_customer(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count churned customers per brand and how many of them still buy from another brand."""
    return dimensions.compute_brand_churn(read_sales(spark, source_dir), period)


def cross_sell_paths(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count recurring customers per cross-sell path from a previously bought product type to a new one."""
    return dimensions.count_cross_sell_paths(read_sales(spark, source_dir), period)


def modality_lapses(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return customers who churned from home delivery but still buy in store, or vice versa."""
    return dimensions.count_modality_lapses(read_sales(spark, source_dir), period)
