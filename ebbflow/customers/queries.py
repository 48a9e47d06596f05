"""Customer queries that run against a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbflow.customers import concentration, households, profiles, retention
from ebbflow.period import REPORTING_PERIOD, Period
from ebbflow.plans.sales import read_sales
from ebbflow.sources.folders import ScratchSpace


def customer_snapshot(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Build a snapshot for CRM tools with one row per customer: state, purchase dates, totals and brands."""
    return profiles.build_customer_snapshot(read_sales(spark, source_dir), period)


def cross_sell_targets(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Find recurring customers to target for each product type they have not bought recently."""
    return profiles.find_cross_sell_targets(read_sales(spark, source_dir), period)


def churn_watchlist(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """List each store's top 20 customers by revenue who will churn within three months unless they buy."""
    return profiles.build_churn_watchlist(read_sales(spark, source_dir), period)


def customer_rfm_scores(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Score customers in the current window from 1 to 5 on recency, frequency and monetary value."""
    return profiles.compute_rfm_scores(
        read_sales(spark, source_dir), period, ScratchSpace(spark)
    )


def cohort_retention(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute monthly retention and spend for each first-purchase-month cohort."""
    return retention.compute_cohort_retention(read_sales(spark, source_dir), period)


def revenue_bridge(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Break down year-over-year revenue change by new, returned, lost, expanded and contracted customers."""
    return retention.compute_revenue_bridge(read_sales(spark, source_dir), period)


def revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of annual revenue from each 5% tier of customers, ranked by spend."""
    return concentration.compute_revenue_tiers(
        read_sales(spark, source_dir), ScratchSpace(spark)
    )


def churned_customer_profile(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Segment each month's churned customers into one-time and repeat buyers, with their value and reactivations."""
    return retention.profile_churned_customers(read_sales(spark, source_dir), period)


def brand_switching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customer transitions between retail brands from one purchase month to the next."""
    return retention.count_brand_transitions(read_sales(spark, source_dir))


def purchase_gap_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact percentiles of days between repeat purchases per product type, for scheduling reminders."""
    return retention.compute_purchase_gaps(read_sales(spark, source_dir))


def second_purchase_survival(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the share of customers still without a second purchase, by first brand and months elapsed."""
    return retention.compute_second_purchase_survival(
        read_sales(spark, source_dir), period
    )


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each tax id to a household using shared accounts."""
    return households.resolve_households(
        read_sales(spark, source_dir), ScratchSpace(spark)
    )


def household_lifecycle(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count monthly lifecycle states at household level, so relatives who share an account do not count as new."""
    return households.count_household_states(
        read_sales(spark, source_dir), period, ScratchSpace(spark)
    )
