"""Marketing report queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbflow.marketing import channels, experiments, paths
from ebbflow.period import REPORTING_PERIOD, Period
from ebbflow.plans.attribution import build_latest_attributed_orders
from ebbflow.plans.sales import read_sales
from ebbflow.sources.folders import ScratchSpace
from ebbflow.sources.warehouse import read_orders_and_sessions, read_source


def channel_campaign_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly revenue and customers by order origin, channel and campaign, counting each sale once."""
    latest_orders = build_latest_attributed_orders(
        *read_orders_and_sessions(spark, source_dir)
    )
    return channels.compute_campaign_revenue(
        read_sales(spark, source_dir), latest_orders
    )


def acquisition_channel_retention(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compare acquisition channels by their new customers' first-year repeat purchase rate and revenue."""
    latest_orders = build_latest_attributed_orders(
        *read_orders_and_sessions(spark, source_dir)
    )
    return channels.compute_acquisition_retention(
        read_sales(spark, source_dir), latest_orders, period.end
    )


def attribution_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly attribution coverage of digital orders, with unattributed orders broken down by reason."""
    return channels.compute_attribution_coverage(
        *read_orders_and_sessions(spark, source_dir)
    )


def attribution_lookback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each digital order to the customer's latest known channel within a 30-day lookback window."""
    return channels.attribute_with_lookback(
        *read_orders_and_sessions(spark, source_dir)
    )


def session_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the share of signed-in users' visit days with a digital order, by month and last-touch channel."""
    return channels.compute_session_conversion(
        *read_orders_and_sessions(spark, source_dir)
    )


def channel_removal_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the share of first digital orders lost by removing each channel, based on full visit paths."""
    return paths.compute_removal_effects(
        paths.count_path_transitions(*read_orders_and_sessions(spark, source_dir)),
        ScratchSpace(spark),
    )


def crm_journey_lift(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compare 90-day repeat purchase rates between the treatment and control groups of each CRM journey."""
    crm_interactions = read_source(spark, source_dir, "crm_interactions")
    return experiments.compute_journey_lift(
        experiments.get_journey_members(
            read_sales(spark, source_dir), crm_interactions, period.end
        )
    )


def crm_holdout_sample(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Assign a reproducible random 10% of customers to the control group, stratified by current lifecycle state."""
    return experiments.assign_holdout_groups(read_sales(spark, source_dir), period)
