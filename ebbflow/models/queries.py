"""Model queries over a directory of source tables.

By default, ``cutoff`` is six months before the end of the period, so predictions can be backtested
against actual outcomes. Pass the period's end date to forecast beyond the available data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbflow.models.outlook import CustomerForecast
from ebbflow.models.recommendations import recommend_categories
from ebbflow.models.segments import segment_customers
from ebbflow.models.uplift import UpliftModel
from ebbflow.period import REPORTING_PERIOD, Period, last_day_of_month
from ebbflow.plans.sales import read_sales
from ebbflow.sources.folders import ScratchSpace
from ebbflow.sources.warehouse import read_source

BACKTEST_CUTOFF = last_day_of_month(REPORTING_PERIOD.last - 6)


def repeat_purchase_model(
    spark: SparkSession, source_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict each active customer's purchase probability in the six months after the cutoff, to rank churn risk."""
    return CustomerForecast(
        read_sales(spark, source_dir), cutoff, ScratchSpace(spark)
    ).repeat_purchase()


def future_spend_model(
    spark: SparkSession, source_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict each active customer's revenue in the six months after the cutoff, to set retention budgets."""
    return CustomerForecast(
        read_sales(spark, source_dir), cutoff, ScratchSpace(spark)
    ).future_spend()


def next_category_recommendations(
    spark: SparkSession, source_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Recommend three product categories per customer, based on co-purchases up to the cutoff."""
    return recommend_categories(
        read_sales(spark, source_dir).where(col("order_date") <= cutoff),
        ScratchSpace(spark),
    )


def customer_segments(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Cluster current customers into five behavioural segments by recency, frequency and spend."""
    return segment_customers(read_sales(spark, source_dir), period, ScratchSpace(spark))


def crm_uplift_model(
    spark: SparkSession, source_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict the uplift in 90-day repeat purchase probability for each active customer and CRM journey."""
    return _build_uplift_model(spark, source_dir, cutoff).targets()


def crm_next_best_journey(
    spark: SparkSession, source_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Select each active customer's highest-uplift journey for the next campaign, or none if no journey helps."""
    return _build_uplift_model(spark, source_dir, cutoff).next_best_journeys()


def crm_uplift_validation(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Validate the uplift model's predictions against campaign results from the last six months."""
    return _build_uplift_model(
        spark, source_dir, last_day_of_month(period.last - 6)
    ).validation(period.end)


def _build_uplift_model(
    spark: SparkSession, source_dir: str, cutoff: date
) -> UpliftModel:
    crm_sends = read_source(spark, source_dir, "crm_sends")
    return UpliftModel(
        read_sales(spark, source_dir), crm_sends, cutoff, ScratchSpace(spark)
    )
