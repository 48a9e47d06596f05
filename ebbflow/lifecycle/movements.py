"""Lifecycle state transitions, intervals and forecasts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lead, when

from ebbflow.functions.calendar import analysis_months, month_date
from ebbflow.functions.measures import share_of_group
from ebbflow.functions.states import ABSENT, STATES
from ebbflow.operators.activity import CUSTOMER
from ebbflow.operators.timelines import build_customer_timelines, state_in_month
from ebbflow.period import Period, first_day_of_month


def count_transitions(sales: DataFrame, period: Period) -> DataFrame:
    """Count customers per month-over-month state transition, starting from the period's second month."""
    state_columns = ["from_state", "to_state"]
    return (
        build_customer_timelines(sales, timeline=period)
        .withColumn("analysis", explode(analysis_months(period, f"{period.first + 1}")))
        .groupBy(
            "analysis",
            state_in_month(period, "analysis - 1").alias("from_state"),
            state_in_month(period).alias("to_state"),
        )
        .agg(count("*").alias("customers"))
        .select(
            month_date("analysis").alias("analysis_month"), *state_columns, "customers"
        )
        .dropna("all", subset=state_columns)
        .fillna(ABSENT, state_columns)
        .withColumn(
            "share", share_of_group("customers", ["analysis_month", "from_state"])
        )
    )


def compute_state_intervals(sales: DataFrame, period: Period) -> DataFrame:
    """Collapse each customer's consecutive months in the same state into validity intervals."""
    previous_state = when(
        col("analysis") > period.first, state_in_month(period, "analysis - 1")
    )
    next_change = lead("analysis", 1, period.last + 1).over(
        Window.partitionBy(CUSTOMER).orderBy("analysis")
    )
    intervals = (
        build_customer_timelines(sales, timeline=period)
        .withColumn("analysis", explode(analysis_months(period)))
        .withColumn("lifecycle_overall", state_in_month(period))
        .where(~col("lifecycle_overall").eqNullSafe(previous_state))
        .withColumn("until", next_change - 1)
        .where("lifecycle_overall IS NOT NULL")
    )
    return intervals.select(
        CUSTOMER,
        month_date("analysis").alias("valid_from"),
        month_date("until").alias("valid_to"),
        "lifecycle_overall",
        expr("until - analysis + 1 AS months"),
        expr(f"until = {period.last} AS is_current"),
    )


def forecast_states(
    sales: DataFrame,
    period: Period,
    horizon_months: int = 12,
    lookback_months: int = 12,
) -> DataFrame:
    """Forecast customers per state after the period, assuming recent transition and inflow rates stay constant.

    Spark aggregates customers into transition counts per state pair, so at most 49 rows are collected.
    The forecast is computed from that transition matrix on the driver.
    """
    last_month_customers = when(
        col("analysis_month") == first_day_of_month(period.last), col("customers")
    ).otherwise(0)
    transitions = (
        count_transitions(sales, period.last_months(lookback_months + 1))
        .groupBy("from_state", "to_state")
        .agg(
            F.sum("customers").alias("moves"),
            F.sum(last_month_customers).alias("latest_moves"),
        )
    )
    state_index = {state: i for i, state in enumerate((*STATES, ABSENT))}
    transition_counts = np.zeros((len(state_index), len(state_index)))
    latest_counts = np.zeros(len(state_index))
    for row in transitions.collect():
        transition_counts[state_index[row.from_state], state_index[row.to_state]] = (
            row.moves
        )
        latest_counts[state_index[row.to_state]] += row.latest_moves

    transition_rates = transition_counts[:-1, :-1] / np.maximum(
        transition_counts[:-1].sum(axis=1, keepdims=True), 1
    )
    inflow, customer_counts = (
        transition_counts[-1, :-1] / lookback_months,
        latest_counts[:-1],
    )
    forecast = []
    for month in range(period.last + 1, period.last + horizon_months + 1):
        customer_counts = inflow + customer_counts @ transition_rates
        forecast += [
            {
                "forecast_month": first_day_of_month(month),
                "state": state,
                "expected_customers": expected,
            }
            for state, expected in zip(STATES, customer_counts)
        ]
    return sales.sparkSession.createDataFrame(pa.Table.from_pylist(forecast))
