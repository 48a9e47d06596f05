"""Audit queries that run against a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbflow.audits import arrivals, campaigns, crm, orders, rows
from ebbflow.plans.sales import read_sales
from ebbflow.sources.folders import ScratchSpace, new_temp_path
from ebbflow.sources.warehouse import read_source, read_sources


def source_filter_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count source rows by enrichment filter outcome, and quarantine the rejected rows."""
    return rows.audit_filters(
        read_sources(spark, source_dir),
        f"{output_dir or new_temp_path(spark, 'audit')}/quarantine",
    )


def error_label_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count 'error' and missing labels in eligible order lines by month and cause."""
    return rows.count_label_errors(read_sales(spark, source_dir))


def customer_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customers with conflicting gender or birthdate values, and propose one value for each attribute."""
    return rows.find_attribute_conflicts(read_sales(spark, source_dir))


def order_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find line ids without an order, listed ids without a line, and lines referenced by multiple orders."""
    order_lines = read_source(spark, source_dir, "order_lines")
    return orders.reconcile_lines(
        order_lines, read_source(spark, source_dir, "order_headers")
    )


def order_rebooking_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find groups of orders that share lines through successive rebookings, and the latest order in each."""
    return orders.find_rebooking_chains(
        read_source(spark, source_dir, "order_headers"), ScratchSpace(spark)
    )


def crm_match_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the CRM interactions that reach the enriched table, and the excluded ones by reason."""
    order_lines = read_source(spark, source_dir, "order_lines")
    return crm.count_match_outcomes(
        order_lines, read_source(spark, source_dir, "crm_interactions")
    )


def crm_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much the one-to-many CRM join inflates monthly revenue in the enriched table."""
    return crm.measure_join_fanout(
        read_sales(spark, source_dir),
        read_source(spark, source_dir, "crm_interactions"),
    )


def crm_balance_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether each campaign's treatment and control groups were balanced in size and recent purchases."""
    return campaigns.compute_group_balance(
        read_sales(spark, source_dir), read_source(spark, source_dir, "crm_sends")
    )


def source_arrival_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each month's warehouse arrival delays in days, and count the rows loaded after month close."""
    return arrivals.compute_arrival_delays(read_sources(spark, source_dir))
