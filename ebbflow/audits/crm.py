"""Audits of the join between order lines and CRM interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit

from ebbflow.functions.eligibility import line_checks, passes_all_checks
from ebbflow.functions.measures import sum_money, ratio, share_of_group
from ebbflow.operators.joins import lookup_join
from ebbflow.plans.enrichment import CRM_KEY


def count_match_outcomes(
    order_lines: DataFrame, crm_interactions: DataFrame
) -> DataFrame:
    """Count interactions per journey, channel and outcome: matched into the enriched table, or the exclusion reason."""
    line_keys = order_lines.groupBy(*CRM_KEY).agg(
        bool_or(passes_all_checks(line_checks()).eqNullSafe(True)).alias("eligible")
    )
    line_ids = order_lines.select(
        "order_line_id", lit(True).alias("known_line")
    ).distinct()
    outcome_sql = """CASE
        WHEN customer_cpf IS NULL OR order_line_id IS NULL THEN 'no_key'
        WHEN eligible THEN 'matched'
        WHEN NOT eligible THEN 'filtered'
        WHEN known_line THEN 'other_customer'
        ELSE 'unknown_line'
    END"""
    crm_counts = crm_interactions.groupBy(*CRM_KEY, "journey", "channel").count()
    return (
        lookup_join(
            lookup_join(crm_counts, line_keys, CRM_KEY),
            line_ids,
            ["order_line_id"],
            scatter_by=["customer_cpf"],
        )
        .groupBy("journey", "channel", expr(outcome_sql).alias("outcome"))
        .agg(F.sum("count").alias("interactions"))
        .withColumn("share", share_of_group("interactions", ["journey", "channel"]))
    )


def measure_join_fanout(sales: DataFrame, crm_interactions: DataFrame) -> DataFrame:
    """Compare monthly billed revenue with revenue in the enriched table, where lines repeat once per interaction."""
    fanout_keys = (
        crm_interactions.groupBy(*CRM_KEY)
        .agg(count("*").alias("weight"))
        .where("weight > 1")
    )
    line_totals = sales.groupBy(*CRM_KEY, "order_month").agg(
        count("*").alias("rows"), sum_money().alias("revenue")
    )
    return (
        lookup_join(line_totals, fanout_keys, CRM_KEY)
        .fillna(1, "weight")
        .groupBy("order_month")
        .agg(
            F.sum("rows").alias("line_rows"),
            expr("sum(if(weight > 1, rows, 0)) AS multiplied_rows"),
            F.max("weight").alias("max_weight"),
            sum_money().alias("revenue"),
            sum_money(col("revenue") * col("weight")).alias("enriched_revenue"),
        )
        .withColumn("inflation", ratio("enriched_revenue", "revenue"))
    )
