"""Audits of the links between orders and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    coalesce,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    spark_partition_id,
    split,
    struct,
)

from ebbflow.functions.attributes import listed_line_ids
from ebbflow.functions.eligibility import line_checks, passes_all_checks
from ebbflow.operators.components import find_linked_groups
from ebbflow.operators.joins import lookup_join
from ebbflow.operators.placement import estimate_num_partitions
from ebbflow.operators.salting import Salts, hot_keys
from ebbflow.plans.attribution import get_valid_orders
from ebbflow.sources.folders import ScratchSpace


def reconcile_lines(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Find eligible line ids with no valid order, listed ids that were never billed, and ids in multiple orders.

    Line ids are nearly unique, so map-side aggregation would buffer each task's whole input. Rows are
    repartitioned first instead. Hot keys are salted by order, and their partial aggregates are merged at the end.
    """
    billed_lines = order_lines.where("order_line_id IS NOT NULL").select(
        "order_line_id",
        passes_all_checks(line_checks()).eqNullSafe(True).alias("eligible"),
    )
    listed_lines = get_valid_orders(order_headers).select(
        explode(listed_line_ids()).alias("order_line_id"), "order_id"
    )
    finding_sql = """CASE
        WHEN order_count = 0 THEN if(eligible, 'no_order', null)
        WHEN line_rows = 0 THEN 'no_line'
        WHEN order_count > 1 THEN 'several_orders'
    END"""
    line_refs = billed_lines.unionByName(listed_lines, allowMissingColumns=True)
    salts = Salts(hot_keys(line_refs, ["order_line_id"]))
    return (
        line_refs.withColumn(
            "salt", salts.one(F.hash(coalesce("order_id", spark_partition_id())))
        )
        .repartition(estimate_num_partitions(line_refs), "order_line_id", "salt")
        .groupBy("order_line_id", "salt")
        .agg(
            count("eligible").alias("line_rows"),
            count_distinct("order_id").alias("order_count"),
            bool_or("eligible").alias("eligible"),
        )
        .where(salts.is_hot | expr(finding_sql).isNotNull())
        .groupBy("order_line_id")
        .agg(
            F.sum("line_rows").alias("line_rows"),
            F.sum("order_count").alias("order_count"),
            bool_or("eligible").alias("eligible"),
        )
        .selectExpr(
            "order_line_id", f"{finding_sql} AS finding", "line_rows", "order_count"
        )
        .where("finding IS NOT NULL")
    )


def find_rebooking_chains(order_headers: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return orders linked by shared lines, each with its chain's smallest id, size and most recently created order."""
    line_ids = split(
        concat_ws(";", "fulfilled_product_ids", "ordered_product_ids"), ";"
    )
    edges = order_headers.select(
        "order_id", explode(array_remove(line_ids, "")).alias("line_id")
    )
    members = find_linked_groups(
        edges, "order_id", "line_id", scratch
    ).withColumnRenamed("group_id", "chain_id")
    orders = order_headers.groupBy("order_id").agg(
        F.max("created_at").alias("created_at")
    )
    chains = (
        lookup_join(orders, members, ["order_id"], "inner")
        .groupBy("chain_id")
        .agg(
            count("*").alias("chain_size"),
            F.max(struct("created_at", "order_id"))["order_id"].alias("last_order_id"),
        )
    )
    return lookup_join(members, chains, ["chain_id"], "inner")
