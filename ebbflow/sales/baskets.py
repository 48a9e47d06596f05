"""Market basket analysis of product categories purchased in the same order."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, sort_array

from ebbflow.operators.joins import filter_by_keys, lookup_join
from ebbflow.operators.ranking import get_latest_per_key
from ebbflow.plans.attribution import explode_order_lines
from ebbflow.sources.folders import ScratchSpace

# A frequent itemset must appear in at least MIN_BASKETS baskets and have support >= 1 / INVERSE_MIN_SUPPORT.
MIN_BASKETS = 5
INVERSE_MIN_SUPPORT = 1000


def build_baskets(sales: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Return the distinct categories per order, assigning each line to its latest valid order."""
    exploded_lines = explode_order_lines(order_headers).selectExpr(
        "product_order_id AS order_line_id", "order_date", "order_id"
    )
    latest_orders = get_latest_per_key(
        exploded_lines, ["order_line_id"], ["order_date", "order_id"]
    ).drop("order_date")
    line_categories = (
        sales.select("order_line_id", "product_category").dropna().distinct()
    )
    return (
        lookup_join(line_categories, latest_orders, ["order_line_id"], "inner")
        .select("order_id", "product_category")
        .distinct()
    )


def mine_association_rules(
    basket_items: DataFrame,
    scratch: ScratchSpace,
    min_baskets: int = MIN_BASKETS,
    inverse_min_support: int = INVERSE_MIN_SUPPORT,
) -> DataFrame:
    """Generate one association rule per ``consequent`` in each frequent itemset of two or more categories.

    ``support`` is the fraction of baskets containing the itemset, ``confidence`` is that fraction among
    baskets containing the ``antecedent``, and ``lift`` is confidence divided by the consequent's support.
    """
    basket_items = scratch.keep(basket_items)
    total_baskets = basket_items.select("order_id").distinct().count()
    min_support_count = max(min_baskets, ceil(total_baskets / inverse_min_support))
    # Infrequent categories cannot be in a frequent itemset. Pruning them keeps baskets small, even for large orders.
    frequent_categories = (
        basket_items.groupBy("product_category")
        .count()
        .where(col("count") >= min_support_count)
        .drop("count")
    )
    baskets = (
        filter_by_keys(basket_items, frequent_categories)
        .groupBy("order_id")
        .agg(collect_list("product_category").alias("items"))
    )
    itemsets = scratch.keep(
        _find_frequent_itemsets(*scratch.keep_counted(baskets), min_support_count)
    )

    rules = (
        itemsets.where("size(items) > 1")
        .withColumn("consequent", explode("items"))
        .selectExpr(
            "array_remove(items, consequent) AS antecedent", "consequent", "baskets"
        )
    )
    consequent_counts = itemsets.where("size(items) = 1").selectExpr(
        "items[0] AS consequent", "baskets AS with_consequent"
    )
    rules = lookup_join(
        rules, itemsets.toDF("antecedent", "with_antecedent"), ["antecedent"], "inner"
    )
    return lookup_join(rules, consequent_counts, ["consequent"], "inner").selectExpr(
        "antecedent",
        "consequent",
        "baskets",
        f"baskets / {total_baskets} AS support",
        "baskets / with_antecedent AS confidence",
        f"baskets / with_antecedent / (with_consequent / {total_baskets}) AS lift",
    )


def _find_frequent_itemsets(
    baskets: DataFrame, basket_count: int, min_support_count: int
) -> DataFrame:
    """Use MLlib's parallel FP-growth to find sorted itemsets present in at least ``min_support_count`` baskets."""
    if not basket_count:
        return baskets.selectExpr("items", "0L AS baskets")
    # MLlib rounds minSupport up to a basket count, so subtract 0.5 to guard against floating-point error.
    itemsets = (
        FPGrowth(minSupport=(min_support_count - 0.5) / basket_count)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.select(
        sort_array("items").alias("items"), col("freq").alias("baskets")
    )
