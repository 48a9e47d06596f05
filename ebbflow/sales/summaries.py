"""Weekly sales trend and sales mix cube aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lpad, unix_date, year

from ebbflow.functions.measures import to_money, sum_money, sum_integers
from ebbflow.operators.activity import CUSTOMER
from ebbflow.operators.placement import estimate_num_partitions

MIX_DIMENSIONS = (
    "order_year",
    "payment_detail",
    "product_type",
    "fulfillment_modality",
    "age_bracket",
)


def compute_weekly_trend(sales: DataFrame) -> DataFrame:
    """Aggregate weekly sales per product type, with 1-week and 52-week revenue lags and a rolling 4-week total."""

    def sum_revenue_over_weeks(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("product_type")
            .orderBy("day")
            .rangeBetween(7 * start_offset, 7 * end_offset)
        )
        return to_money(F.sum("revenue").over(window))

    comparison_columns = {
        "previous_revenue": sum_revenue_over_weeks(-1, -1),
        "year_ago_revenue": sum_revenue_over_weeks(-52, -52),
        "revenue_4_weeks": sum_revenue_over_weeks(-3, 0),
    }
    return (
        sales.groupBy("order_week", "product_type")
        .agg(count_distinct(CUSTOMER).alias("customers"), *_amount_aggregates())
        .withColumn("day", unix_date("order_week"))
        .withColumns(comparison_columns)
        .drop("day")
    )


def build_mix_cube(
    sales: DataFrame, dimensions: Sequence[str] = MIX_DIMENSIONS
) -> DataFrame:
    """Aggregate distinct customers, revenue and units for every grouping set of the dimensions.

    ``rolled_up`` has a 1 for each rolled-up dimension. Amounts are additive, so they are cubed from the
    finest-grain totals. Distinct counts are not, and a plain cube would shuffle each customer once per
    grouping set. Instead, rows are repartitioned by customer, then expanded and counted within each partition.
    """
    sales = sales.withColumn("order_year", year("order_date"))
    base_totals = sales.groupBy(*dimensions).agg(*_amount_aggregates())
    num_partitions = estimate_num_partitions(sales, 2 ** len(dimensions))
    customer_dimensions = (
        sales.select(CUSTOMER, *dimensions)
        .distinct()
        .repartition(num_partitions, CUSTOMER)
    )
    customer_counts = (
        _expand_grouping_sets(customer_dimensions, dimensions)
        .distinct()
        .groupBy("rolled_up", *dimensions)
        .agg(count("*").alias("customers"))
    )
    return (
        customer_counts.unionByName(
            _expand_grouping_sets(base_totals, dimensions), allowMissingColumns=True
        )
        .groupBy(
            lpad(F.bin("rolled_up"), len(dimensions), "0").alias("rolled_up"),
            *dimensions,
        )
        .agg(F.sum("customers").alias("customers"), *_amount_aggregates())
    )


def _expand_grouping_sets(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Repeat rows per ``rolled_up`` bitmask, nulling masked dimensions. Unlike ``cube``, this preserves partitioning."""
    bit_positions = enumerate(reversed(dimensions))
    masked_columns = {
        name: expr(f"if(getbit(rolled_up, {bit}) = 0, {name}, null)")
        for bit, name in bit_positions
    }
    return df.withColumn(
        "rolled_up", expr(f"explode(sequence(0, {2 ** len(dimensions) - 1}))")
    ).withColumns(masked_columns)


def _amount_aggregates() -> list[Column]:
    return [
        sum_money().alias("revenue"),
        sum_integers("unit_volume").alias("unit_volume"),
    ]
