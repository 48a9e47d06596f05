"""Audit of late-arriving data, used to decide how long a month must stay open for reloading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    datediff,
    expr,
    last_day,
    lit,
    to_date,
    trunc,
)

from ebbflow.functions.measures import ratio
from ebbflow.sources.warehouse import Sources

# Event-time column for each source. CRM interactions have none.
EVENT_DATE_COLUMNS = {
    "order_lines": "order_date",
    "order_headers": "created_at",
    "web_sessions": "event_date",
}

PERCENTILES = (50, 95, 99)


def compute_arrival_delays(sources: Sources, grace_days: int = 3) -> DataFrame:
    """Compute arrival delay percentiles, in days, and late row counts per source and business month.

    A row is late if it was loaded more than ``grace_days`` after its month ended. Rows loaded before
    their event date have a negative delay. Duplicates are counted; rows with a null date are excluded.
    Percentiles are exact and derived from a histogram of delays, which avoids sorting the source rows.
    """
    source_dates = [
        getattr(sources, name).select(
            lit(name).alias("source"),
            to_date(column).alias("day"),
            to_date("loaded_at").alias("arrival"),
        )
        for name, column in EVENT_DATE_COLUMNS.items()
    ]
    month = trunc("day", "month")
    delay = datediff("arrival", "day")
    is_late = datediff("arrival", last_day("day")) > grace_days
    delay_histogram = (
        reduce(DataFrame.union, source_dates)
        .dropna()
        .groupBy("source", month.alias("business_month"), delay.alias("days"))
        .agg(count("*").alias("rows"), count_if(is_late).alias("late"))
    )

    by_month = Window.partitionBy("source", "business_month")
    window_totals = {
        "arrived": F.sum("rows").over(by_month.orderBy("days")),
        "total": F.sum("rows").over(by_month),
    }
    return (
        delay_histogram.withColumns(window_totals)
        .groupBy("source", "business_month")
        .agg(
            F.sum("rows").alias("row_count"),
            *(
                expr(f"min(if(100 * arrived >= {p} * total, days, NULL)) AS p{p}_days")
                for p in PERCENTILES
            ),
            F.max("days").alias("max_days"),
            F.sum("late").alias("late_rows"),
        )
        .withColumn("late_share", ratio("late_rows", "row_count"))
    )
