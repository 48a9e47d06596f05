"""Row-level audits of records that are filtered out or cannot be labelled."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
    year,
)

from ebbflow.functions import eligibility
from ebbflow.functions.attributes import NAMED_PAYMENT_METHODS, PLAN_PAYMENT_METHOD
from ebbflow.functions.measures import ratio, share_of_group
from ebbflow.operators.activity import CUSTOMER
from ebbflow.sources.tables import store_all
from ebbflow.sources.warehouse import Sources


def tag_filter_outcomes(sources: Sources) -> dict[str, DataFrame]:
    """Tag the rows of each filtered source with an ``outcome``: kept, or the first failed check."""
    has_lines_check = {
        "no_lines": isnotnull("fulfilled_product_ids")
        | isnotnull("ordered_product_ids")
    }
    checks = {
        "order_lines": eligibility.line_checks(),
        "order_headers": eligibility.header_checks() | has_lines_check,
        "web_sessions": eligibility.session_checks(),
    }
    return {
        name: getattr(sources, name).withColumn(
            "outcome", eligibility.outcome(checks[name])
        )
        for name in checks
    }


def audit_filters(sources: Sources, quarantine_dir: str) -> DataFrame:
    """Write each source's rejected rows to ``quarantine_dir/<source>``, and count all rows by outcome."""
    tagged = tag_filter_outcomes(sources)
    store_all(
        {
            name: df.where(col("outcome") != eligibility.KEPT)
            for name, df in tagged.items()
        },
        quarantine_dir,
    )
    return (
        reduce(
            DataFrame.union,
            (
                df.select(lit(name).alias("source"), "outcome")
                for name, df in tagged.items()
            ),
        )
        .groupBy("source", "outcome")
        .agg(count("*").alias("row_count"))
        .withColumn("share", share_of_group("row_count", ["source"]))
    )


def count_label_errors(sales: DataFrame) -> DataFrame:
    """Count the rows and customers with an ``'error'`` or missing label, per month and cause."""
    payment_method = lower("payment_method")
    causes = {
        "payment_unknown": payment_method.isNull()
        | ~payment_method.isin(*NAMED_PAYMENT_METHODS, PLAN_PAYMENT_METHOD),
        "plan_missing": (payment_method == PLAN_PAYMENT_METHOD)
        & isnull("health_plan_name"),
        "birthdate_missing": isnull("customer_birthdate"),
        "born_after_order": year("customer_birthdate") > year("order_date"),
        "brand_missing": isnull("brand"),
        "line_id_missing": isnull("order_line_id"),
    }
    # Valid rows only contribute to the monthly total, so group them under a null customer key.
    affected_customer = when(reduce(or_, causes.values()), col(CUSTOMER))
    cause_totals = [
        struct(
            lit(name).alias("cause"),
            F.sum(name).alias("row_count"),
            count_if(col(name) > 0).alias("customers"),
            ratio(F.sum(name), F.sum("rows")).alias("share"),
        )
        for name in causes
    ]
    return (
        sales.groupBy("order_month", affected_customer)
        .agg(
            count("*").alias("rows"),
            *(count_if(condition).alias(name) for name, condition in causes.items()),
        )
        .groupBy("order_month")
        .agg(array(*cause_totals).alias("causes"))
        .select("order_month", inline("causes"))
        .where("row_count > 0")
    )


def find_attribute_conflicts(sales: DataFrame) -> DataFrame:
    """Return customers with conflicting gender or birthdate values, with the most frequent value of each."""

    def most_frequent_value(name: str) -> Column:
        """Select the most frequent non-null value, breaking ties by latest order date, then by greatest value."""
        return F.max(when(isnotnull(name), struct("rows", "last_seen", name)))[
            name
        ].alias(name)

    attributes = ("gender", "birthdate")
    return (
        sales.withColumnRenamed("customer_birthdate", "birthdate")
        .groupingSets([(CUSTOMER, name) for name in attributes], CUSTOMER, *attributes)
        .agg(count("*").alias("rows"), F.max("order_date").alias("last_seen"))
        .groupBy(CUSTOMER)
        .agg(
            *(count(name).alias(f"{name}_values") for name in attributes),
            *map(most_frequent_value, attributes),
        )
        .where("gender_values > 1 OR birthdate_values > 1")
    )
