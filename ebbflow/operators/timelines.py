"""Encode each customer's lifecycle states for all months as a few bitmasks.

A *timeline* holds the input flags of :data:`~ebbflow.functions.states.STATE_TRUTH_TABLE` (``roll``, ``more``
and ``hist``) and whether the slice has any ``rows``. Each is a mask with one bit per analysis month.
For example, with a window of four months, and purchases in February and April:

           Jan  Feb  Mar       Apr        May        Jun       Jul       Aug      Sep
    rows   0    1    1         1          1          1         1         1        0
    roll   0    0    1         1          1          1         1         0        0
    more   0    1    0         1          1          0         0         0        0
    hist   0    0    0         0          0          1         0         1        0
    state       new  inactive  recurring  recurring  inactive  inactive  churned

Each row of :func:`~ebbflow.operators.activity.aggregate_monthly_activity` sets the bits of the months
it affects, and the timeline is their bitwise OR. The cost therefore scales with the number of purchase
months rather than analysis months. Reports combine timelines of several levels on the same rows, and
explode them into months only after all shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ebbflow.functions.calendar import month_date
from ebbflow.functions.states import state_from_flags
from ebbflow.operators.activity import CUSTOMER, aggregate_monthly_activity
from ebbflow.period import Period

# Each mask is stored as one bigint word per five years of the period.
MONTHS_PER_WORD = 60

_MASKS = ("roll", "more", "hist", "rows")


def with_timeline(
    activity: DataFrame,
    period: Period,
    keys: Sequence[str] = (CUSTOMER,),
    name: str = "timeline",
) -> DataFrame:
    """Add a timeline column computed over all activity rows with the same ``keys``."""
    timeline_sql = _build_timeline_sql(period, f"OVER (PARTITION BY {', '.join(keys)})")
    return _with_repeat_purchase_month(activity, keys).selectExpr(
        *activity.columns, f"{timeline_sql} AS {name}"
    )


def build_customer_timelines(sales: DataFrame, **periods: Period) -> DataFrame:
    """Return one row per customer with sales in any slice, with an overall timeline column per named period."""
    widest_period = max(periods.values(), key=lambda period: period.reach)
    timelines = [
        expr(_build_timeline_sql(period)).alias(name)
        for name, period in periods.items()
    ]
    return (
        _with_repeat_purchase_month(
            aggregate_monthly_activity(sales, widest_period), [CUSTOMER]
        )
        .groupBy(CUSTOMER)
        .agg(*timelines)
    )


def state_in_month(
    period: Period, month: str = "analysis", timeline: str = "timeline"
) -> Column:
    """Return the timeline's lifecycle state for a month number in its period, or null if it has none."""

    def build_bit_sql(mask: str) -> str:
        word = None
        for start in _words(period):
            shifted = f"shiftright({timeline}.{mask}_{start}, ({month}) - {start})"
            word = f"if(({month}) >= {start}, {shifted}, {word})" if word else shifted
        return f"({word} & 1)"

    return state_from_flags(
        build_bit_sql("roll"),
        build_bit_sql("more"),
        build_bit_sql("hist"),
        build_bit_sql("rows"),
    )


def extract_timeline_bits(
    period: Period, first_month: str, num_months: int, timeline: str = "timeline"
) -> Column:
    """Pack the timeline's bits for ``num_months`` (at most 16) from month number ``first_month`` into one integer."""

    def build_bits_sql(mask: str) -> str:
        word = f"shiftright({timeline}.{mask}_{period.first}, least(({first_month}) - {period.first}, {MONTHS_PER_WORD}))"
        for start in _words(period)[1:]:
            offsets = f"({first_month}) - {start}", f"{start} - ({first_month})"
            right_shift, left_shift = (
                f"least(greatest({offset}, 0), {MONTHS_PER_WORD})" for offset in offsets
            )
            word += f" | shiftleft(shiftright({timeline}.{mask}_{start}, {right_shift}), {left_shift})"
        return f"({word}) & {2**num_months - 1}"

    return expr(
        " | ".join(
            f"shiftleft({build_bits_sql(mask)}, {index * num_months})"
            for index, mask in enumerate(_MASKS)
        )
    )


def state_from_bits(bits_col: str, num_months: int, offset: str) -> Column:
    """Decode the state at month ``offset`` from an :func:`extract_timeline_bits` value spanning ``num_months``."""
    return state_from_flags(
        *(
            f"(shiftright({bits_col}, {offset} + {index * num_months}) & 1)"
            for index in range(len(_MASKS))
        )
    )


def aggregate_by_month_and_state(
    df: DataFrame,
    period: Period,
    measures: Sequence[Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate per ``analysis_month`` and ``lifecycle_overall``. Requires ``timeline`` and ``analysis`` columns."""
    totals = df.groupBy(
        "analysis", state_in_month(period).alias("lifecycle_overall"), *group_by
    ).agg(*measures)
    return totals.select(month_date("analysis").alias("analysis_month"), "*").drop(
        "analysis"
    )


def _with_repeat_purchase_month(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the start month of the span in which a row and its previous purchase have two distinct line ids, if any.

    A range of months has two distinct ids if and only if one of its rows does, or two consecutive rows differ.
    """
    purchase_sql = (
        "if(min_id IS NULL, null, named_struct('month', month, 'id', max_id))"
    )
    previous_sql = f"lag({purchase_sql}) IGNORE NULLS OVER (PARTITION BY {', '.join(keys)} ORDER BY month)"
    repeat_start_sql = "CASE WHEN min_id < max_id THEN month WHEN min_id != _previous.id THEN _previous.month END"
    return activity.selectExpr("*", f"{previous_sql} AS _previous").selectExpr(
        "*", f"{repeat_start_sql} AS _twice_since"
    )


def _build_timeline_sql(period: Period, over_clause: str = "") -> str:
    """Build the SQL expression that aggregates activity rows into a timeline."""
    fields = [
        f"bit_or({bits}) {over_clause} AS {mask}_{start}"
        for start in _words(period)
        for mask, bits in _build_row_bitmask_sql(period, start).items()
    ]
    return f"struct({', '.join(fields)})"


def _build_row_bitmask_sql(period: Period, start: int) -> dict[str, str]:
    """Build SQL, per mask, for the bits that an activity row sets in the word beginning at month ``start``."""

    def build_range_sql(first_month: str, end_month: str) -> str:
        """Build SQL that sets the bits from ``first_month`` (inclusive) to ``end_month`` (exclusive)."""
        low, high = (
            f"least(greatest({month} - {start}, 0), {MONTHS_PER_WORD})"
            for month in (first_month, end_month)
        )
        return f"shiftleft(1L, {high}) - shiftleft(1L, {low})"

    history_start = f"month + {period.window_months}"
    slice_end = f"month + {period.reach + 1}"
    flag_masks = {
        "roll": build_range_sql("month + 1", history_start),
        "more": build_range_sql(
            "month", f"greatest(month + 1, _twice_since + {period.window_months})"
        ),
        "hist": build_range_sql(history_start, slice_end),
    }
    line_id_masks = {
        name: f"if(min_id IS NULL, 0L, {bits})" for name, bits in flag_masks.items()
    }
    return line_id_masks | {"rows": build_range_sql("month", slice_end)}


def _words(period: Period) -> range:
    """Return the first month number of each word in a mask."""
    return range(period.first, period.last + 1, MONTHS_PER_WORD)
