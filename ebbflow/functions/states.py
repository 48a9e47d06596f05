"""Lifecycle state classification from a customer's purchases in the history, rolling and current parts of a slice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ebbflow.period import Period

NEW = "new"
RECURRING = "recurring"
INACTIVE = "inactive"
CHURNED = "churned"
RECOVERED = "recovered"
ERROR = "error"
STATES = (NEW, RECURRING, INACTIVE, CHURNED, RECOVERED, ERROR)
ACTIVE_STATES = (NEW, RECURRING, INACTIVE, RECOVERED)

# Report label for a customer with no rows in the slice, and therefore no state.
ABSENT = "absent"

# The lifecycle rule. The state is determined by three flags over the distinct line ids in a slice:
#   roll  the rolling part has at least one
#   more  the current month has at least one, or the rolling part has at least two
#   hist  the history part has at least one
# A slice whose line ids are all null has nothing to count and maps to the error state.
STATE_TRUTH_TABLE = {
    (0, 0, 0): ERROR,
    (0, 0, 1): CHURNED,
    (0, 1, 0): NEW,
    (0, 1, 1): RECOVERED,
    (1, 0, 0): INACTIVE,
    (1, 0, 1): INACTIVE,
    (1, 1, 0): RECURRING,
    (1, 1, 1): RECURRING,
}


def state_from_flags(roll: str, more: str, hist: str, rows: str = "1") -> Column:
    """Look up the state from SQL expressions that evaluate to 0 or 1. Return null if ``rows`` is 0 (an empty slice)."""
    states = ", ".join(
        f"'{STATE_TRUTH_TABLE[flags]}'" for flags in sorted(STATE_TRUTH_TABLE)
    )
    return expr(
        f"get(array(null, {states}), int({rows} + 4 * {roll} + 2 * {more} + {hist}))"
    )


def lifecycle_state() -> Column:
    """Derive the state from the distinct order line counts in ``total_hist``, ``total_roll`` and ``total_curr``."""
    return state_from_flags(
        "int(total_roll > 0)",
        "int(total_curr > 0 OR total_roll > 1)",
        "int(total_hist > 0)",
    )


def slice_conditions(age: str, period: Period) -> dict[str, str]:
    """Return a SQL predicate per slice part that checks whether a purchase ``age`` months old falls in it."""
    return {
        "hist": f"({age}) BETWEEN {period.window_months} AND {period.reach}",
        "roll": f"({age}) BETWEEN 1 AND {period.window_months - 1}",
        "curr": f"({age}) = 0",
    }


def state_agg(
    age: str,
    period: Period,
    min_id: str = "order_line_id",
    max_id: str = "order_line_id",
    where: str = "true",
) -> Column:
    """Aggregate rows that are ``age`` months old into a lifecycle state, or null if none is in the slice.

    The rule only distinguishes zero, one and multiple distinct ids, which the min and max id determine
    exactly. Unlike a distinct count, they support map-side aggregation in constant space.
    """
    hist, roll, curr = (
        f"FILTER (WHERE {condition} AND {where})"
        for condition in slice_conditions(age, period).values()
    )
    return state_from_flags(
        roll=f"int(min({min_id}) {roll} IS NOT NULL)",
        more=f"if(count({min_id}) {curr} > 0 OR min({min_id}) {roll} < max({max_id}) {roll}, 1, 0)",
        hist=f"int(count({min_id}) {hist} > 0)",
        rows=f"int(bool_or(({age}) BETWEEN 0 AND {period.reach} AND {where}))",
    )
