"""Strict parsing of the flat order feed, in which every text line is one record.

Spark's CSV reader repairs broken quotes and parses dates and numbers leniently, so it cannot reliably
detect malformed lines. This parser requires the declared fields, each in its exact format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from ebbflow.sources.schemas import FLAT_ORDERS

HEADER = ",".join(FLAT_ORDERS)

ACCEPTED = "accepted"
SKIPPED = "skipped"
MALFORMED_RECORD = "shape"
INVALID_VALUE = "value"

# Possessive quantifiers never backtrack, so a field of any length is matched in a single pass.
_FIELD_PATTERN = r'("(?:[^"]*+"")*+[^"]*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN},){{{len(FLAT_ORDERS) - 1}}}{_FIELD_PATTERN}\z"
)

# Required format for each data type.
_TYPE_PATTERNS = {
    "date": r"(?!0000)\d{4}-\d{2}-\d{2}",
    "decimal(18,2)": r"-?\d{1,16}(\.\d{1,2})?",
    "bigint": r"-?\d{1,18}",
    "boolean": r"(?i:true|false)",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text``, adding its ``outcome`` and, if ``'accepted'``, its typed fields.

    Empty lines and headers are ``'skipped'``. Broken quoting or a wrong field count gives
    ``'shape'``, and a field that is invalid for its type gives ``'value'``. No line raises an error.
    """
    cast_exprs, invalid_conditions = [], []
    for position, (name, data_type) in enumerate(FLAT_ORDERS.items()):
        field_expr = f"get(fields, {position})"
        cast_exprs.append(f"try_cast({field_expr} AS {data_type}) AS {name}")
        if data_type in _TYPE_PATTERNS:
            is_valid = rf"{field_expr} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z' AND try_cast({field_expr} AS {data_type}) IS NOT NULL"
            invalid_conditions.append(f"NOT ({field_expr} IS NULL OR {is_valid})")
    outcome = f"""CASE
        WHEN line_text IN ('', '{HEADER}') THEN '{SKIPPED}'
        WHEN NOT size(fields) <=> {len(FLAT_ORDERS)} THEN '{MALFORMED_RECORD}'
        WHEN {" OR ".join(invalid_conditions)} THEN '{INVALID_VALUE}'
        ELSE '{ACCEPTED}'
    END"""
    classified = lines.withColumn("fields", _evaluate_once(_fields())).withColumn(
        "outcome", _evaluate_once(expr(outcome))
    )
    valid_fields = when(col("outcome") == ACCEPTED, col("fields"))
    return classified.withColumn("fields", valid_fields).selectExpr(
        *lines.columns, "outcome", *cast_exprs
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid lines as typed rows, keeping their source metadata columns."""
    return parsed.where(col("outcome") == ACCEPTED).drop("line_text", "outcome")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their ``reject_reason``."""
    rejected = parsed.where(col("outcome").isin(MALFORMED_RECORD, INVALID_VALUE))
    return rejected.drop(*FLAT_ORDERS).withColumnRenamed("outcome", "reject_reason")


def _fields() -> Column:
    """Split a line into unquoted fields, with null for empty ones. Return null if its quoting is broken."""
    line = col("line_text")
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"{_FIELD_PATTERN},")
    )
    unquoted = transform(
        quoted_fields, lambda field: regexp_replace(field, r'\A"|"(")|"\z', "$1")
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), unquoted
    )
    return transform(fields, lambda field: when(field != "", field))


def _evaluate_once(value: Column) -> Column:
    """Compute a value once per row. Predicate pushdown would otherwise inline its expression at every use."""
    return explode(array(value))
