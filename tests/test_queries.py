"""Tests for each query against its SQL definition and on empty sources."""

from __future__ import annotations

from configparser import ConfigParser
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from ebbflow.catalog import discover_queries, get_module_queries
from ebbflow.definitions import render_definition, find_definition_files
from ebbflow.jobs import queries as table_jobs
from ebbflow.streaming import queries as streams
from tests.comparing import assert_matches_sql, executed_plans

QUERIES = discover_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in find_definition_files()]

# Physical operators that do not scale: all-pairs joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# The sample data has a thousand order dates, and tables with that many partitions are slow on one machine.
SAMPLE_DATA_QUERIES = [
    name
    for name in QUERIES_WITH_DEFINITIONS
    if name not in get_module_queries(table_jobs) | get_module_queries(streams)
]


def assert_declared_schema(result_df: DataFrame, query_name: str) -> None:
    schema_config = ConfigParser()
    schema_config.read(Path(__file__).with_name("result_columns.ini"))
    assert (
        ", ".join(map(" ".join, result_df.dtypes)).split()
        == schema_config["columns"][query_name].split()
    )


@pytest.mark.parametrize(
    ("name", "sources"),
    [
        *product(QUERIES_WITH_DEFINITIONS, ["messy_dir"]),
        *product(SAMPLE_DATA_QUERIES, ["small_dir"]),
    ],
)
def test_query_matches_sql_definition(spark, request, name, sources):
    source_dir = request.getfixturevalue(sources)
    with executed_plans(spark) as plans:
        assert (
            assert_matches_sql(
                QUERIES[name](spark, source_dir), render_definition(name), source_dir
            )
            > 0
        )
    assert (
        plans
        and [
            operator for operator in UNSCALABLE_OPERATORS if operator in "".join(plans)
        ]
        == []
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_declared_schema_for_empty_sources(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    assert_declared_schema(result_df, name)
    if name in QUERIES_WITH_DEFINITIONS:
        assert_matches_sql(result_df, render_definition(name), empty_dir)
    else:
        assert result_df.isEmpty()
