"""Tests that table jobs use disk for only one step at a time and avoid unnecessary shuffles."""

from __future__ import annotations

import re
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pytest
from ebbflow.plans import attribution
from ebbflow.sources.warehouse import read_sources
from tests.rows import make_interaction, header, line, visit, write_sources

JUNE = date(2025, 6, 1)
LAST_RUN = datetime(2025, 12, 15)


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("sources"),
        order_lines=[
            line("a", "2025-06-10"),
            line("b", "2025-06-10", loaded_at="2025-12-20"),
        ],
        order_headers=[header(1, "2025-06-10", "a;b")],
        web_sessions=[visit(1, "2025-06-10", "Mail")],
        crm_interactions=[make_interaction("a", "2025-06-10")],
    )


@contextmanager
def leaving_no_shuffle_files(spark) -> Iterator[None]:
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    initial_cleanup_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    yield
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() - initial_files == set()
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == initial_cleanup_setting
    )


def test_latest_orders_shuffle_once_by_day_and_once_by_line(
    spark, source_dir, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sources = read_sources(spark, source_dir)
    latest_orders_df = attribution.build_latest_attributed_orders(
        sources.order_headers, sources.web_sessions
    )
    latest_orders_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert sorted(
        latest_orders_df.select("product_order_id", "channel_group").collect()
    ) == [("a", "Mail"), ("b", "Mail")]
