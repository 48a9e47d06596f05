"""Tests for the main pipeline: hand-computed cases, predicate pushdown and column pruning."""

from __future__ import annotations

from datetime import date

from ebbflow.lifecycle.queries import lifecycle_transitions
from ebbflow.period import Period
from ebbflow.plans.enrichment import enrich
from ebbflow.plans.sales import to_sales
from ebbflow.sources.folders import ScratchSpace
from ebbflow.sources.warehouse import read_sources
from tests.comparing import to_multiset
from tests.rows import make_source_df, header, line, visit, write_sources

FEBRUARY = Period(date(2022, 2, 1), date(2022, 2, 1))


def test_age_uses_calendar_years_and_weeks_start_on_monday(spark):
    bracket_by_birthdate = {
        "2019-12-31": "05–09",
        "2020-01-01": "00–04",
        "1934-12-31": "90+",
        "2025-01-01": "error",
        None: "error",
    }
    sales_df = to_sales(
        make_source_df(
            spark,
            "order_lines",
            [
                line(birthdate, "2024-03-03", customer_birthdate=birthdate)
                for birthdate in bracket_by_birthdate
            ],
        )
    )
    assert to_multiset(
        sales_df.select("order_line_id", "age_bracket", "order_week")
    ) == {
        (birthdate, bracket, date(2024, 2, 26)): 1
        for birthdate, bracket in bracket_by_birthdate.items()
    }


def test_attributes_lines_to_last_touch_of_latest_valid_order(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        order_lines=[
            line(line_id, "2022-01-10")
            for line_id in ("touched", "rebooked", "phoned", "cancelled")
        ],
        order_headers=[
            header(1, "2022-01-10", "touched;rebooked;"),
            header(2, "2022-01-11", "rebooked"),
            header(3, "2022-01-10", "phoned", booking_channel="call_center"),
            header(4, "2022-01-12", "cancelled;touched", order_status="CANCELLED"),
        ],
        web_sessions=[
            visit(1, "2022-01-10", "Search"),
            visit(2, "2022-01-10", "Mail", campaign_non_direct="winter"),
        ],
    )
    enriched_df = enrich(read_sources(spark, source_dir))
    assert to_multiset(
        enriched_df.select(
            "order_line_id", "order_origin", "channel_group", "campaign_non_direct"
        )
    ) == {
        ("touched", "DIGITAL", "Mail", "winter"): 1,
        ("rebooked", "DIGITAL", "Unidentified", None): 1,
        ("phoned", "CALL_CENTER", None, "winter"): 1,
        ("cancelled", "IN_STORE", None, None): 1,
    }


def test_reports_push_down_filters_and_prune_columns(spark, small_dir, capsys):
    lifecycle_transitions(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(order_date,2022-01-01)" in plan
    assert "In(market_segment, [B2C,PREMIUM])" in plan
    columns = "order_line_id:string,order_date:date,customer_cpf:string,market_segment:string,is_excluded:boolean"
    assert plan.count("ReadSchema") == plan.count(f"ReadSchema: struct<{columns}>") == 1
