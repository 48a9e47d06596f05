"""Tests for the arrival delay and campaign balance audits, using synthetic rows with known results."""

from __future__ import annotations

from datetime import date

import pytest

from ebbflow.audits.queries import crm_balance_audit, source_arrival_delays
from tests.comparing import to_multiset
from tests.rows import line, make_send, visit, write_sources


def test_arrival_delays_are_exact_and_rows_are_late_from_fourth_day_of_next_month(
    spark, tmp_path
):
    load_times = (
        ["2024-01-30"] * 10 + ["2024-01-31"] * 8 + ["2024-02-03 23:59:59", "2024-02-04"]
    )
    lines = [line(None, "2024-01-30", loaded_at=load_time) for load_time in load_times]
    lines.append(line(None, "2024-01-30", order_date=None))
    early_session = visit(1, "2024-03-02", None, loaded_at="2024-03-01")
    source_dir = write_sources(
        tmp_path, order_lines=lines, web_sessions=[early_session]
    )
    assert to_multiset(source_arrival_delays(spark, source_dir)) == {
        ("order_lines", date(2024, 1, 1), 20, 0, 4, 5, 5, 1, 0.05): 1,
        ("web_sessions", date(2024, 3, 1), 1, -1, -1, -1, -1, 0, 0.0): 1,
    }


def test_balance_audit_distinguishes_selection_bias_from_random_assignment(
    spark, tmp_path
):
    # Purchases 90 days, 1 day and 91 days before the send date, and on the send date itself.
    order_dates = ["2024-01-02", "2024-03-31", "2024-01-01", "2024-04-01"]
    lines = [line(None, order_dates[i % 4], str(100 + i)) for i in range(16)]
    randomized_sends = [
        make_send(str(100 + i), "2024-04-01", "refill", i < 8) for i in range(16)
    ]
    biased_sends = [
        make_send(str(100 + i), "2024-04-01", "refill", i % 4 < 2, is_randomized=False)
        for i in range(16)
    ]
    treated_only_sends = [
        make_send(str(100 + i), "2024-04-01", "welcome", True) for i in range(16)
    ]
    source_dir = write_sources(
        tmp_path,
        order_lines=lines,
        crm_sends=randomized_sends
        + randomized_sends[:3]
        + biased_sends
        + treated_only_sends,
    )
    actual = {
        row[1:3]: row[3:] for row in crm_balance_audit(spark, source_dir).collect()
    }
    assert actual == {
        ("refill", True): (8, 8, 0.5, 0.5, 0, 0),
        ("refill", False): (8, 8, 1, 0, 0, pytest.approx(4)),
        ("welcome", True): (16, 0, 0.5, None, 4, None),
    }
