"""Tests for streaming jobs with late data, restarts, and batch replay after a crash."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ebbflow.feed.parsing import HEADER
from ebbflow.streaming.attribution import LastTouchJob, OrderAttributionJob
from ebbflow.streaming.crm import CrmMatchJob
from ebbflow.streaming.feed import FeedFolderIngestJob, FeedIngestJob
from ebbflow.streaming.job import StreamJob
from ebbflow.streaming.replay import replay
from ebbflow.streaming.sales import CustomerStateJob, DailySalesJob
from tests.comparing import list_data_files, to_multiset
from tests.rows import (
    make_interaction,
    make_source_df,
    header,
    write_landing_files,
    line,
    visit,
    write_sources,
)
from tests.test_feed import make_csv_record


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing"


def replay_last_batch(job: StreamJob, landing: Path) -> None:
    """Restart a job as if it crashed after writing its last batch but before the checkpoint commit."""
    commits_dir = Path(job.progress_dir, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    job.catch_up(str(landing))
    assert (commits_dir / f"{last_batch_id}").exists()


def test_late_session_replaces_last_touch_only_if_ranked_higher(spark, output, landing):
    job = LastTouchJob(spark, output)
    initial_sessions = [
        visit(5, "2022-01-01", "Mail"),
        visit(5, "2022-01-02", "Mail"),
        visit(None, "2025-06-01", "Search"),
    ]
    job.catch_up(
        write_landing_files(
            landing, web_sessions=[*initial_sessions, visit(1, "2021-12-31", "Old")]
        )
    )
    files_before = list_data_files(output)

    late_sessions = [
        visit(4, "2022-01-01", "Social"),
        visit(6, "2022-01-02", None),
        visit(9, "2022-01-02", "X", user_id=None),
    ]
    job.catch_up(write_landing_files(landing, web_sessions=late_sessions))
    replay_last_batch(job, landing)

    assert to_multiset(
        job.result().select("attribution_date", "ga_session_id", "channel_group")
    ) == {
        (date(2022, 1, 1), 5, "Mail"): 1,
        (date(2022, 1, 2), 6, None): 1,
        (date(2025, 6, 1), None, "Search"): 1,
    }
    assert files_before < list_data_files(output)


def test_orders_are_attributed_regardless_of_arrival_order(spark, output, landing):
    job = OrderAttributionJob(spark, output)
    orders = [
        header(1, "2022-01-01", "a"),
        header(3, "2022-03-01", "c", customer_id=None),
    ]
    job.catch_up(
        write_landing_files(
            landing,
            order_headers=orders,
            web_sessions=[visit(1, "2022-02-01", "Search")],
        )
    )
    attributed = to_multiset(job.result().select("order_id", "channel_group"))
    assert attributed == {(1, "Unidentified"): 1, (3, "Unidentified"): 1}

    orders += [
        header(2, "2022-02-01", "b"),
        header(1, "2022-01-01", "a", order_status="CANCELLED"),
    ]
    sessions = [visit(1, "2022-01-01", "Mail"), visit(0, "2022-02-01", "Social")]
    job.catch_up(
        write_landing_files(landing, order_headers=orders, web_sessions=sessions)
    )
    replay_last_batch(job, landing)
    attributed = to_multiset(job.result().select("order_id", "channel_group"))
    assert attributed == {(1, "Mail"): 1, (2, "Search"): 1, (3, "Unidentified"): 1}


@pytest.mark.parametrize("kind", [LastTouchJob, OrderAttributionJob, CustomerStateJob])
def test_single_row_batch_writes_one_row_without_rewriting_files(
    spark, output, landing, kind
):
    def make_batch(customer_ids: str, batch_number: int) -> dict:
        return {
            "web_sessions": [
                visit(batch_number, "2025-12-01", "Mail", customer_id)
                for customer_id in customer_ids
            ],
            "order_headers": [
                header(ord(customer_id), "2025-12-01", "a", customer_id)
                for customer_id in customer_ids
                if batch_number == 1
            ],
            "order_lines": [
                line(f"{customer_id}{batch_number}", "2025-12-01", customer_id)
                for customer_id in customer_ids
            ],
        }

    job = kind.for_day(spark, output, date(2025, 12, 15))
    job.catch_up(write_landing_files(landing, **make_batch("abcdefgh", 1)))
    files_before = list_data_files(output)
    job.catch_up(write_landing_files(landing, **make_batch("c", 2)))
    assert files_before < list_data_files(output)
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in list_data_files(output) - files_before
        )
        == 1
    )
    assert job.result().count() == 8


def test_serve_detects_hot_keys_and_rolls_over_to_next_month(spark, output, landing):
    write_landing_files(
        landing, order_lines=[line("a", "2025-11-30"), line("b", "2025-12-01")]
    )
    november_job, december_job = (
        CustomerStateJob(spark, output, date(2025, month, 1)) for month in (11, 12)
    )

    def fake_today() -> date:
        return (
            date(2025, 12, 1)
            if Path(november_job.progress_dir).exists()
            else date(2025, 11, 30)
        )

    CustomerStateJob.serve(spark, str(landing), output, today=fake_today)
    assert december_job.result().select(
        "total_roll", "total_curr", "lifecycle_overall"
    ).collect() == [(1, 1, "recurring")]
    assert Path(december_job.progress_dir, "hot_lines").exists()
    state_partitions = list(
        Path(december_job.progress_dir, "state", "0").glob("[0-9]*")
    )
    assert len(state_partitions) == spark.sparkContext.defaultParallelism


def test_daily_sales_count_duplicate_rows_but_not_replayed_batches(
    spark, output, landing
):
    job = DailySalesJob(spark, output)
    sale = line("a", "2022-01-01", brand_name=None)
    job.catch_up(
        write_landing_files(
            landing,
            order_lines=[
                sale,
                line("b", "2025-12-31", revenue_amount=None, quantity=None),
            ],
        )
    )
    job.catch_up(
        write_landing_files(
            landing,
            order_lines=[sale, sale | {"revenue_amount": "-25.00", "quantity": -3}],
        )
    )
    replay_last_batch(job, landing)
    assert to_multiset(job.result()) == {
        (date(2022, 1, 1), None, "SUPPLEMENT", 3, -5, -1): 1,
        (date(2025, 12, 31), "North", "SUPPLEMENT", 1, 0, 0): 1,
    }


@pytest.mark.parametrize("salted", [False, True])
def test_customer_state_deduplicates_line_ids_per_period_across_batches(
    spark, output, landing, salted
):
    job = CustomerStateJob(spark, output, date(2025, 12, 15))
    duplicate_lines = [line("a", "2024-05-01")] * 20
    if salted:
        job.hot_lines.find(
            rows_per_task=5, line=make_source_df(spark, "order_lines", duplicate_lines)
        )
    write_landing_files(
        landing,
        order_lines=[
            *duplicate_lines,
            line("b", "2023-12-01", "bo"),
            line("c", "2023-11-30", "cy"),
        ],
    )
    write_landing_files(
        landing,
        order_lines=[
            line("a", "2025-02-01"),
            line("b", "2025-12-31", "bo"),
            line(None, "2025-01-01", "di"),
        ],
    )
    query = job.start(str(landing), files_per_batch=1)
    query.awaitTermination()
    assert len(query.lastProgress.stateOperators) == 2 + salted
    replay_last_batch(job, landing)
    assert to_multiset(job.result()) == {
        ("ana", 0, 1, 0, "inactive", date(2025, 2, 1)): 1,
        ("bo", 1, 0, 1, "recovered", date(2025, 12, 31)): 1,
        ("di", 0, 0, 0, "error", date(2025, 1, 1)): 1,
    }


@pytest.mark.parametrize("salted", [False, True])
def test_crm_join_window_is_exactly_thirty_days_and_expired_state_is_evicted(
    spark, settings, output, landing, salted
):
    # This time zone has a DST transition within the 30-day window, which must not shift the window's end.
    settings({"spark.sql.session.timeZone": "Europe/Lisbon"})
    job = CrmMatchJob(spark, output)
    lines = [line("a", "2022-03-01")] * 5 + [line(None, "2022-03-01")]
    if salted:
        duplicate_interactions_df = make_source_df(
            spark, "crm_interactions", [make_interaction("a", "2022-01-01")] * 3
        )
        job.hot_lines.find(
            rows_per_task=1,
            line=make_source_df(spark, "order_lines", lines),
            crm=duplicate_interactions_df,
        )
    interactions = [
        make_interaction("b", "2022-03-01"),
        make_interaction(None, "2022-03-01"),
    ]
    job.catch_up(
        write_landing_files(landing, order_lines=lines, crm_interactions=interactions)
    )

    lines = [
        line("b", "2022-03-31"),
        line("b", "2022-03-31", loaded_at="2022-03-31 00:00:00.000001"),
    ]
    interactions = [make_interaction("a", "2022-03-31")] * 2 + [
        make_interaction("a", "2022-03-31 00:00:00.000001")
    ]
    write_landing_files(landing, order_lines=lines, crm_interactions=interactions)
    write_landing_files(
        landing,
        order_lines=[line("y", "2023-01-01")],
        crm_interactions=[make_interaction("z", "2023-01-01")],
    )
    query = CrmMatchJob(spark, output).start(str(landing))
    query.awaitTermination()

    assert to_multiset(job.result().select("order_line_id")) == {("a",): 10, ("b",): 1}
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_crm_matches_include_rows_with_placeholder_arrival_timestamps(
    spark, output, landing
):
    job = CrmMatchJob(spark, output)
    lines = [line("a", "2022-03-01", loaded_at="1970-01-01")]
    interactions = [make_interaction("a", "1969-12-31")]
    job.catch_up(
        write_landing_files(landing, order_lines=lines, crm_interactions=interactions)
    )
    assert job.result().count() == 1


def test_out_of_order_crm_row_is_quarantined(spark, output, landing):
    job = CrmMatchJob(spark, output)
    lines = [line("a", "2022-03-01"), line("b", "2022-03-10")]
    job.catch_up(
        write_landing_files(
            landing,
            order_lines=lines,
            crm_interactions=[make_interaction("z", "2022-03-10")],
        )
    )
    job.catch_up(
        write_landing_files(
            landing,
            crm_interactions=[
                make_interaction("a", "2022-03-05"),
                make_interaction("b", "2022-03-09"),
            ],
        )
    )
    replay_last_batch(job, landing)
    assert to_multiset(job.result().select("order_line_id")) == {("b",): 1}
    assert to_multiset(job.quarantine.read().select("order_line_id", "journey")) == {
        ("a", "welcome"): 1
    }


def test_streaming_feed_validation_matches_batch_load(spark, output, landing):
    records = [
        ("", f"\ufeff{HEADER}"),
        ("_late.csv", make_csv_record(product_category='"two\nlines"')),
    ]
    job = FeedIngestJob(spark, output)
    job.catch_up(
        write_landing_files(
            landing,
            order_csv_lines=[
                {"file_name": name, "line_text": text} for name, text in records
            ],
        )
    )
    assert sorted(row[:5] for row in job.result().collect()) == [
        ("", 0, 0, 0, 1),
        ("_late.csv", 0, 1, 0, 0),
    ]


def test_each_feed_file_is_ingested_exactly_once(spark, output, landing):
    job = FeedFolderIngestJob(spark, output)
    feed_dir = landing / "order_csv"
    feed_dir.mkdir(parents=True)
    sale = make_csv_record(order_date="2024-01-02", revenue_amount="1.50")
    (feed_dir / "a+b é.csv").write_bytes(
        "\r\n".join([HEADER, sale, "", sale, HEADER]).encode()
    )
    job.catch_up(str(landing))

    # These lines are intentionally malformed.
    (feed_dir / "bad.csv").write_text(
        f'{HEADER}\n"open\n{make_csv_record(quantity="many")}\n'
    )
    (feed_dir / "_late.csv").write_text(sale)
    job.catch_up(str(landing))
    replay_last_batch(job, landing)

    assert to_multiset(job.result()) == {
        ("_late.csv", *[None] * 7): 1,
        ("a+b é.csv", 3, 2, 0, 0, 3, date(2024, 1, 2), date(2024, 1, 2)): 1,
        ("bad.csv", 1, 0, 1, 1, 0, None, None): 1,
    }
    assert job.orders.read().count() == 2
    assert to_multiset(job.quarantine.read().select("line_text", "reject_reason")) == {
        ('"open', "shape"): 1,
        (make_csv_record(quantity="many"), "value"): 1,
    }


def test_job_resumes_after_history_replay_but_rejects_second_replay(
    spark, tmp_path, output, landing
):
    job = DailySalesJob(spark, output)
    history = write_sources(tmp_path / "history", order_lines=[line("a", "2022-01-01")])
    replay(job, history, str(landing), deliveries=1)
    job.catch_up(write_landing_files(landing, order_lines=[line("b", "2022-01-01")]))
    with pytest.raises(ValueError, match="new folders"):
        replay(job, history, str(landing))
    assert job.result().select("line_rows").collect() == [(2,)]
