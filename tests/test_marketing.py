"""Tests for channel removal effects against a brute-force reference, and for holdout group assignment."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from ebbflow.definitions import render_definition
from ebbflow.marketing import paths, queries
from ebbflow.marketing.experiments import assign_holdout_groups
from ebbflow.period import REPORTING_PERIOD
from ebbflow.plans.sales import read_sales
from ebbflow.sources.folders import ScratchSpace
from tests.comparing import assert_matches_sql, to_multiset, run_sql
from tests.rows import make_source_df, header, visit

START, CONVERTED, LOST = range(3)


def conversion_probability(transitions: dict, removed_channel: str | None) -> float:
    probs = defaultdict(float, {CONVERTED: 1.0})
    for _ in range(400):
        for source in transitions.keys() - {removed_channel}:
            probs[source] = (
                sum(probs[target] * n for target, n in transitions[source].items())
                / transitions[source].total()
            )
    return probs[START]


@pytest.mark.parametrize("sources", ["messy_dir", "small_dir"])
def test_removal_effects_match_brute_force(spark, request, sources):
    source_dir = request.getfixturevalue(sources)
    sql = f"SELECT customer_id, min(order_date) FROM ({render_definition('digital_orders')}) GROUP BY ALL"
    conversion_dates = dict(run_sql(sql, source_dir))
    channels_by_user = defaultdict(list)
    for user, day, _, channel, _ in run_sql(
        f"{render_definition('last_touches')} ORDER BY attribution_date", source_dir
    ):
        if channel is not None and day <= conversion_dates.get(user, day):
            channels_by_user[user].append(channel)
    transitions = defaultdict(Counter)
    for user, channels in channels_by_user.items():
        for source, target in pairwise(
            [START, *channels, CONVERTED if user in conversion_dates else LOST]
        ):
            transitions[source][target] += 1
    baseline = conversion_probability(transitions, None)
    effects = {
        channel: 1 - conversion_probability(transitions, channel) / baseline
        for channel in transitions.keys() - {START}
    }

    rows = queries.channel_removal_effect(spark, source_dir).collect()
    assert {row.channel_group: row.removal_effect for row in rows} == pytest.approx(
        effects
    )
    assert {
        row.channel_group: row.credit_share * sum(effects.values()) for row in rows
    } == pytest.approx(effects)


@pytest.mark.parametrize(
    ("buyers", "effects"),
    [(["ana"], {"Search": 0.5, "Mail": 1.0}), ([], {"Search": None, "Mail": None})],
)
def test_removal_effects_for_small_markov_chain(spark, buyers, effects):
    sessions = [
        visit(1, "2022-01-01", "Search"),
        visit(2, "2022-01-02", "Mail"),
        visit(1, "2022-01-01", "Search", "bo"),
        visit(1, "2022-01-01", "Mail", "cy"),
    ]
    orders_df = make_source_df(
        spark,
        "order_headers",
        [header(1, "2022-01-02", "a", buyer) for buyer in buyers],
    )
    with ScratchSpace(spark) as scratch:
        transitions_df = paths.count_path_transitions(
            orders_df, make_source_df(spark, "web_sessions", sessions)
        )
        rows = paths.compute_removal_effects(transitions_df, scratch).collect()
    assert {row.channel_group: row.removal_effect for row in rows} == pytest.approx(
        effects
    )


def test_removal_effects_for_cyclic_chain_with_many_channels(spark):
    channels = [f"channel {i}" for i in range(600)]
    transitions = {START: Counter({channels[0]: 3, channels[598]: 1})}
    for i, channel in enumerate(channels):
        outgoing = {channel: 1, channels[i - 1]: 2, channels[i - 599]: 4}
        transitions[channel] = Counter({**outgoing, CONVERTED: 15 + i % 3, LOST: 1})
    rows = [
        (source or None, target, n, 0)
        for source in transitions
        for target, n in transitions[source].items()
        if target in channels
    ]
    rows += [
        (
            channel,
            None,
            transitions[channel][CONVERTED] + 1,
            transitions[channel][CONVERTED],
        )
        for channel in channels
    ]
    with ScratchSpace(spark) as scratch:
        transitions_df = spark.createDataFrame(
            rows, "source string, target string, steps long, conversions long"
        )
        effects = dict(
            paths.compute_removal_effects(transitions_df, scratch)
            .drop("credit_share")
            .collect()
        )
    assert effects.keys() == set(channels)
    baseline = conversion_probability(transitions, None)
    for channel in (channels[0], channels[3], channels[599]):
        assert effects[channel] == pytest.approx(
            1 - conversion_probability(transitions, channel) / baseline
        )


def test_holdout_is_ten_percent_per_state_regardless_of_row_order(spark, messy_dir):
    sales_df = read_sales(spark, messy_dir)
    assignments_df = assign_holdout_groups(sales_df, REPORTING_PERIOD)
    sql = f"SELECT customer_cpf, lifecycle_overall FROM ({render_definition('current_states')})"
    assert_matches_sql(assignments_df.drop("interaction_group"), sql, messy_dir)

    rows = to_multiset(assignments_df)
    state_counts = Counter(state for _, state, _ in rows)
    control_counts = Counter(state for _, state, group in rows if group == "control")
    assert control_counts == {
        state: math.ceil(count / 10) for state, count in state_counts.items()
    }
    assert (
        to_multiset(
            assign_holdout_groups(
                sales_df.union(sales_df).repartition(5), REPORTING_PERIOD
            )
        )
        == rows
    )
    assert (
        to_multiset(
            assign_holdout_groups(sales_df, REPORTING_PERIOD, experiment="another")
        )
        != rows
    )


def test_control_group_is_independent_of_tax_id_and_recency(spark, medium_dir):
    groups = dict(
        queries.crm_holdout_sample(spark, medium_dir)
        .drop("lifecycle_overall")
        .collect()
    )
    for order_by in ("customer_cpf", "last_order_date, customer_cpf"):
        sql = f"SELECT customer_cpf FROM ({render_definition('current_states')}) ORDER BY {order_by}"
        in_control = [
            groups[tax_id] == "control" for (tax_id,) in run_sql(sql, medium_dir)
        ]
        for half in (in_control[: len(groups) // 2], in_control[len(groups) // 2 :]):
            assert 0.07 <= sum(half) / len(half) <= 0.13
