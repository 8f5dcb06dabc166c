"""Boundary-condition tests for the investigation rules."""

import random
from datetime import timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from tallywatch import as_transactions
from tallywatch.plans.dimensions.segments import count_by_segment
from tallywatch.plans.investigation.cards import find_duplicate_charges, propagate_risk
from tallywatch.plans.investigation.incidents import (
    merge_into_episodes,
    find_co_spiking_orders,
)
from tallywatch.plans.investigation.services import find_top_contributing_services
from tests.awkward import SCHEMAS
from tests.support import assert_same_rows, day, make_df, noon, collect_rows

ANOMALY_SCHEMA = (
    "orderservice bigint, transaction_date date, txn_count bigint, z_score double"
)


def transactions(spark, rows):
    return as_transactions(make_df(spark, SCHEMAS["service_transactions"], rows))


def test_finds_each_pair_once_when_large_customer_is_split_across_tasks(harsh_spark):
    rng = random.Random(0)
    spikes = {
        order: set(rng.sample(range(6), rng.randint(1, 4))) for order in range(60)
    }
    expected = [
        (
            a,
            b,
            1,
            len(overlap),
            day(min(overlap)),
            day(max(overlap)),
            len(overlap) / len(spikes[a] | spikes[b]),
        )
        for a, b in combinations(range(50), 2)
        if len(overlap := spikes[a] & spikes[b]) >= 2
    ]
    spike_rows = [
        (order, day(offset), 9, 4.0) for order in spikes for offset in spikes[order]
    ]
    dip_rows = [
        (order, day(offset), 1, -4.0) for order in spikes for offset in (10, 11)
    ]
    order_rows = [(order, 1 if order < 50 else None) for order in spikes]
    pairs_df = find_co_spiking_orders(
        make_df(harsh_spark, ANOMALY_SCHEMA, spike_rows + dip_rows),
        make_df(harsh_spark, "orderservice bigint, customer_id bigint", order_rows),
        orders_per_task=3,
    )
    assert_same_rows(pairs_df, expected)


def test_episode_ends_at_date_gap_or_direction_change(spark):
    scores = {0: 3.0, 1: 5.0, 2: -4.0, 3: 3.5, 5: 3.5}
    anomalies_df = make_df(
        spark,
        ANOMALY_SCHEMA,
        [(None, day(offset), 2, z) for offset, z in scores.items()],
    )
    assert sorted(
        row[1:] for row in collect_rows(merge_into_episodes(anomalies_df))
    ) == [
        (day(0), day(1), "spike", 2, 4, 5.0),
        (day(2), day(2), "dip", 1, 2, -4.0),
        (day(3), day(3), "spike", 1, 2, 3.5),
        (day(5), day(5), "spike", 1, 2, 3.5),
    ]


def test_attributes_dip_to_missing_service(spark):
    billed_services = [
        (offset, code) for offset in range(9) for code in ("oil", "oil", None)
    ] + [(9, None)]
    rows = [
        {"orderservice": 1, "transaction_timestamp": noon(offset), "service_code": code}
        for offset, code in billed_services
    ]
    assert collect_rows(find_top_contributing_services(transactions(spark, rows))) == [
        (1, day(9), 1, "oil", 0, 1.8)
    ]


def test_duplicate_charge_window_includes_ten_minute_boundary(spark):
    base_row = {"orderservice": 1, "card_token": "made-up", "amount": Decimal(5)}
    charges = [(1, 0), (1, 0), (2, 600_000_000), (3, 1_200_000_001), (3, 1_200_000_002)]
    rows = [
        base_row
        | {
            "transaction_id": transaction_id,
            "transaction_timestamp": noon(0) + timedelta(microseconds=micros),
        }
        for transaction_id, micros in charges
    ]
    duplicates_df = find_duplicate_charges(transactions(spark, rows))
    assert collect_rows(duplicates_df.select("transaction_id", "previous_id")) == [
        (2, 1)
    ]


def test_propagates_risk_for_two_steps(spark):
    edges_df = make_df(
        spark,
        "orderservice bigint, card_token string",
        [(1, "a"), (2, "a"), (2, "b"), (3, "c")],
    )
    seeds_df = make_df(spark, "orderservice bigint", [(1,), (1,), (9,)])
    expected = [(1, True, 1, 0.625), (2, False, 2, 0.0625), (3, False, 1, 0.0)]
    assert_same_rows(propagate_risk(edges_df, seeds_df, steps=2), expected)
    with pytest.raises(ValueError, match="even number"):
        propagate_risk(edges_df, seeds_df, steps=3)


def test_assigns_each_transaction_to_its_point_in_time_segment(harsh_spark, awkward):
    customer_by_order = {order[0]: order[1] for order in awkward["service_orders"]}
    expected = {}
    for row in awkward["service_transactions"]:
        if event_time := row["transaction_timestamp"]:
            prior_versions = [
                (valid_from, version, segment)
                for version, customer, segment, valid_from in awkward[
                    "customer_segments"
                ]
                if customer == customer_by_order.get(row["orderservice"])
                and valid_from <= event_time
            ]
            key = (
                (max(prior_versions)[2] if prior_versions else None) or "unknown",
                event_time.date(),
            )
            expected[key] = expected.get(key, 0) + 1

    transactions_df, orders_df, segments_df = (
        make_df(harsh_spark, SCHEMAS[name], awkward[name])
        for name in ("service_transactions", "service_orders", "customer_segments")
    )
    counts_df = count_by_segment(
        as_transactions(transactions_df), orders_df, segments_df
    )
    assert_same_rows(counts_df, [(*key, count) for key, count in expected.items()])
