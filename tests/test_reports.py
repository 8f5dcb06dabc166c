"""Tests for reports on synthetic series: filters, metrics, ranking and published output."""

from datetime import date

import pytest

from tallywatch import (
    Thresholds,
    Warehouse,
    count_daily,
    detect,
    keep_dates,
    keep_orders,
    refresh_report,
    score,
)
from tallywatch.operators.results import (
    annotate_anomalies,
    select_chart_rows,
    headline,
    strongest,
    filter_transactions_by_order_days,
)
from tallywatch.operators.scope import order_list
from tallywatch.plans.reports import saved
from tallywatch.plans.reports.controls import ReportControls
from tests.support import (
    SERIES,
    assert_matches_plain_sql,
    day,
    make_df,
    collect_rows,
    make_transactions_df,
)


@pytest.fixture(scope="module")
def transactions(spark):
    return make_transactions_df(spark, SERIES, "string")


@pytest.mark.parametrize(
    ("start", "orders", "thresholds", "expected"),
    [
        (None, None, Thresholds(), (710, 4, 25, 25 / 710)),
        (None, None, Thresholds(min_txn_count=2), (710, 3, 24, 24 / 710)),
        (None, None, Thresholds(2.5, min_days=5), (710, 5, 125, 125 / 710)),
        (day(1), None, Thresholds(), (669, 3, 23, 23 / 669)),
        (None, ["spike", None], Thresholds(), (60, 1, 22, 22 / 60)),
        (None, [], Thresholds(), (710, 4, 25, 25 / 710)),
        (None, ["flat"], Thresholds(), (60, 0, 0, 0)),
        (date(2025, 1, 1), None, Thresholds(), (0, 0, 0, 0)),
    ],
)
def test_headline_metrics(transactions, start, orders, thresholds, expected):
    filtered_df = keep_orders(keep_dates(transactions, start), orders)
    assert collect_rows(headline(score(count_daily(filtered_df)), thresholds)) == [
        expected
    ]


@pytest.mark.parametrize(
    ("entries", "rows"),
    [([], 710), ([None], 0), (["flat", "flat", None, "absent"], 60)],
)
def test_order_filter_accepts_dataframe(spark, transactions, entries, rows):
    filtered_df = keep_orders(
        transactions,
        make_df(spark, "orderservice string", [(entry,) for entry in entries]),
    )
    assert (filtered_df.columns, filtered_df.count()) == (transactions.columns, rows)


def test_ranking_breaks_ties_by_order_id(transactions):
    anomalies_df = detect(transactions)
    assert [row[:2] for row in collect_rows(strongest(anomalies_df))] == [
        (1, "dip"),
        (2, "spike"),
        (3, None),
        (4, "edge"),
    ]
    assert [row[1] for row in collect_rows(strongest(anomalies_df, limit=1))] == ["dip"]


def test_null_order_is_not_flagged_or_matched_to_transactions(transactions):
    series = collect_rows(annotate_anomalies(score(count_daily(transactions))))
    assert {row[0] for row in series if row[-1]} == {"spike", "dip", "edge"}
    assert [row[3:] for row in series if not row[-1]] == [
        (None, None, None, False)
    ] * 96
    assert (
        filter_transactions_by_order_days(transactions, detect(transactions)).count()
        == 25
    )


def test_limits_keep_lowest_order_ids_with_nulls_first(transactions):
    assert collect_rows(order_list(transactions, limit=3)) == [
        (None,),
        ("dip",),
        ("edge",),
    ]
    points = collect_rows(
        select_chart_rows(
            annotate_anomalies(score(count_daily(transactions))), limit=18
        )
    )
    assert [row[:2] for row in points] == [(None, day(i)) for i in range(17)] + [
        ("dip", day(0))
    ]


def test_order_list_applies_date_filter_but_not_order_filter(
    spark, transactions, tmp_path
):
    transactions.createOrReplaceTempView("hand_made")
    report = refresh_report(
        Warehouse(spark),
        ["no.such.table", "hand_made"],
        start=day(17),
        orders=["dip"],
        output_dir=str(tmp_path),
    )
    assert report.source_table == "hand_made"
    assert collect_rows(report.orders) == [("dip",), ("gappy",), ("spike",)]
    filtered_range = (day(17), day(19))
    table_range = (day(0), day(27))
    assert collect_rows(report.headline) == [
        (*filtered_range, 43, 0, 0, 0.0, "hand_made", 3, *table_range)
    ]
    assert (report.top_anomalies.count(), report.chart_series.count()) == (0, 3)


def test_saved_reports_above_broadcast_limit(harsh_spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(saved, "MAX_BROADCAST_REQUESTS", 0)
    assert_matches_plain_sql(
        saved.saved_reports(harsh_spark, awkward_dir), saved.saved_reports, awkward_dir
    )


def test_each_request_lists_lowest_order_ids_in_its_date_range(
    spark, transactions, tmp_path
):
    date_ranges = [
        (1, None, None),
        (2, day(17), None),
        (3, day(5), day(4)),
        (4, day(20), day(999)),
    ]
    requests_df = make_df(
        spark, "request_id bigint, start_date date, end_date date", date_ranges
    )
    controls = ReportControls(spark, str(tmp_path))
    published_df = controls.publish(
        count_daily(transactions), requests_df, list_limit=2
    )
    assert [row[-1] for row in sorted(collect_rows(published_df))] == [8, 3, 0, 1]
    assert sorted(collect_rows(controls.order_lists.read())) == [
        (1, 1, None),
        (1, 2, "dip"),
        (2, 1, "dip"),
        (2, 2, "gappy"),
        (4, 1, "gappy"),
    ]
