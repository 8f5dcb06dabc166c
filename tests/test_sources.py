"""Tests for table discovery, column validation, and timestamp and message parsing."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tallywatch import Warehouse, as_transactions
from tallywatch.plans.loading.audit import audit_tables
from tallywatch.sources.feed import parse_messages
from tallywatch.sources.transactions import open_transactions
from tests.support import make_df, noon, collect_rows

VALID_TIMESTAMPS = {
    "2024-03-01": datetime(2024, 3, 1),
    " 2024-03-01 23:59:59.999999  ": datetime(2024, 3, 1, 23, 59, 59, 999999),
    "2024-03-01T23:30:00-03:00": datetime(2024, 3, 2, 2, 30),
    "2024-03-01 00:10:00.5+05:30": datetime(2024, 2, 29, 18, 40, 0, 500000),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
    "2024-11-03T06:30:00Z": datetime(2024, 11, 3, 6, 30),
    "1500-01-01T00:00:00Z": datetime(1500, 1, 1),
}
# Synthetic malformed timestamps.
INVALID_TIMESTAMPS = [
    "",
    "junk",
    "now",
    "2024",
    "2024-3-1",
    "01/03/2024",
    "0000-01-01",
    "2023-02-29",
    "2024-03-01Z",
    "2024-03-01\n",
    "\t2024-03-01",
    "2024-03-01 10:00",
    "2024-03-01 24:00:00",
    "2024-03-01 23:59:60",
    "2024-03-01 10:00:00.",
    "2024-03-01 10:00:00.1234567",
    "2024-03-01 10:00:00 UTC",
    "2024-03-01T10:00:00+25:00",
    "2024-03-01T10:00:00+01:60",
    "２０２４-03-01",
]


def test_timestamp_parsing_ignores_session_time_zone(harsh_spark):
    expected = VALID_TIMESTAMPS | dict.fromkeys([None, *INVALID_TIMESTAMPS])
    source_df = make_df(
        harsh_spark, "entity string, ts string", [(text, text) for text in expected]
    )
    actual = collect_rows(as_transactions(source_df, "entity", "ts", strict=False))
    assert actual == [(text, ts, ts and ts.date()) for text, ts in expected.items()]


def test_supports_spark_timestamp_formats_and_custom_time_zone(harsh_spark):
    source_df = make_df(harsh_spark, "entity int, ts string", [(1, "2024-3-1 22:30")])
    transactions_df = as_transactions(
        source_df, "entity", "ts", iso_only=False, day_zone="America/New_York"
    )
    assert collect_rows(transactions_df) == [
        (1, datetime(2024, 3, 2, 3, 30), date(2024, 3, 1))
    ]


def test_strict_mode_accepts_null_but_raises_on_unparsable_timestamp(spark):
    def load_transactions(text):
        return as_transactions(
            make_df(spark, "entity int, ts string", [(1, text)]),
            "entity",
            "ts",
            name="till",
        )

    assert collect_rows(load_transactions(None)) == [(1, None, None)]
    with pytest.raises(Exception, match="Unparsable ts in till: 2024-02-30"):
        load_transactions("2024-02-30").collect()


@pytest.mark.parametrize(
    ("kind", "value", "expected"),
    [
        ("timestamp_ntz", datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 2, 30)),
        (
            "timestamp",
            datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc),
            datetime(2024, 3, 10, 2, 30),
        ),
        ("date", date(2024, 3, 10), datetime(2024, 3, 10)),
        ("bigint", 1710037800, datetime(2024, 3, 10, 2, 30)),
    ],
)
def test_converts_non_string_time_columns(harsh_spark, kind, value, expected):
    source_df = make_df(harsh_spark, f"entity int, ts {kind}", [(1, value)])
    assert collect_rows(as_transactions(source_df, "entity", "ts")) == [
        (1, expected, date(2024, 3, 10))
    ]
    for time_zone in ("America/New_York", "America/Sao_Paulo"):
        local_date = date(2024, 3, 10 if kind == "date" else 9)
        assert collect_rows(
            as_transactions(source_df, "entity", "ts", day_zone=time_zone)
        ) == [
            (1, expected, local_date),
        ]


def test_extra_columns_pass_through_and_conflicting_columns_are_replaced(spark):
    schema = """
        `shop.id` int, at timestamp_ntz, Transaction_Date string, orderservice string,
        `a b` array<int>"""
    transactions_df = as_transactions(
        make_df(spark, schema, [(1, noon(0), "x", "y", [2])]), "shop.id", "at"
    )
    assert transactions_df.columns == [
        "orderservice",
        "transaction_timestamp",
        "transaction_date",
        "a b",
    ]
    assert collect_rows(transactions_df) == [(1, noon(0), date(2024, 1, 1), [2])]


@pytest.fixture(scope="module")
def catalog(spark):
    session = spark.newSession()
    tables = {
        "good": (
            "entity string, ts string",
            [("a", "2024-03-01"), (None, None), ("", "junk")],
        ),
        "no_time": ("entity string", []),
        "longer_name": ("entity_id string, ts string", []),
        "other_case": ("ENTITY string, ts string", []),
    }
    for name, (schema, rows) in tables.items():
        make_df(session, schema, rows).createTempView(name)
    session.sql("CREATE DATABASE IF NOT EXISTS billing")
    session.sql(
        "CREATE TABLE IF NOT EXISTS billing.facts (entity string, ts timestamp) USING parquet"
    )
    return Warehouse(session)


def test_first_readable_candidate_is_used(catalog):
    table_name, _ = open_transactions(
        catalog,
        ["no.such.table", "billing.gone", "billing.facts", "good"],
        "entity",
        "ts",
    )
    assert table_name == "billing.facts"


def test_no_readable_candidate_error_lists_attempted_and_existing_tables(catalog):
    with pytest.raises(
        ValueError,
        match="Tried: no.such.table, billing.gone. Existing.*good.*billing.facts",
    ):
        catalog.open_first(["no.such.table", "billing.gone"])


@pytest.mark.parametrize(
    ("table", "column"),
    [("no_time", "ts"), ("longer_name", "entity"), ("other_case", "entity")],
)
def test_missing_column_error_includes_table_and_column(catalog, table, column):
    with pytest.raises(
        ValueError, match=f"Table {table} has no column named '{column}'"
    ):
        open_transactions(catalog, [table, "good"], "entity", "ts")


def test_directory_warehouse_skips_corrupt_table(spark, tmp_path):
    (tmp_path / "damaged.parquet").write_text("not Parquet")
    spark.range(3).write.parquet(str(tmp_path / "sound.parquet"))
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.tables() == ["damaged", "sound"]
    assert warehouse.open_first(["missing", "damaged", "sound"])[0] == "sound"


def test_audit_reports_each_candidate(catalog):
    audit = audit_tables(
        catalog,
        ["good", "billing.facts", "no_time", "other_case", "no.such.table"],
        "entity",
        "ts",
    )
    assert collect_rows(audit.findings) == [
        ("good", True, True, True, 3, 1, 1, 1),
        ("billing.facts", True, True, True, 0, 0, 0, 0),
        ("no_time", True, True, False, None, None, None, None),
        ("other_case", True, False, True, None, None, None, None),
        ("no.such.table", False, False, False, None, None, None, None),
    ]
    assert audit.existing_tables == [
        "good",
        "longer_name",
        "no_time",
        "other_case",
        "billing.facts",
    ]
    assert "billing" in catalog.namespaces()


def test_audit_defaults_to_all_catalog_tables(catalog):
    findings_df = audit_tables(
        catalog, entity_column="entity", time_column="ts"
    ).findings
    assert [row[0] for row in collect_rows(findings_df)] == catalog.tables()


def message(transaction_id="1", time='"2024-03-01"', amount="5", extra=""):
    fields = f'"transaction_id":{transaction_id},"orderservice":2,"transaction_timestamp":{time}'
    return f'{{{extra}{fields},"amount":{amount}}}'


def test_message_rejection_reasons(spark):
    # Synthetic payloads, most of them deliberately invalid.
    payloads_by_reason = {
        None: [
            message(),
            f" {message()}\n",
            message(extra='"end_mark":[{}],'),
            message("-9223372036854775808"),
        ],
        "malformed": [
            None,
            "",
            "null",
            "12",
            f"[{message()}]",
            message()[:-1],
            message() + "]",
            message() + message(),
            f"{message()},{message()}",
            message().replace('"', "'"),
            message(amount="NaN"),
            message(amount="05"),
            message(amount="[1,}"),
            message(extra='"x":tru,'),
        ],
        "bad_id": [
            "{}",
            *map(
                message,
                ['"1"', "1.0", "1e2", "true", "null", "[1]", "9223372036854775808"],
            ),
        ],
        "bad_time": [
            message(time=time)
            for time in ["null", "20240301", '"soon"', '["2024-03-01"]']
        ],
    }
    expected = [
        (payload, reason)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    parsed_df = parse_messages(
        make_df(spark, "payload string", [(payload,) for payload, _ in expected])
    )
    assert collect_rows(parsed_df.select("payload", "reason")) == expected


def test_amounts_are_rounded_half_up_or_null(spark):
    valid_amounts = {
        "1.005": "1.01",
        "-2.675": "-2.68",
        "1e2": "100",
        "7": "7",
        "9999999999.994": "9999999999.99",
    }
    invalid_amounts = ["9999999999.995", "1e999", '"12"', "true", "null", "{}"]
    parsed_df = parse_messages(
        make_df(
            spark,
            "payload string",
            [(message(amount=a),) for a in [*valid_amounts, *invalid_amounts]],
        )
    )
    expected = [*map(Decimal, valid_amounts.values()), *[None] * len(invalid_amounts)]
    assert collect_rows(parsed_df.select("amount", "reason")) == [
        (amount, None) for amount in expected
    ]
