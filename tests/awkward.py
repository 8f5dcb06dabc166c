"""Build a small warehouse of edge cases, or an empty one. All test data is synthetic.

Values are drawn from small pools, so ties, duplicate keys and boundary values are common. The data
is skewed: one order has over a third of the rows, and there is a hot card, customer and workshop.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table

SCHEMAS = {
    "service_transactions": """
        transaction_id bigint, orderservice bigint, transaction_timestamp timestamp_ntz,
        amount decimal(12,2), refund_of bigint, service_code string, quantity int, channel string,
        payment_method string, card_token string, technician_id bigint, note string,
        ingested_at timestamp_ntz""",
    "legacy_transactions": """
        transaction_id bigint, orderservice string, transaction_timestamp string,
        amount decimal(12,2), tags array<string>, till struct<model:string,lane:int>,
        note string""",
    "transaction_feed": "message_id bigint, received_at timestamp_ntz, payload string",
    "transaction_changes": """
        change_id bigint, transaction_id bigint, change_kind string, orderservice bigint,
        transaction_timestamp timestamp_ntz, amount decimal(12,2), changed_at timestamp_ntz""",
    "service_orders": """
        orderservice bigint, customer_id bigint, workshop_id bigint, parent_order bigint,
        opened_at timestamp_ntz, closed_at timestamp_ntz""",
    "customer_segments": """
        version_id bigint, customer_id bigint, segment string, valid_from timestamp_ntz""",
    "case_reviews": """
        review_id bigint, orderservice bigint, case_date date, verdict string,
        reviewed_at timestamp_ntz""",
    "watchlists": "list_name string, orderservice bigint",
    "workshops": "workshop_id bigint, district string, time_zone string",
    "report_requests": """
        request_id bigint, start_date date, end_date date, z_threshold decimal(2,1),
        min_days int, min_txn_count int, list_name string""",
    "lineitem": "l_suppkey bigint, l_shipdate timestamp_ntz",
    "events": "user_id bigint, event_type string, ts timestamp_ntz",
    "orders": "o_custkey bigint, o_orderdate timestamp_ntz",
}

START_TIME = datetime(2024, 2, 20)
HOT_ORDER = 7
SHORT_HISTORY_ORDERS = range(100, 112)
ORDERS = [-5, 0, *range(1, 45), *SHORT_HISTORY_ORDERS, 2**63 - 1]
AMOUNTS = [
    None,
    *map(
        Decimal, ["0.00", "0.01", "10.00", "10.00", "49.99", "-10.00", "9999999999.99"]
    ),
]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(hours=2, minutes=30),
    *[timedelta(hours=12, minutes=minutes) for minutes in (0, 0, 10, 15, 20, 60)],
    timedelta(hours=12, minutes=30, microseconds=1),
    timedelta(hours=23, minutes=55),
    timedelta(days=1, microseconds=-1),
]
TIME_ZONES = [
    "America/New_York",
    "Asia/Kathmandu",
    "Pacific/Kiritimati",
    "europe/lisbon",
    "+03:00",
    "EST",
    None,
]
BAD_TIMES = [
    None,
    "",
    "soon",
    "2024-02-30",
    "2024-03-01 24:00:00",
    "01/03/2024",
    "2024-3-1",
    "2024-03-01 10:00",
]
BAD_PAYLOADS = [
    None,
    "",
    "PING",
    "null",
    "[]",
    "{}",
    '{"transaction_id": 1, "orderservice": 2',
    '{"transaction_id": 1, "orderservice": 2, "transaction_timestamp": "2024-03-01"} and more',
    '{"transaction_id": "1", "orderservice": 2, "transaction_timestamp": "2024-03-01"}',
    '{"transaction_id": 1.0, "orderservice": 2, "transaction_timestamp": "2024-03-01"}',
    json.dumps(
        {
            "transaction_id": 2**63,
            "orderservice": 2,
            "transaction_timestamp": "2024-03-01",
        }
    ),
    '{"transaction_id": 1, "orderservice": 2, "transaction_timestamp": 20240301}',
]


def _generate_daily_counts(rng: random.Random, order_id: int | None) -> dict[int, int]:
    """Return the order's row count for each day offset."""
    if order_id == HOT_ORDER:
        baseline = {
            offset: rng.randint(19, 23) for offset in range(130) if offset != 60
        }
        return baseline | {19: 90, 20: 80, 40: 70, 75: 85, 100: 1, 101: 1}
    start_day = rng.choice([0, 10, 55])
    if order_id in SHORT_HISTORY_ORDERS:
        return {start_day + 2 * i: 1 for i in range(rng.randint(4, 9))} | {
            start_day: 1 if order_id % 3 else 12,
        }
    patterns = [
        {start_day + i: 1 for i in range(9)} | {start_day + 9: 2},
        {start_day + i: 6 for i in range(9)} | {start_day + 9: 1},
        {start_day + i: 2 for i in range(12)},
        {start_day + 3 * i: rng.choice([1] * 12 + [9]) for i in range(9)},
        {i: 1 for i in range(10, 80)} | {19: 9, 40: 9, rng.choice([41, 47, 48, 75]): 9},
        {start_day + i: 1 if i < 20 or i >= 45 else 4 for i in range(55)},
        {
            i: rng.choice([1, 1, 1, 2, 2, 3] * 4 + [7, 15])
            for i in range(start_day, 125)
            if i % 40 < 32
        },
    ]
    return patterns[-1] if order_id is None else patterns[order_id % len(patterns)]


def _generate_transactions(rng: random.Random) -> list[dict]:
    rows = []
    for order_id in [None, 999, *ORDERS]:
        cards = (
            [None, "hot"]
            if order_id == HOT_ORDER
            else [
                None,
                f"c{order_id}",
                f"c{rng.choice(ORDERS)}x",
            ]
        )
        for offset, count in _generate_daily_counts(rng, order_id).items():
            for i in range(count):
                timestamp = (
                    START_TIME + timedelta(days=offset) + rng.choice(TIMES_OF_DAY)
                )
                row = {
                    "transaction_id": rng.choice(
                        [len(rows)] * 30 + [1, len(rows) // 2]
                    ),
                    "orderservice": order_id,
                    "transaction_timestamp": timestamp,
                    "amount": rng.choice(AMOUNTS[:-1] * 30 + AMOUNTS),
                    "refund_of": rng.choice(
                        [None] * 12 + [1, len(rows) - 1, len(rows) - 20]
                    ),
                    "service_code": rng.choice([None, "", "A", "a", "É", "～", "🔧"]),
                    "quantity": rng.choice([None, -1, 0, 1, 1, 3]),
                    "channel": rng.choice(
                        [None, "", " ", "Web ", "web", "TÉLÉ", "\tweb", "unknown"]
                    ),
                    "payment_method": rng.choice([None, "card", " CARD", "cash"]),
                    "card_token": rng.choice(cards * 100 + ["", "hot", "HOT"]),
                    "technician_id": rng.choice([None, -1, 1, 2]),
                    "note": rng.choice([None, "", " padded "]),
                }
                if i and rng.random() < 0.1:
                    row = dict(rows[-1])
                ingestion_lag = timedelta(days=rng.choice([0] * 20 + [-1, 1, 2, 45]))
                rows.append(row | {"ingested_at": timestamp + ingestion_lag})
    rows += [row | {"transaction_timestamp": None} for row in rng.sample(rows, 60)]
    rng.shuffle(rows)
    return rows


def _generate_timestamp_string(
    rng: random.Random, timestamp: datetime | None
) -> str | None:
    if timestamp is None:
        return rng.choice(BAD_TIMES)
    variants = [str(timestamp), f" {timestamp} ", str(timestamp.date())]
    return rng.choice(
        variants
        + [
            timestamp.isoformat() + zone
            for zone in ("", "Z", "-03:00", "+05:45", "-00:30")
        ]
    )


def _generate_payload(rng: random.Random, row: dict) -> str:
    amount = rng.choice(
        [None, "12", True, 3, 1.005, -2.675, 1e2, 9999999999.994, 9999999999.995, [1]]
    )
    return json.dumps(
        {
            "detail": {"transaction_id": "nested", "note": 'a "quoted" }'},
            "transaction_id": row["transaction_id"],
            "orderservice": row["orderservice"],
            "transaction_timestamp": _generate_timestamp_string(
                rng, row["transaction_timestamp"]
            ),
            "amount": amount,
        }
    )


def _generate_parent_orders(rng: random.Random) -> dict[int, int]:
    chain = {order_id: order_id + 1 for order_id in range(20, 33)}
    cycle_with_lower_id_tail = {10: 11, 11: 12, 12: 13, 13: 10, 2: 12, 1: 2}
    return (
        chain
        | cycle_with_lower_id_tail
        | {3: 3, 4: 3, 5: 12345, 6: 5, 14: 15, 15: 14, 16: rng.choice(ORDERS)}
    )


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    transactions = _generate_transactions(rng)
    valid_transactions = [
        row
        for row in transactions
        if row["transaction_timestamp"] and row["orderservice"] is not None
    ]
    order_timestamps = [
        (row["orderservice"], row["transaction_timestamp"]) for row in transactions
    ]
    parents = _generate_parent_orders(rng)

    def random_timestamp() -> datetime:
        return (
            START_TIME
            + timedelta(days=rng.choice([-9, 19, 19, 40, rng.randrange(130)]))
            + rng.choice(TIMES_OF_DAY)
        )

    def random_nullable_date() -> date | None:
        return rng.choice([None, random_timestamp().date()])

    changes = [
        (
            change_id,
            rng.choice([row["transaction_id"]] * 4 + [1, -change_id]),
            rng.choice(["insert", "update", "delete", "delete", "DELETE"]),
            rng.choice([row["orderservice"], None, 8]),
            rng.choice(
                [row["transaction_timestamp"], None, START_TIME + timedelta(days=12)]
            ),
            rng.choice(AMOUNTS),
            random_timestamp(),
        )
        for change_id, row in enumerate(rng.sample(transactions, 400))
    ]
    payloads = BAD_PAYLOADS + [
        _generate_payload(rng, row) for row in rng.choices(transactions, k=900)
    ]
    return {
        "service_transactions": transactions,
        "legacy_transactions": [
            (
                rng.choice([row["transaction_id"]] * 9 + [None, -3]),
                {None: None, 0: "", 1: "OS-7 ", 2: "os-7"}.get(
                    row["orderservice"], f"OS-{row['orderservice']}"
                ),
                _generate_timestamp_string(rng, row["transaction_timestamp"]),
                rng.choice([row["amount"]] * 9 + AMOUNTS),
                rng.choice([None, [], [None, "b", "a"]]),
                rng.choice([None, {"model": None, "lane": 1}]),
                row["note"],
            )
            for row in rng.choices(transactions, k=3000)
        ],
        "transaction_feed": list(
            zip(
                rng.sample(range(9000), len(payloads)),
                [START_TIME] * len(payloads),
                payloads,
            )
        ),
        "transaction_changes": rng.sample(changes + changes[:40], 440),
        "service_orders": [
            (
                order_id,
                rng.choice([None, 1, 1, 1, 1, *range(2, 12)]),
                rng.choice([None, 404, 0, 0, 0, 0, 0, 0, *range(len(TIME_ZONES))]),
                parents.get(order_id),
                START_TIME,
                rng.choice(
                    [
                        None,
                        None,
                        random_timestamp(),
                        START_TIME + timedelta(days=rng.choice([38, 39, 86, 87])),
                    ]
                ),
            )
            for order_id in ORDERS
        ],
        "customer_segments": [
            (
                version_id,
                rng.choice([1, 1, *range(1, 9)]),
                rng.choice([None, "fleet", "Fleet", "retail"]),
                random_timestamp(),
            )
            for version_id in rng.sample(range(999), 70)
        ],
        "case_reviews": [
            (
                review_id,
                row["orderservice"],
                row["transaction_timestamp"].date()
                + timedelta(days=rng.choice([0, 0, 0, 500])),
                rng.choice(
                    [None, "unclear", "Fraud", "fraud", "legitimate", "legitimate"]
                ),
                row["ingested_at"] + timedelta(days=400 * (review_id % 2)),
            )
            for review_id, row in enumerate(rng.choices(valid_transactions, k=150))
        ],
        "watchlists": [("draft", None), ("all", 4)]
        + [
            (name, rng.choice([None, HOT_ORDER, *ORDERS]))
            for name in ["priority", "warranty", ""] * 30
        ],
        "workshops": [
            (workshop_id, rng.choice([None, "North", "north"]), zone)
            for workshop_id, zone in enumerate(TIME_ZONES)
        ],
        "report_requests": [
            (
                request_id,
                random_nullable_date(),
                random_nullable_date(),
                rng.choice([None, *map(Decimal, ["0.0", "1.5", "2.1", "3.0"])]),
                rng.choice([None, 0, 10, 11]),
                rng.choice([None, 0, 2, 9]),
                rng.choice([None, None, "", "all", "draft", "priority", "Priority"]),
            )
            for request_id in range(30)
        ],
        "lineitem": order_timestamps,
        "events": [
            (row["technician_id"], row["service_code"], row["transaction_timestamp"])
            for row in transactions
        ],
        "orders": order_timestamps[::2],
    }


def write_warehouse(output_dir: Path, tables: dict[str, list]) -> str:
    """Write each table in ``SCHEMAS`` as Parquet, empty unless rows are given; return the path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
            row_group_size=2000,
        )
    return str(output_dir)
