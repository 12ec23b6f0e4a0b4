"""Small synthetic tables that exercise the jobs' edge cases.

They include nulls in every nullable column, duplicate rows, a skewed key with half of the rows,
many timestamp ties, gaps exactly at the jobs' thresholds, heavily out-of-order events, timestamps
before and after the Unix epoch, and IDs that lose precision as doubles.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clicktide.sources import tables
from tests.support import to_arrow_table

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
LARGE_ID = 2**62 + 1
USERS = [7] * 6 + [-12, 0, 8, LARGE_ID, LARGE_ID + 1, None]
EDGE_CASE_TX_IDS = ["", None, "T1", " t1", "t1\0a"]
TRANSACTIONS = ["hot"] * 20 + [f"t{number}" for number in range(40)] + EDGE_CASE_TX_IDS
NUMERIC_STRINGS = [
    "1",
    "+02",
    "-3",
    " 4 ",
    "5\t",
    "",
    "6.0",
    "2147483648",
    "9" * 19,
    "７",
    "8\x7f",
    "1 1",
]
JSON_PROPERTIES = [
    '{"k": 1}',
    '{"k":2,"a":[{"k":9}]}',
    ' {"k":-3} ',
    '{"k":"4"}',
    '{"k":5.0}',
    '{"k":6e0}',
    '{"k":7} x',
    "{'k':8}",
    '[{"k":9}]',
    '{"k":9223372036854775808}',
    '{"K":1}',
    '{"k":1',
    "",
    None,
]


def write_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all tables to ``output_dir`` as Parquet and return the directory path."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_timestamps(
        count: int, increments: list[int], start: int
    ) -> list[int | None]:
        """Generate advancing timestamps, with about 20% shifted back and 2% set to null."""
        timestamps, current_ts = [], start
        for _ in range(count):
            current_ts += choice(increments)
            timestamps.append(
                current_ts
                - (choice(increments) * rng.randrange(8) if rng.random() < 0.2 else 0)
            )
        return [None if rng.random() < 0.02 else ts for ts in timestamps]

    def write_shuffled_table(
        table: tables.Table, rows: list[tuple], same_seq: bool = False
    ) -> None:
        sequenced_rows, seq = [], -50
        for row in rows:
            seq += rng.randrange(2, 9)
            sequenced_rows.append((seq, *row))
            if rng.random() < 0.05:
                sequenced_rows.append((seq if same_seq else seq + 1, *row))
        rng.shuffle(sequenced_rows)
        pq.write_table(
            to_arrow_table(table, sequenced_rows), table.path(str(output_dir))
        )

    behaviors = ["pv"] * 9 + ["cart"] * 4 + ["buy", "buy", "fav", "PV", "", None]
    write_shuffled_table(
        tables.BEHAVIOR_EVENTS,
        [
            (
                choice(USERS),
                choice([1, 1, 1, 2, 2, 3, 4, 5, LARGE_ID, None]),
                choice([1, 1, 1, 2, None]),
                choice(behaviors),
                ts,
            )
            for ts in generate_timestamps(
                700, [0, 0, 0, 1, -1, 300, 300, 900, 1800], -90_000
            )
        ],
    )
    write_shuffled_table(
        tables.AD_CLICKS,
        [
            (
                choice([7] * 12 + USERS),
                choice([1] * 9 + [2, None]),
                choice(["a", "A", "", None]),
                "c",
                ts,
            )
            for ts in generate_timestamps(800, [0, 0, 0, 1, 4, 5, 300, 900], -40_000)
        ],
    )
    devices = ["d"] * 8 + [f"d{number}" for number in range(20)] + [None]
    funnel_steps = [
        "CLICK",
        "CLICK",
        "DOWNLOAD",
        "INSTALL",
        "UNINSTALL",
        "uninstall",
        None,
    ]
    write_shuffled_table(
        tables.MARKETING_EVENTS,
        [
            (
                choice([*devices, "00000000-0000-0000-0000-000000000000"]),
                choice(funnel_steps),
                choice(["x", "X", None]),
                ts,
            )
            for ts in generate_timestamps(
                250, [0, 0, 0, 0, 1, 999, 10_000, 7_200_000], -7_200_000
            )
        ],
        same_seq=True,
    )
    write_shuffled_table(
        tables.LOGIN_EVENTS,
        [
            (
                choice([*USERS, rng.randrange(100, 140)]),
                choice(["i"] * 5 + ["j", "", None]),
                choice(["fail"] * 12 + ["success", "success", "FAIL", None]),
                ts,
            )
            for ts in generate_timestamps(700, [0, 0, 0, 0, 1, 1, 1, 2, 3, 5], -300)
        ],
    )
    order_timestamps = generate_timestamps(400, [0, 0, 0, 1, -1, 2, 3, 300], -5000)
    payments = [(choice(TRANSACTIONS), ts) for ts in order_timestamps]
    write_shuffled_table(
        tables.ORDER_EVENTS,
        [
            (
                choice(
                    [1, 1, None, LARGE_ID + index // 12, LARGE_ID + rng.randrange(90)]
                ),
                choice(["create", "create", "pay", "pay", "refund", "PAY", None]),
                tx_id,
                ts,
            )
            for index, (tx_id, ts) in enumerate(payments)
        ],
    )
    write_shuffled_table(
        tables.PAY_RECEIPTS,
        [
            (
                choice([tx_id] * 20 + ["stray"]),
                choice(["p", "q", "", None]),
                None if ts is None else ts + rng.randrange(-7, 8),
            )
            for tx_id, ts in payments
            if tx_id != "t3" and rng.random() < 0.8
        ],
    )
    write_shuffled_table(
        tables.ACCESS_LOG,
        [
            (_random_log_line(rng, ts),)
            for ts in generate_timestamps(300, [0, 1, 1, 4, 5, 10, 20, 220], -900)
        ],
    )
    write_shuffled_table(
        tables.FEED_LINES, [_random_feed_line(rng) for _ in range(400)]
    )
    timestamps_us = [
        None if ts is None else ts * 500_000
        for ts in generate_timestamps(300, [0, 1, 599], -9000)
    ]
    events = {
        "ts": pa.array(timestamps_us, pa.timestamp("us")),
        "event_type": [
            choice(["view", "view", "view", "View", None]) for _ in timestamps_us
        ],
        "props": [choice(JSON_PROPERTIES) for _ in timestamps_us],
    }
    pq.write_table(pa.table(events), output_dir / "events.parquet")
    return str(output_dir)


def _random_feed_line(rng: random.Random) -> tuple[str, str]:
    field_counts = {
        "behavior": 5,
        "ad_click": 5,
        "login": 4,
        "order": 4,
        "receipt": 3,
        "Order": 4,
    }
    feed = rng.choice(list(field_counts))
    fields = [rng.choice(NUMERIC_STRINGS[:3] * 6 + NUMERIC_STRINGS) for _ in range(6)]
    if feed == "behavior":
        fields[3] = rng.choice(["pv", "pv", " pv\t", "PV", ""])
    return feed, ",".join(
        fields[: field_counts[feed] + rng.choice([-3, -1, 0, 0, 0, 1])]
    )


def _random_log_line(rng: random.Random, ts: int | None) -> str:
    formatted_ts = (
        "" if ts is None else f"{EPOCH + timedelta(seconds=ts):%d/%m/%Y:%H:%M:%S}"
    )
    invalid_timestamps = [
        "30/02/1970:00:00:00",
        "01/01/1970:24:00:00",
        "1/1/1970:00:00:00",
        f"{formatted_ts}0",
    ]
    url = rng.choice(
        ["/"] * 4 + ["/a", "/A", "/b", "/c?d", "/%d", "/～", "/\U0001f600", "/a\t", ""]
    )
    tokens = [
        "ip",
        rng.choice(["-", "", "5"]),
        "-",
        rng.choice([formatted_ts] * 50 + invalid_timestamps),
        "+0100",
        "GET",
        url,
    ]
    return " ".join(
        rng.choice([tokens] * 30 + [tokens[:6], [*tokens, "extra"], ["", *tokens], []])
    )
