"""Generate a small dataset with a high rate of edge cases.

All data is synthetic, including the malformed CSV lines. Values are drawn from short lists, so
ties, duplicates, nulls and shared keys are common. One claim has about a third of each table's rows.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimloom.sources import tables
from claimloom.sources.feeds import ALL_FEEDS
from tests.support import parse_utc

ALL_TABLES = (
    tables.RAW_CLAIMS,
    tables.RAW_LOG,
    tables.RAW_PAYOUTS,
    tables.AMENDMENTS,
    tables.EXTRACT_LINES,
    tables.SPOTCHECK_REQUESTS,
    tables.ROUTING,
    tables.FRAUD_REVIEWS,
    tables.EVENTS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_NUM_CLAIMS = 60
_VERTICALS = ["Motor"] * 4 + ["Home"] * 2 + ["motor", " Home", "", None]
_TYPES = ["Theft", "theft ", "Glass", "Frais vétérinaires", "", None]
_OPEN = [
    "Submitted",
    "Under Assessment",
    "Action Required",
    "Processing",
    "Payment Complete",
]
_CATEGORIES = [
    *_OPEN * 3,
    *["Settled", "SETTLED", "Closed", "Declined", "Duplicate Complaint"],
    *[
        "Unsettled",
        "Settled ",
        "ACTION REQUIRED",
        "Action Required - urgent",
        "Clôturé",
        "",
        None,
    ],
]
_LABELS = [
    *[
        "Approved",
        "Not approved",
        "MISSING document",
        "Premium unpaid",
        "In review",
        "書類待ち",
    ],
    *[' said "no", twice\\', "first line\nsecond line", "", None],
]
_TRANSITION_TYPES = ["AUTO", "AUTO", "MANUAL", " manual ", "other", None]
_PAYOUT_STATUSES = ["Completed"] * 4 + [
    "Pending",
    "Failed",
    "FAILED",
    "Not Completed",
    "",
    None,
]
_AMOUNTS = [100.0, 100.0, 100.0, 0.1, 19.99, 2500.5, 0.0, -40.25, None]
_MALFORMED_VALUES = [
    *[
        "n/a",
        "2023-02-30",
        "17/04/2023",
        "2023-1-5",
        "2023-04-17 24:00:00",
        "2023-04-17Z",
        " ",
    ],
    *[
        " 2023-04-17 ",
        "2023-04-17T08:09:10Z",
        "2023-04-17 08:09:10.1234567",
        '""',
        '"1,200.50"',
    ],
    *[
        "NaN",
        "1e999",
        "-.5e1",
        "7.",
        "0x10",
        "1d",
        'a"b',
        '"unclosed',
        '"closed" late',
        "a,b",
    ],
]


def write_tables(
    data_dir: Path,
    rows_by_table: Mapping[tables.Table, Sequence[tuple]],
    files_per_table: int = 1,
) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables not in ``rows_by_table`` are empty."""
    for table in ALL_TABLES:
        schema = pa.schema(
            [(f.header.lower(), _ARROW_TYPES[f.sql_type]) for f in table.fields]
        )
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(table, [])]
        table_dir = Path(table.path(str(data_dir)))
        table_dir.mkdir(parents=True)
        for part in range(files_per_table):
            chunk = pa.Table.from_pylist(records[part::files_per_table], schema)
            pq.write_table(chunk, table_dir / f"part-{part}.parquet")
    return str(data_dir)


class _RowFactory(random.Random):
    """Random generator of individual test rows."""

    def number(self) -> int:
        return 0 if self.random() < 0.3 else self.randrange(_NUM_CLAIMS)

    def key(self, prefix: str, index: int) -> str | None:
        random_key = f"{prefix}{self.randrange(_NUM_CLAIMS + 10)}"
        return self.choices([f"{prefix}{index}", random_key, None], weights=[93, 3, 4])[
            0
        ]

    def day(self, index: int) -> date | None:
        jittered_date = date(2023, 9, 1) + timedelta(
            days=index * 7 + self.randrange(-9, 9)
        )
        return self.choices(
            [jittered_date, date(1970, 1, 1), None], weights=[90, 2, 8]
        )[0]

    def instant(self, index: int) -> datetime | None:
        days = index * 7 + self.choice([0, 0, 1, 2, 7, 14, 15, 21, 30, 44, 90])
        seconds = self.choice([0, 0, 432, 43_200.5, 86_399.999999])
        offset = timedelta(
            days=days if index else self.randrange(0, 500, 4), seconds=seconds
        )
        return (
            None
            if self.random() < 0.07 or index == 7
            else parse_utc("2023-09-01") + offset
        )

    def arrival(self, event_ts: datetime | None) -> datetime:
        delay = timedelta(days=self.choice([0, 0, 0, -3, 7, 14, 15, 200]))
        return (event_ts or parse_utc("2024-11-15")) + delay

    def claim(self, index: int) -> tuple:
        keys = self.key("c", index), self.key("r", index), self.key("q", index // 8)
        text = self.choice(_VERTICALS), self.choice(_CATEGORIES), self.choice(_TYPES)
        dates = (
            self.day(index),
            self.day(index),
            self.day(index - 1),
            self.day(index + 12),
        )
        return *keys, *text, *dates

    def step(self, index: int) -> tuple:
        event_ts = self.instant(index)
        text = (
            self.choice(_TRANSITION_TYPES),
            self.choice(_CATEGORIES),
            self.choice(_LABELS),
        )
        return (
            self.key("c", index),
            self.key("r", index),
            event_ts,
            *text,
            self.arrival(event_ts),
        )

    def payout(self, index: int) -> tuple:
        event_ts = self.instant(index)
        keys = self.key("r", index), self.key("q", index // 8)
        payment_reference = self.key(f"p{self.randrange(3 if index else 30)}-", index)
        status_and_amount = self.choice(_PAYOUT_STATUSES), self.choice(_AMOUNTS)
        return (
            *keys,
            event_ts,
            payment_reference,
            *status_and_amount,
            self.arrival(event_ts),
        )

    def amendment(self, amendment_id: int) -> tuple:
        changed_at = parse_utc("2025-01-02") + timedelta(days=self.randrange(25))
        index = self.number() + self.choice([0, 0, 0, 5])
        record = _RowFactory(index + self.randrange(2) * 1000).claim(index)
        if self.random() < 0.25:
            return amendment_id, changed_at, "delete", record[0]
        return (
            amendment_id,
            changed_at,
            self.choice(["upsert"] * 5 + ["DELETE"]),
            *record,
        )

    def field(self, value: object) -> str:
        if self.random() < 0.04:
            return self.choice(_MALFORMED_VALUES)
        text = "" if value is None else str(value).removesuffix("+00:00")
        needs_quotes = (
            any(character in text for character in ',"\n') or self.random() < 0.05
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.sample(rows, len(rows) // 10)
        return self.sample(rows, len(rows))


def _extract_lines(
    factory: _RowFactory, feed_rows: Sequence[list[tuple]]
) -> list[tuple]:
    lines = [("other", "notes.csv", 1, "a,b"), ("other", "notes.csv", 2, '"')]
    for feed, rows in zip(ALL_FEEDS, feed_rows):
        header = ",".join(feed.headers)
        for part, first_line in enumerate([header, header.upper(), f"{header},Extra"]):
            widths = [len(feed.fields)] * 20 + [2]
            records = [
                ",".join(map(factory.field, row[: factory.choice(widths)]))
                for row in rows[part::3]
            ]
            raw_lines = "\n".join([first_line, *records, "", "  "]).split("\n")
            lines += [
                (feed.name, f"{part}.csv", n, text)
                for n, text in enumerate(raw_lines, 1)
            ]
        lines.append(
            (feed.name, "headless.csv", 2, "12.5,,2024-02-29,2024-02-29 10:00:00")
        )
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def generate_edge_case_rows(seed: int = 1) -> dict[tables.Table, list[tuple]]:
    """Generate edge-case rows, keyed by table."""
    factory = _RowFactory(seed)
    claims = [
        factory.claim(n)
        for n in [*range(_NUM_CLAIMS - 5), *range(_NUM_CLAIMS, _NUM_CLAIMS + 4)]
    ]
    claims = factory.with_repeats(claims + [factory.claim(3) for _ in range(25)])
    # The hot claim's history ends with a block of exact duplicates.
    duplicates = [
        (
            "c0",
            "r0",
            parse_utc("2025-02-01"),
            "AUTO",
            "Processing",
            "Again",
            parse_utc("2025-02-01"),
        )
    ] * 25
    log = factory.with_repeats(
        [factory.step(factory.number()) for _ in range(450)] + duplicates
    )
    payouts = factory.with_repeats(
        [factory.payout(factory.number()) for _ in range(220)]
    )
    event_types = ["view", "Purchase", "repurchase", "error", "ERROR", "errors", None]
    user_ids = [factory.number() for _ in range(200)]
    return {
        tables.RAW_CLAIMS: claims,
        tables.RAW_LOG: log,
        tables.RAW_PAYOUTS: payouts,
        tables.AMENDMENTS: factory.with_repeats(
            [factory.amendment(n) for n in range(1, 90)]
        ),
        tables.EXTRACT_LINES: _extract_lines(factory, [claims, log, payouts]),
        tables.SPOTCHECK_REQUESTS: [
            *[(1, "c0", "r0"), (2, "c3", "r3"), (3, "c3", "r3"), (4, "c4", "r5")],
            *[(5, None, "r6"), (6, "c6", None), (7, "unknown", "it's")],
        ],
        tables.EVENTS: [
            (None if n == 5 else n, factory.instant(n), factory.choice(event_types))
            for n in user_ids
        ],
    }
