"""Small input tables that cover edge cases. All rows, including the corrupt ones, are synthetic test data."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tastemill.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<string>": pa.list_(pa.string()),
}
USERS = [*range(56), -7, 2**31, 2**53 + 1, 2**63 - 1]
ITEMS = [*range(36), -3, 2**32 + 5, 2**53 + 1, 2**53 + 3]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]
# The date range spans the daylight saving time transition in several time zones.
START_TIME = datetime(2025, 3, 1)

MALFORMED_LINES = [
    "",
    " \t\r",
    "user::item::rating",
    "1::2",
    "1::2::3::4",
    "1::2::3::",
    "::::",
    "1:::2::3",
    "1,2,3",
    "+1::2::3",
    "-1::2::3",
    "1.0::2::3",
    "9223372036854775808::2::3",
    "\u0661::2::3",
    "\ufeff3::33::5",
    "1\u00a0::2::3",
    "1::2::NaN",
    "1::2::3e0",
    "1::2::3.",
    "1::2::.5",
    "1::2::0.99",
    "1::2::5.01",
    "1::2::3\u0085",
    "1::2::3\r4::5::1",
    "1::2::3" * 2000,
]
EDGE_CASE_VALID_LINES = [
    " 007 ::\t0:: 4.50\r",
    "9223372036854775807::1::5",
    "0" * 30 + "8::1::01",
]
EDGE_CASE_STORE_ENTRIES = {
    "lock:7": "1:1.000000",
    "USER:8": "1:1.000000",
    "user:9:old": "1:1.000000",
    "user:007": "1:1.000000",
    "user:+5": "1:1.000000",
    "user:-0": "1:1.000000",
    "user:5\n": "1:1.000000",
    "user:": "",
    "user:9223372036854775808": "1:1.000000",
    "user:50": "",
    "user:51": ",,",
    "user:52": "1:NaN,2:,3:4,04:1.0, 5:1.0,6:1.0 ,7:1e3,8:-0.5,8:2.0,9:1.0\n,9223372036854775808:1.0,-3:1.25,10:3.",
}


def write_tables(output_dir: Path, **rows: list[tuple]) -> str:
    """Write the given rows as Parquet input tables. Tables that are not specified are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows.get(name, [])], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all tables, with nulls, duplicates, ties, very large IDs and key skew.

    One hot user and one hot item each appear in about a third of the rows.
    """
    generator = _RowGenerator(random.Random(seed))
    impressions = generator.impressions()
    return {
        "ratings": generator.ratings(),
        "rating_lines": generator.lines(),
        "rating_events": generator.events(impressions),
        "user_factors": generator.factors(USERS),
        "item_factors": generator.factors(ITEMS),
        "accounts": [
            (user, None, START_TIME if user % 7 == 1 else None)
            for user in [*USERS[:-2], 900, 901]
        ],
        "item_catalog": generator.catalog(),
        "candidates": generator.candidates(),
        "store_entries": generator.store_entries(),
        "impressions": impressions,
        "orders": [(order, generator.pair()[0]) for order in range(80)],
        "lineitem": generator.order_lines(),
    }


def make_single_user_rows() -> dict[str, list[tuple]]:
    """Return a single-user dataset in which every group, fold and cluster is as small as possible."""
    timestamp = datetime(2025, 3, 28, 5)
    return {
        "ratings": [(1, item, 4.0) for item in range(1, 8)],
        "rating_lines": [(1, "a.txt", "1::1::4")],
        "rating_events": [(1, 1, 9, "rate", 5.0, timestamp, timestamp)],
        "user_factors": [(1, [1.0] * 12)],
        "item_factors": [(9, [1.0] * 12)],
        "accounts": [(1, None, None)],
        "item_catalog": [(1, None, ["drama"], True), (9, None, ["drama"], True)],
        "candidates": [(1, 9, 1e15, "personal")],
        "store_entries": [("user:1", "9:1.000000")],
        "impressions": [(1, 1, 9, 1, "control", timestamp)],
        "orders": [(1, 1)],
        "lineitem": [(1, 1, 0.0)],
    }


class _RowGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice

    def spoiled(self, value, invalid_values=INVALID_NUMBERS):
        return self.pick(invalid_values) if self.chance.random() < 0.05 else value

    def pair(self) -> tuple:
        skewed_keys = (
            ids[0] if self.chance.random() < 1 / 3 else self.pick(ids)
            for ids in (USERS, ITEMS)
        )
        return tuple(self.spoiled(key, [None]) for key in skewed_keys)

    def rating(self):
        return self.spoiled(
            self.pick([1.0, 2.0, 3.0, 3.3, 3.5, 4.0, 4.0, 4.5, 5.0]),
            [*INVALID_NUMBERS, 0.0, 5.5],
        )

    def time(self) -> datetime:
        """Sample a timestamp from a few days and half-hour slots, so that ties and exact boundaries are common."""
        day = self.pick([0, 1, 8, 9, 20, 21, 27])
        half_hour = self.pick([0, 1, 2, 4, 5, 47])
        return START_TIME + timedelta(
            days=day, minutes=30 * half_hour, microseconds=self.pick([0, 0, 0, 1])
        )

    def with_copies(self, rows: list) -> list:
        rows = (
            rows
            + self.chance.sample(rows, len(rows) // 10)
            + [rows[0]] * (len(rows) // 5)
        )
        self.chance.shuffle(rows)
        return rows

    def ratings(self) -> list[tuple]:
        rows = [(*self.pair(), self.rating()) for _ in range(1200)]
        collusion_ring = [
            (user, item, 5.0)
            for user in range(100, 106)
            for item in ITEMS[max(0, user - 102) : 26]
        ]
        path_edges = [
            (200 + step, 200 + step + offset, 4.0)
            for step in range(9)
            for offset in (0, 1)
        ]
        return self.with_copies(rows + collusion_ring + path_edges + [(300, 300, 2.0)])

    def lines(self) -> list[tuple]:
        texts = ["{}::{}::{}".format(*self.pair(), self.rating()) for _ in range(400)]
        texts = self.with_copies(texts + MALFORMED_LINES + EDGE_CASE_VALID_LINES)
        file_names = ["a.txt"] * 5 + [
            "A.txt",
            "_hidden",
            "café 50%+=.txt",
            "deep/er:1.txt",
            "",
        ]
        bom_row = (-1, "marked.txt", "\ufeff4::34::5")
        return [
            (line_id, self.pick(file_names), text) for line_id, text in enumerate(texts)
        ] + [bom_row]

    def impressions(self) -> list[tuple]:
        def assign_arm(user):
            return self.spoiled(
                "control" if (user or 0) % 2 else "treatment",
                [None, "Control"] if user else [None],
            )

        pairs = [self.pair() for _ in range(500)]
        slots = [None, *range(1, 9)]
        rows = [
            (key, *pair, self.pick(slots), assign_arm(pair[0]), self.time())
            for key, pair in enumerate(pairs)
        ]
        return self.with_copies(rows)

    def events(self, impressions: list[tuple]) -> list[tuple]:
        delays = [
            timedelta(0),
            timedelta(seconds=1.7),
            timedelta(hours=24),
            timedelta(hours=24, microseconds=-1),
        ]
        responses = [
            (row[1:3], row[5] + self.pick(delays))
            for row in self.chance.sample(impressions, 150)
        ]
        arrival_lags = [
            *delays,
            timedelta(hours=-3),
            timedelta(hours=24, microseconds=1),
            timedelta(days=15),
        ]
        rows = []
        for key, (pair, event_time) in enumerate(
            responses + [(self.pair(), self.time()) for _ in range(700)]
        ):
            kind = self.spoiled(
                self.pick(["rate"] * 5 + ["delete"]), ["RATE", "skip", "", None]
            )
            arrived_at = event_time + self.pick(arrival_lags)
            rows.append(
                (
                    key,
                    *pair,
                    kind,
                    self.rating(),
                    self.spoiled(event_time, [None]),
                    arrived_at,
                )
            )
        return self.with_copies(rows)

    def factors(self, ids: list[int]) -> list[tuple]:
        vectors = [[self.chance.gauss(0.4, 0.4) for _ in range(12)] for _ in ids]
        invalid = [
            None,
            [],
            [1.0] * 11,
            [1.0] * 13,
            *([value] + [1.0] * 11 for value in INVALID_NUMBERS[:3]),
        ]
        vectors[4:16] = [
            *invalid,
            [0.0] * 12,
            [-0.0] * 12,
            vectors[1],
            vectors[1],
            [2 * value for value in vectors[2]],
        ]
        return [
            *zip(ids[:20], vectors),
            *zip(ids[23:], vectors[23:]),
            (777, vectors[20]),
        ]

    def catalog(self) -> list[tuple]:
        tags = [
            "drama",
            " Drama ",
            "COMEDY",
            "café",
            "CAFÉ",
            "\tsport",
            "crime",
            "",
            " ",
            None,
        ]
        available = [True] * 6 + [False, None]
        return [
            (
                item,
                None,
                self.spoiled(self.chance.choices(tags, k=item % 4), [None]),
                self.pick(available),
            )
            for item in [*ITEMS[:-1], *range(500, 516)]
        ]

    def candidates(self) -> list[tuple]:
        scores = [
            3.0,
            3.0,
            3.00000003,
            2.9999996,
            0.0078125,
            -0.0078125,
            -0.0000001,
            -0.0,
            1e7,
        ]
        origins = ["personal", "trending", "Trending", None]
        rows = [
            (
                *self.pair(),
                self.spoiled(self.pick([self.pick(scores), self.chance.uniform(1, 5)])),
                self.pick(origins),
            )
            for _ in range(900)
        ]
        return self.with_copies([row for row in rows if row[0] not in range(40, 48)])

    def order_lines(self) -> list[tuple]:
        return [
            (
                self.pick(range(90)),
                self.pair()[1],
                self.spoiled(self.pick(range(-5, 70))),
            )
            for _ in range(300)
        ]

    def store_entries(self) -> list[tuple]:
        def make_value() -> str:
            items = self.chance.choices(ITEMS, k=self.pick([1, 2, 12]))
            return ",".join(
                f"{item}:{self.chance.uniform(-1, 5):.6f}" for item in items
            )

        return list(
            (
                {f"user:{user}": make_value() for user in USERS[:5] + USERS[10:]}
                | EDGE_CASE_STORE_ENTRIES
            ).items()
        )
