"""Small tables, all made up for the tests, that are much dirtier and more crowded than real ones.

Keys are few, times tie and fall on window edges, any column that may be null often is, and payloads are
deliberately corrupted.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changefold.sources.tables import SCHEMAS

START = datetime(2025, 3, 1, tzinfo=UTC)

MONEY_VALUES = [
    "12.50",
    " 7.005 ",
    "-3.995",
    "0",
    "0.00",
    "100",
    "18.75",
    "250.00",
    "6000",
    "9999999999.995",
    "1,234.50",
]
MONEY_VALUES += ["$9.00", "n/a", "NaN", ""]
NAMES = [
    "Alton",
    "alton",
    "Alton ",
    "Kelburg Quay",
    "Ziford",
    "",
    "é",
    "é",
    "\U0001f701",
    "￮",
    'a"\\\n',
]
COORDINATES = [
    "0",
    " 0.5 ",
    "-0.5",
    "1.2",
    "10",
    "89.9",
    "90",
    "-179.5",
    "179.5",
    "180",
    "-180",
    "181",
    "NaN",
    "",
]
ADDRESSES = [
    f"10.0.{third_octet}.{fourth_octet}"
    for third_octet in (0, 1, 255)
    for fourth_octet in (0, 7, 255)
]
ADDRESSES += ["010.000.0.007", "10.1.0.0", "10.0.0.256", "10.0.0.7 ", "10.0.0.7\n"]
ADDRESSES += ["10.0.0", "::1", "...", "", "0.0.0.0"]
TOPICS = (
    ["mass.sales"] * 4
    + ["mass.dummyuser"] * 3
    + ["mass.geolocation", "mass.Sales", "final.sales"]
)
TOPICS += [
    "quickstart.sampleData",
    "quickstart.sampledata",
    "quickstart.a/b=%c",
    "quickstartXsales",
    "007",
]
NAMESPACES = (
    [("mass", "sales")] * 4
    + [("mass", "dummyuser")] * 4
    + [("mass", "geolocation")] * 2
)
NAMESPACES += [
    ("quickstart", "sampleData"),
    ("final", "sales"),
    ("mass", None),
    ("mass", ""),
]


def write_table(rows: list[dict], name: str, path: Path) -> None:
    """Write rows as one Parquet file with the named table's schema; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))),
        path,
    )


def write_tables(tables: dict[str, list[dict]], data_dir: Path) -> str:
    """Write all tables to a directory that queries can read. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_table(tables.get(name, []), name, data_dir / f"{name}.parquet")
    return str(data_dir)


class EdgeCaseTableGenerator:
    """A seeded generator with one method per table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def all(self) -> dict[str, list[dict]]:
        return {name: getattr(self, name)() for name in SCHEMAS if hasattr(self, name)}

    def maybe(self, values: list | range) -> object:
        return None if self.random.random() < 0.1 else self.pick(values)

    def moment(self, days: tuple[int, ...] = (0, 1, 4, 7, 11, 12)) -> datetime:
        minutes = 5 * self.random.randrange(-3, 20)
        return START + timedelta(
            days=self.pick(days),
            minutes=minutes,
            microseconds=self.pick([0, 0, 0, 1, -1]),
        )

    def time_text(self) -> object:
        local = (
            (self.moment(days=(0,)) + timedelta(hours=2))
            .replace(tzinfo=None)
            .isoformat()
        )
        utc = self.moment(days=(0,)).replace(tzinfo=None).isoformat()
        return self.pick(
            [f"{utc}Z"] * 6
            + [utc, f"{local}+02:00", "2025-02-30T00:00:00Z", "soon", 1740787200]
        )

    def fields(self, probability: float) -> dict:
        choices = {
            "userId": [1, 1, 2, 3.0, "1", "2", "x", 2.5, True],
            "score": [0, 50, 50.0, 99.5, 100, "75.5", "high"],
            "age": [18, "40", 40.5, 71],
            "accountBalance": [*MONEY_VALUES, 12.5, 25, 1e30, {}],
            "price": [*MONEY_VALUES, *["12.50"] * 8, 12.5, 25, []],
            "quantity": [1, 1, 2, 2.0, "2", "2.00", -1, 0, 1.5],
            "productId": [1, 2, "3"],
            "isDeleted": [False] * 8 + [True, True, "false", 0],
            "isActive": [True, False, "true"],
            "storeLocation": [*NAMES, 5],
            "country": NAMES,
            "hello": ["world", "", 7],
            "tier": ["gold", 3, 2**63],
            "timestamp": [self.time_text()],
            "saleDate": [self.time_text()],
            "location": [["1.5", "2.5"], [3, 4, 5], [], ["x"], "here"],
            "latitude": [*COORDINATES, 45.5],
            "Price": [1],
            "a.b": [1, "`"],
            "a": [
                {"b": 1, "c": [1, [2, {"d": None}], {}]},
                {"c": [1.0, [2, {"d": None}], {}], "b": 1},
                {"b": "1"},
                [],
            ],
        }
        names = [name for name in choices if self.random.random() < probability]
        self.random.shuffle(names)
        return {name: self.maybe(choices[name]) for name in names}

    def payload(self, document: dict) -> str | None:
        text = json.dumps(
            document,
            ensure_ascii=self.random.random() < 0.5,
            indent=self.pick([None, None, 1]),
        )
        if self.random.random() < 0.85:
            return text
        return self.pick(
            [
                None,
                "",
                "{}",
                "[]",
                "null",
                '"{}"',
                text[:-1],
                f"{text} x",
                f"{text},{text}",
                f" {text}\n",
            ]
        )

    def readable_document(self) -> dict:
        """Generate a version of one of the well-formed documents, so that aggregations have valid input."""
        return {
            "_id": f"r{self.pick(range(25))}",
            "userId": self.pick(range(1, 6)),
            "score": self.pick(range(100)),
            "price": self.pick(["12.50", "25.00", "99.99"]),
            "quantity": self.pick([1, 2]),
            "storeLocation": self.pick(NAMES[:3]),
            "country": self.pick(NAMES),
            "saleDate": self.moment(days=(0, 9, 20)).isoformat(),
            "isDeleted": self.pick([False] * 5 + [True]),
        }

    def readable_change(self) -> dict:
        document = self.readable_document()
        update = {
            "updated_fields": json.dumps(
                dict(self.random.sample(sorted(document.items()), 2))
            )
        }
        return {
            "doc_id": document["_id"],
            "full_document": json.dumps(document),
            "update_description": update,
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def stamps(self) -> dict:
        return {
            "doc_time": self.maybe([self.moment(days=(-31, -30, 0, 3))]),
            "is_updated": self.maybe([True, False]),
            "is_deleted": self.maybe([False] * 5 + [True]),
            "doc_action": self.maybe(["insert", "update", "delete"]),
        }

    def on_topic(self, offset: int, topic: str, days: tuple[int, ...]) -> dict:
        metadata = {
            "topic": topic,
            "partition_no": self.pick([0, 0, 0, 1]),
            "record_offset": offset - 70,
        }
        return {**metadata, "record_time": self.moment(days)}

    def change_events(self) -> list[dict]:
        events = []
        for seq in sorted(self.random.sample(range(5000), 1000)):
            database, collection = self.pick(NAMESPACES)
            doc_id = self.maybe(["hot"] * 8 + [f"d{i}" for i in range(16)] + ['"é'])
            event_time = self.moment(days=(0, 0, 0, 1, 4, 7, 11, 12))
            removed = self.random.choices(
                ["price", "score", "isDeleted", "gone", None], k=self.pick([0, 0, 1, 3])
            )
            update = {
                "updated_fields": self.payload(self.fields(0.2)),
                "removed_fields": self.maybe([removed]),
            }
            operations = (
                ["insert"] * 6
                + ["update"] * 12
                + ["replace", "delete", "delete", "drop", "INSERT"]
            )
            events.append(
                {
                    "seq": seq,
                    "db_name": database,
                    "coll_name": collection,
                    "operation_type": self.pick(operations),
                    "doc_id": doc_id,
                    "full_document": self.payload(
                        {
                            "_id": self.pick([doc_id] * 5 + ["other", 5]),
                            **self.fields(0.85),
                        }
                    ),
                    "update_description": self.maybe([update]),
                    "event_time": event_time,
                    "received_at": event_time
                    + timedelta(seconds=self.pick([0, 0, 5, 5.5, -1, 900, 90000])),
                    **(self.readable_change() if seq % 3 == 0 else {}),
                }
            )
        return self.with_repeats(events)

    def transaction_records(self) -> list[dict]:
        records = []
        for offset in range(600):
            amounts = [
                12.5,
                12.5,
                25,
                12.504,
                12.51,
                1000,
                1000.01,
                10000,
                10001,
                2e4,
                3e4,
                4e4,
                -5,
                "2000",
            ]
            transaction = {
                "transactionId": self.maybe(
                    [f"t{self.random.randrange(900)}"] * 8 + ["T1", "7", 7]
                ),
                "userId": self.maybe(["1", "1", "1", 1, "2", " 2", "3"]),
                "transactionAmount": self.maybe(amounts),
                "ipAddress": self.maybe(ADDRESSES),
                "timestamp": self.maybe([self.time_text()]),
                "TransactionAmount": "other",
            }
            text = self.payload(transaction)
            value = (
                None
                if text is None
                else self.pick([text.encode()] * 30 + [b'{"userId": "\xff"}'])
            )
            records.append(
                {
                    **self.on_topic(offset, "transactions", days=(0, 0, 0, 1)),
                    "record_value": value,
                }
            )
        return records

    def document_records(self) -> list[dict]:
        records = []
        for offset in range(400):
            doc_id = self.maybe(
                ["hot"] * 8 + [f"d{i}" for i in range(16)] + ["D1", "", 5]
            )
            value = self.payload({"_id": doc_id, **self.fields(self.pick([0.1, 0.9]))})
            if offset % 3 == 0:
                value = json.dumps(self.readable_document())
            record = self.on_topic(offset, self.pick(TOPICS), days=(0, 2))
            records.append(
                {**record, "record_key": self.maybe(["k"]), "record_value": value}
            )
        return records

    def transaction_docs(self) -> list[dict]:
        amounts = [
            5.0,
            5.0,
            0.0,
            -1.0,
            999.0,
            1000.0,
            1000.5,
            1200.0,
            1500.0,
            float("nan"),
            float("inf"),
        ]
        return [
            {
                "doc_id": f"s{i}",
                "transaction_id": self.maybe([f"t{self.random.randrange(600)}"]),
                "user_id": self.maybe(["1", "1", "2", str(i // 3), str(i // 3)]),
                "transaction_amount": self.maybe(amounts * 4 + [10000.0, 50000.0]),
                "ip_address": self.maybe(
                    [self.pick(ADDRESSES), f"10.9.0.{(i + 1) // 3}"]
                ),
                "transaction_time": self.maybe([self.moment(days=(0, 0, 0, 6, 7))]),
            }
            for i in range(400)
        ]

    def user_docs(self) -> list[dict]:
        return [
            {
                "doc_id": f"d{i}",
                "user_id": self.maybe(range(40)),
                "score": self.maybe(
                    [0.0, 9.99, 10.0, 55.5, 100.0, 100.5, -1.0, float("nan")]
                ),
                "age": self.maybe([-1, 17, 18, 29, 30, 70, 71]),
                "height_in_cm": self.maybe([0, -1, 180]),
                "weight_in_kg": self.maybe([80.5]),
                "account_balance": self.maybe(MONEY_VALUES),
                "transaction_count": self.maybe(range(50)),
                "login_attempts": self.maybe(range(10)),
                "average_session_time_in_minutes": self.maybe([5.0, 30.5]),
                "is_active": self.maybe([True, False]),
                **self.stamps(),
            }
            for i in range(80)
        ]

    def geo_docs(self) -> list[dict]:
        return [
            {
                "doc_id": f"d{i}",
                "user_id": self.maybe([1, 1, 2, self.random.randrange(60)]),
                "lon_lat": self.maybe(
                    [
                        [
                            self.maybe(COORDINATES)
                            for _ in range(self.pick([0, 1, 2, 2, 3]))
                        ]
                    ]
                ),
                "longitude": self.pick([None, self.pick(COORDINATES)]),
                "latitude": self.pick([None, self.pick(COORDINATES[:7])]),
                "city": self.maybe(NAMES),
                "country": self.maybe([*NAMES, "Unknown Location"]),
                "is_active": self.maybe([True, False]),
                **self.stamps(),
            }
            for i in range(8, 300)
        ]

    def sale_docs(self) -> list[dict]:
        return [
            {
                "doc_id": f"d{i}",
                "product_id": self.maybe(range(9)),
                "user_id": self.maybe([1, 1, 2, self.random.randrange(60)]),
                "price": self.maybe(MONEY_VALUES),
                "quantity": self.maybe([-1, 0, 1, 2, 3, 11]),
                "sale_date": self.maybe([self.moment(days=tuple(range(-10, 12)))]),
                "store_location": self.maybe(NAMES),
                "payment_method": self.maybe(["invoice", "deposit", "Invoice", ""]),
                **self.stamps(),
            }
            for i in range(8, 300)
        ]

    def write_requests(self) -> list[dict]:
        request_types = (
            ["insert"] * 3
            + ["update"] * 5
            + ["soft_delete", "delete", "delete_user", "upsert"]
        )
        requests = [
            {
                "request_id": request_id,
                "coll_name": self.pick(
                    ["sales", "sales", "dummyuser", "geolocation", "Sales"]
                ),
                "request_type": self.pick(request_types),
                "doc_id": self.maybe(["d9"] * 8 + [f"d{i}" for i in range(24)]),
                "user_id": self.maybe(range(2, 30)),
                "request_body": self.payload(self.fields(0.4)),
                "requested_at": self.moment(),
            }
            for request_id in range(400)
        ]
        return self.with_repeats(requests)

    def export_lines(self) -> list[dict]:
        extended_json_values = [
            {"$oid": 'a"}b'},
            {"$oid": 5},
            {"$oid": "x", "more": {"$numberLong": "1"}},
            {"$oid": {"$oid": "x"}},
            {"$numberLong": "9007199254740993"},
            {"$numberLong": "-007"},
            {"$numberLong": "1.5"},
            {"$numberDecimal": "12345678901234567890.123456789012345678901234567890"},
            {"$numberDecimal": "12.505"},
            {"$numberDecimal": "1E+3"},
            {"$numberDecimal": "NaN"},
            {"$date": "2025-01-09T10:05:09.120999+02:00"},
            {"$date": "2025-01-09T08:05:09"},
            {"$date": "soon"},
            {"$date": {"$numberLong": "-1"}},
            {"$date": {"$numberLong": "1736409909120"}},
            {"$date": {"$numberLong": "x"}},
            '{"$oid": "inside text"}',
            7,
        ]

        def make_value(depth: int) -> object:
            shape = self.pick(["leaf", "leaf", "array", "object"]) if depth else "leaf"
            if shape == "leaf":
                return self.maybe(extended_json_values)
            return (
                [make_value(depth - 1), make_value(depth - 1)]
                if shape == "array"
                else {"cause": make_value(depth - 1)}
            )

        names = ["_id", "userId", "timestamp", "price", "accountBalance"]
        return [
            {
                "line_id": line_id,
                "coll_name": self.pick(["sales", "dummyuser"]),
                "line_text": self.payload(
                    {**{name: make_value(0) for name in names}, "cause": make_value(8)}
                )
                or "",
            }
            for line_id in range(150)
        ]

    def ip_ranges(self) -> list[dict]:
        base = 10 << 24
        ranges = [
            (base, base + 70000),
            (base, base + 255),
            (base, base + 255),
            (base + 7, base + 7),
            (base + 255, base + 263),
        ]
        ranges += [
            (base + 65535, base + 65536),
            (base + 9, base),
            (-5, 0),
            (2**32 - 1, 2**40),
        ]
        return [
            {
                "range_id": -i,
                "first_address": first,
                "last_address": last,
                "place_name": self.maybe(NAMES),
            }
            for i, (first, last) in enumerate(ranges)
        ]

    def filter_rules(self) -> list[dict]:
        operands = {
            "price": ["12.50", "12.5", "12", " 20 ", "a lot"],
            "score": ["50", "50.0", "75"],
            "isActive": ["true", "t"],
            "storeLocation": ["Alton", ""],
            "a": ["[]", "1"],
            "Score": ["1"],
        }
        return [
            {
                "condition_id": condition_id,
                "filter_id": self.random.randrange(120),
                "coll_name": self.pick(["sales"] * 5 + ["dummyuser"]),
                "field_name": (field := self.pick(list(operands))),
                "comparator": self.pick(
                    ["eq", "ne", "gt", "lt", "prefix", "exists", "near"]
                ),
                "operand": self.maybe(operands[field]),
            }
            for condition_id in range(150)
        ]
