"""Test datasets. All names, addresses and malformed documents are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from tillroll import schema
from tillroll.schema import Table

Rows = Sequence[Sequence]


def to_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Convert rows to Arrow, parsing decimal and timestamp strings and null-padding short rows."""

    def coerce_value(field: schema.Field, value):
        if isinstance(value, str) and isinstance(field.type, DecimalType):
            return Decimal(value)
        if isinstance(value, str) and field.type == schema.TIME:
            return datetime.fromisoformat(value)
        return value

    records = [
        {
            field.name: coerce_value(field, value)
            for field, value in zip(table.fields, row, strict=False)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def create_df(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def write(data_dir: Path, tables: Mapping[Table, Rows]) -> Path:
    """Write ``tables`` to ``data_dir`` as Parquet. All other tables and feeds are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in (*schema.TABLES, *schema.FEEDS):
        arrow_table = to_arrow_table(table, tables.get(table, []))
        pq.write_table(arrow_table, data_dir / f"{table.file_name}.parquet")
    return data_dir


def load_rows(data_dir: Path, table: Table) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(data_dir / f"{table.file_name}.parquet").to_pylist()


# Small enough to check by hand. Covers ties, duplicate names, an order without a customer, one
# without lines, a repeated item, a price change, and an unreferenced store, item and ingredient.
CLEAN_DATA = {
    schema.STORES: [
        (1, "1 Oak St", "Avon", "555-0001"),
        (2, "2 Elm St", "Avon", "555-0002"),
        (3, "3 Ash St", "Bray", "555-0003"),
    ],
    schema.CUSTOMERS: [
        (1, "Sam", "Lee", "a@example.com", "555-0101"),
        (2, "Sam", "Lee", "b@example.com", "555-0102"),
        (3, "Kai", "Roy", "c@example.com", "555-0103"),
        (4, "Ola", "Kim", "d@example.com", "555-0104"),
    ],
    schema.INGREDIENTS: [
        (1, "Flour", "50.00", "kg"),
        (2, "Syrup", "10.00", "liters"),
        (3, "Salt", "0.00", "kg"),
    ],
    schema.MENU_ITEMS: [
        (1, "Large Garden", "Pizza", "Large", "12.00"),
        (2, "500ml Soda", "Drink", "500ml", "2.50"),
        (3, "Flatbread", "Side", "N/A", "4.03"),
        (4, "Sorbet", "Dessert", None, "5.00"),
    ],
    schema.RECIPES: [(1, 1, "0.40"), (2, 2, "0.05"), (3, 1, "0.20"), (4, 2, "0.10")],
    schema.ORDERS: [
        (1, 1, 1, "2024-03-01 12:00:00", "25.00"),
        (2, 2, 2, "2024-03-02 12:59:59", "25.00"),
        (3, None, 1, "2024-03-02 00:00:00", "12.00"),
        (4, 3, 2, "2024-03-03 23:59:59", "2.50"),
        (5, 3, 2, "2024-03-10 02:30:00", "4.03"),
        (6, 3, 1, "2024-03-11 12:15:00", "0.02"),
    ],
    schema.ORDER_ITEMS: [
        (1, 1, 1, 2, "10.00"),
        (2, 1, 2, 2, "2.50"),
        (3, 2, 1, 1, "10.00"),
        (4, 2, 1, 1, "10.00"),
        (5, 2, 2, 2, "2.50"),
        (6, 3, 1, 1, "12.00"),
        (7, 4, 2, 1, "2.50"),
        (8, 5, 3, 1, "4.03"),
    ],
}

EDGE_CASE_STRINGS = (
    "",
    " ",
    "  padded ",
    'say "hi", twice',
    '"',
    '""',
    "line\nbreak",
    "carriage\r\nreturn",
    "lone\rreturn",
    "ends\r",
    "back\\slash\\",
    "\\N",
    "null",
    "#hash",
    "tab\there",
    "nul\0byte",
    "\ufeffmark",
    "Zoë 李 مريم",
    "🍕" * 100,
    "x" * 101,
)
# Hour boundaries, both New York daylight-saving transitions, a leap day and a year boundary.
EDGE_CASE_TIMESTAMPS = tuple(
    map(
        datetime.fromisoformat,
        (
            "2024-03-10 01:59:59.999999",
            "2024-03-10 02:00:00",
            "2024-03-10 02:30:00.123456",
            "2024-11-03 01:30:00",
            "2024-02-29 23:30:00",
            "2024-12-31 23:59:59.999999",
        ),
    )
)
EDGE_CASE_INTERVALS = tuple(
    timedelta(minutes=minutes, microseconds=microseconds)
    for minutes in (0, 2, 30, 60)
    for microseconds in (-1, 0, 0, 1)
)
EDGE_CASE_AMOUNTS = ("0.00", "0.01", "-0.01", "-12.50", "99999999.99", "-99999999.99")
EDGE_CASE_FEED_AMOUNTS = (
    None,
    "0.005",
    "-0.005",
    "99999999.994",
    "99999999.995",
    "-99999999.995",
)
INVALID_TIMESTAMPS = (
    "2023-02-30 12:00:00",
    "2023-05-06T18:30:00",
    "2023-5-6 18:30:00",
    "2023-05-06",
)
INT_LIMITS = (-(2**31), 2**31 - 1)
UNKNOWN_IDS = (7_000_001, 7_000_002, 2**40 + 7)


class EdgeCaseGenerator:
    """Generate random rows that meet only the source's guarantees: keys and required stored values.

    Covers orphans, uniqueness violations, unusual text, huge ids and amounts, ties and redelivered
    records. ``hot_share`` adds skew: each key column gets one hot key on that fraction of rows.
    """

    def __init__(self, seed: int, size: int = 600, hot_share: float = 0.0) -> None:
        self.random = random.Random(seed)
        self.size = size
        self.hot_share = hot_share
        self.store_ids = self._ids(8)
        self.customer_ids = self._ids(size if hot_share else size // 10)
        self.ingredient_ids = self._ids(12)
        self.item_ids = self._ids(14)
        self.order_ids = self._ids(size)
        self.ticket_ids = self._ids(size // 2)

    def tables(self) -> dict[Table, Rows]:
        used_ingredient_ids = self.ingredient_ids[:8]
        recipe_keys = {
            (self._pick(self.item_ids), self._pick(used_ingredient_ids))
            for _ in range(40)
        }
        return {
            schema.STORES: [self._store(store_id) for store_id in self.store_ids],
            schema.CUSTOMERS: [
                (customer_id, *self._person(index), self._odd(self._time(), [None]))
                for index, customer_id in enumerate(self.customer_ids)
            ],
            schema.INGREDIENTS: [
                (
                    key,
                    self._odd(f"Spice {key}", ["Salt", "salt"], 0.4),
                    self._money(),
                    self._text(),
                )
                for key in self.ingredient_ids
            ],
            schema.MENU_ITEMS: [self._menu_item(item_id) for item_id in self.item_ids],
            schema.RECIPES: [(*key, self._money()) for key in sorted(recipe_keys)],
            schema.ORDERS: [self._order(order_id) for order_id in self.order_ids],
            schema.ORDER_ITEMS: [
                self._line(line_id) for line_id in self._ids(2 * self.size)
            ],
            schema.NEW_CUSTOMERS: self._feed(self._signup),
            schema.NEW_ORDERS: self._feed(self._header),
            schema.NEW_ORDER_ITEMS: self._feed(self._sent_line),
            schema.CHANGE_REQUESTS: self._feed(self._request),
            schema.ORDER_DOCUMENTS: self._feed(lambda: [self._body()]),
            schema.INSERT_ROWS: self._feed(self._insert),
        }

    def _store(self, store_id: int) -> tuple:
        city = self._odd(
            self.random.choice(["Avon", "AVON", "Bray"]), EDGE_CASE_STRINGS, 0.3
        )
        return (
            store_id,
            self._text(),
            city,
            f"555-{store_id % 6}",
            self._odd(self._time(), [None]),
        )

    def _menu_item(self, item_id: int) -> tuple:
        category = self.random.choice(
            ["Pizza", "Pizza", "Drink", "Side", "Dessert", "pizza "]
        )
        name = self._odd(f"Dish {item_id % 9}", EDGE_CASE_STRINGS, 0.2)
        return item_id, name, category, self._odd("N/A", [None], 0.3), self._money()

    def _order(self, order_id: int) -> tuple:
        if self._is_hot():
            return (
                order_id,
                self.customer_ids[0],
                self.store_ids[0],
                EDGE_CASE_TIMESTAMPS[1],
                self._money(),
            )
        candidate_ids = self._odd(self.customer_ids, [self.customer_ids[:1]], 0.4)
        customer_id = self._odd(self._pick(candidate_ids), [None])
        store_id = self._pick(self._odd(self.store_ids[:5], [self.store_ids[:1]], 0.5))
        return order_id, customer_id, store_id, self._time(), self._money()

    def _line(self, line_id: int) -> tuple:
        item_id = self._pick(self._odd(self.item_ids[:9], [self.item_ids[:1]], 0.4))
        quantity = self._odd(1, [0, -1, 2, 2, 3, *INT_LIMITS], 0.2)
        price = self._odd(
            self.random.choice(["2.50", "2.50", "3.00"]), EDGE_CASE_AMOUNTS
        )
        return line_id, self._pick(self.order_ids), item_id, quantity, price

    def _signup(self) -> list:
        person = self._person(self.random.randrange(3 * self.size))
        batch_id = self._pick(range(self.size // 2))
        return [
            batch_id,
            *(self._odd(value, [None], 0.03) for value in person),
            self._time(),
        ]

    def _header(self) -> list:
        ticket_id = self._pick(self.ticket_ids)
        payload = [
            self._odd(value, [None], 0.05) for value in self._order(ticket_id)[:4]
        ]
        return [ticket_id // 2, *payload, self._sent_amount(), self._time()]

    def _sent_line(self) -> list:
        quantity = self._odd(
            self.random.randint(1, 3), [0, -1, *INT_LIMITS, 2**31, 2**62]
        )
        line_no = self.random.randint(1, self.size if self.hot_share else 3)
        payload = (
            self._pick(self.ticket_ids),
            line_no,
            self._pick(self.item_ids),
            quantity,
        )
        return [*(self._odd(value, [None], 0.03) for value in payload), self._time()]

    def _request(self) -> list:
        entities = "store customer ingredient item order".split()
        request_type = self.random.choice(
            [
                *(f"delete_{entity}" for entity in entities),
                "set_total",
                "set_price",
                "DELETE_ORDER",
            ]
        )
        parent_ids = (
            self.store_ids,
            self.customer_ids,
            self.ingredient_ids,
            self.item_ids,
        )
        foreign_keys = [
            self._odd(self._pick(ids), [None]) for ids in (*parent_ids, self.order_ids)
        ]
        request_id = self._pick(range(self.size // 12))
        return [
            request_id,
            request_type,
            *foreign_keys,
            self._sent_amount(),
            self._time(),
        ]

    def _insert(self) -> list:
        table = (
            schema.ORDER_ITEMS if self._is_hot() else self.random.choice(schema.TABLES)
        )
        index = self.random.randrange(3 * self.size)
        parent_ids = (
            self.store_ids,
            self.customer_ids,
            self.ingredient_ids,
            self.item_ids,
        )
        foreign_keys = map(self._pick, (*parent_ids, self.order_ids))
        overrides = dict(
            zip(schema.INSERT_ROWS.columns[4:9], foreign_keys, strict=True)
        )
        overrides |= zip(
            ("email", "phone_number"), self._person(index)[2:], strict=True
        )
        overrides["name"] = self._odd(f"Herb {index}", ["Salt", "Sage", "n" * 101])
        overrides["quantity"] = self._odd(2, [0, *INT_LIMITS, 2**31])
        generators = {schema.TEXT: self._text, schema.TIME: self._time}
        values = {
            field.name: overrides.get(
                field.name, generators.get(field.type, self._sent_amount)()
            )
            for field in table.fields
            if field.name != table.id
        }
        omitted_columns = [name for name in values if self.random.random() < 0.08]
        columns = schema.INSERT_ROWS.columns[4:]
        payload = [self._odd(values.get(name), [None], 0.03) for name in columns]
        name = self._odd(table.name, ["store_orders"], 0.02)
        batch_id = self._pick(range(self.size // 3))
        return [batch_id, name, omitted_columns or self._odd([], [None], 0.5), *payload]

    def _body(self) -> str | None:
        def corrupt_fields(fields: dict) -> dict:
            invalid_values = [None, 7, "7", True, [], {}]
            retained_names = (name for name in fields if self.random.random() > 0.04)
            return {
                name: self._odd(fields[name], invalid_values, 0.03)
                for name in retained_names
            }

        def generate_item() -> object:
            price = self._odd(
                2.5, [0, 3, 1.005, -1.005, 99999999.994, 99999999.995, 1e30], 0.3
            )
            quantity = self._odd(2, [0, -1, 1.5, 2**31, *INT_LIMITS])
            name = f"Dish {self._pick(range(9))}"
            fields = {"name": name, "unit_price": price, "quantity": quantity}
            return self._odd(corrupt_fields(fields), [None, 5, [fields]], 0.03)

        person = self._person(self.random.randrange(2 * len(self.customer_ids)))
        fields = {
            "order_timestamp": self._odd("2023-03-12 02:30:00", INVALID_TIMESTAMPS),
            "store": corrupt_fields({"phone_number": f"555-{self._pick(range(6))}"}),
            "customer": corrupt_fields(
                dict(zip(schema.CUSTOMERS.columns[1:5], person, strict=True))
            ),
            "items": [
                generate_item() for _ in range(self.random.choice([0, 1, 1, 1, 2, 3]))
            ],
        }
        body = json.dumps(
            corrupt_fields(fields),
            indent=self._odd(None, [1]),
            ensure_ascii=self._odd(False, [True], 0.5),
        )
        malformed_bodies = [
            None,
            "",
            "null",
            "{}",
            body[:-9],
            f"[{body}]",
            f"{body} x",
            f"{body}}}",
        ]
        return self._odd(body, malformed_bodies)

    def _person(self, index: int) -> tuple[str, str, str, str]:
        other_index = self.random.randrange(len(self.customer_ids))
        emails = [
            "",
            " ",
            f"p{other_index}@x.example",
            f" P{other_index}@X.example ",
            f"É{other_index}",
            "e" * 256,
        ]
        phones = [
            "",
            "none",
            f"555 {other_index}",
            f"(555) {other_index}",
            f"555 000 000 000 ext. {index}",
        ]
        default_email = f"p{index}@x.example"
        email = (
            "none@x.example"
            if self._is_hot()
            else self._odd(default_email, emails, 0.2)
        )
        phone = "000" if self._is_hot() else self._odd(f"555 {index}", phones, 0.2)
        return self._text(), self._text(), email, phone

    def _feed(self, generate_record) -> Rows:
        rows = [(row_id, *generate_record()) for row_id in self._ids(self.size)]
        rows += self.random.choices(rows, k=self.size // 10)
        rows += rows[:1] * int(self.size * self.hot_share)
        self.random.shuffle(rows)
        return rows

    def _ids(self, count: int) -> list[int]:
        ids = [
            *self.random.sample(range(-2, 2 * count), count - 2),
            2**32 + 1,
            2**53 + 1,
        ]
        self.random.shuffle(ids)
        return ids

    def _is_hot(self) -> bool:
        return self.random.random() < self.hot_share

    def _odd(self, default, edge_cases: Sequence, probability: float = 0.1):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def _pick(self, ids: Sequence[int]) -> int:
        return (
            ids[0]
            if self._is_hot()
            else self._odd(self.random.choice(ids), UNKNOWN_IDS, 0.04)
        )

    def _text(self) -> str:
        return self._odd(self.random.choice(["Sam", "Lee"]), EDGE_CASE_STRINGS, 0.4)

    def _money(self) -> str:
        return self._odd(f"{self.random.randint(1, 12) * 2.5:.2f}", EDGE_CASE_AMOUNTS)

    def _sent_amount(self) -> str | None:
        return self._odd(
            f"{self.random.randrange(0, 20_000, 5) / 1000:.3f}", EDGE_CASE_FEED_AMOUNTS
        )

    def _time(self) -> datetime:
        timestamp = datetime(2024, 1, 1) + timedelta(
            seconds=self.random.randrange(366 * 86_400)
        )
        return self._odd(timestamp, EDGE_CASE_TIMESTAMPS, 0.5) + self.random.choice(
            EDGE_CASE_INTERVALS
        )
