"""The seven tables of the order database and the raw feeds that fill them.

Parquet enforces no rules, so they are declared here, once. Table creation, defaults, integrity
checks, delete rules and load order are all derived from these declarations.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)
MEASURE = DecimalType(10, 2)
RAW_AMOUNT = DecimalType(14, 3)

NAME_LENGTH = 100
EMAIL_LENGTH = 255
PHONE_LENGTH = 20


class Default(Enum):
    """A column default that is only known when rows are loaded."""

    LOAD_TIME = "load time"


class OnDelete(Enum):
    """What happens to a child row when its parent is deleted."""

    CASCADE = "cascade"
    RESTRICT = "restrict"
    SET_NULL = "set null"


@dataclass(frozen=True)
class Field:
    """A column and its rules. ``stored_as`` is the narrower type that a feed value has to fit.

    In a SQL database, an ``indexed`` column leads an index.
    """

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    unique: bool = False
    default: int | Default | None = None
    stored_as: DataType | None = None
    indexed: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A column that points at the column of the same name in ``parent``."""

    column: str
    parent: Table
    on_delete: OnDelete = OnDelete.RESTRICT


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A table or feed. ``exported_as`` is its name in a data folder, where that differs.

    Its rows are stored in ranges of its first key column, or else of ``stored_by``.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    exported_as: str | None = None
    stored_by: str | None = None

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def file_name(self) -> str:
        return self.exported_as or self.name

    @property
    def range_key(self) -> str:
        return self.stored_by or self.key[0]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def sent_fields(self) -> tuple[Field, ...]:
        """What the sender of a new row provides: all but the table's own id."""
        return tuple(field for field in self.fields if field.name != self.id)

    @property
    def unique_columns(self) -> list[str]:
        """The columns, other than the key, in which no value may repeat."""
        return [field.name for field in self.fields if field.unique]

    @property
    def schema(self) -> StructType:
        """Every column is nullable here, so that a null can be read and then reported."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def id(self) -> str | None:
        """The table's own id column; a table with a composite key has none."""
        return self.key[0] if len(self.key) == 1 else None

    @property
    def depth(self) -> int:
        """The length of the longest chain of parents above the table."""
        return max((key.parent.depth + 1 for key in self.foreign_keys), default=0)


STORES = Table(
    "stores",
    (
        Field("store_id", BIGINT),
        Field("address", TEXT, max_length=255),
        Field("city", TEXT, max_length=100),
        Field("phone_number", TEXT, max_length=PHONE_LENGTH, unique=True),
        Field("opened_at", TIME, required=False, default=Default.LOAD_TIME),
    ),
    key=("store_id",),
)

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", BIGINT),
        Field("first_name", TEXT, max_length=NAME_LENGTH),
        Field("last_name", TEXT, max_length=NAME_LENGTH),
        Field("email", TEXT, max_length=EMAIL_LENGTH, unique=True),
        Field("phone_number", TEXT, max_length=PHONE_LENGTH, unique=True),
        Field("created_at", TIME, required=False, default=Default.LOAD_TIME),
    ),
    key=("customer_id",),
)

INGREDIENTS = Table(
    "ingredients",
    (
        Field("ingredient_id", BIGINT),
        Field("name", TEXT, max_length=100, unique=True),
        Field("stock_quantity", MEASURE, default=0),
        Field("unit", TEXT, max_length=20),
    ),
    key=("ingredient_id",),
)

MENU_ITEMS = Table(
    "menu_items",
    (
        Field("item_id", BIGINT),
        Field("name", TEXT, max_length=150),
        Field("category", TEXT, max_length=50),
        Field("size", TEXT, required=False, max_length=20),
        Field("price", MONEY),
    ),
    key=("item_id",),
)

RECIPES = Table(
    "menu_item_ingredients",
    (
        Field("item_id", BIGINT),
        Field("ingredient_id", BIGINT),
        Field("quantity_required", MEASURE),
    ),
    key=("item_id", "ingredient_id"),
    foreign_keys=(
        ForeignKey("item_id", MENU_ITEMS, OnDelete.CASCADE),
        ForeignKey("ingredient_id", INGREDIENTS, OnDelete.RESTRICT),
    ),
)

ORDERS = Table(
    "orders",
    (
        Field("order_id", BIGINT),
        Field("customer_id", BIGINT, required=False, indexed=True),
        Field("store_id", BIGINT, indexed=True),
        Field("order_timestamp", TIME, default=Default.LOAD_TIME, indexed=True),
        Field("total_amount", MONEY),
    ),
    key=("order_id",),
    foreign_keys=(
        ForeignKey("customer_id", CUSTOMERS, OnDelete.SET_NULL),
        ForeignKey("store_id", STORES, OnDelete.RESTRICT),
    ),
    exported_as="store_orders",
)

ORDER_ITEMS = Table(
    "order_items",
    (
        Field("order_item_id", BIGINT),
        Field("order_id", BIGINT, indexed=True),
        Field("item_id", BIGINT, indexed=True),
        Field("quantity", INT, default=1),
        Field("unit_price", MONEY),
    ),
    key=("order_item_id",),
    foreign_keys=(
        ForeignKey("order_id", ORDERS, OnDelete.CASCADE),
        ForeignKey("item_id", MENU_ITEMS, OnDelete.RESTRICT),
    ),
    stored_by="order_id",
)

# Every table stands after its parents.
TABLES = (STORES, CUSTOMERS, INGREDIENTS, MENU_ITEMS, RECIPES, ORDERS, ORDER_ITEMS)

# The delivery stamps these on every record. They are not the sender's data and carry no rule.
_ROW_ID = Field("row_id", BIGINT, required=False)
_BATCH_ID = Field("batch_id", BIGINT, required=False)
_RECEIVED_AT = Field("received_at", TIME, required=False)

NEW_CUSTOMERS = Table(
    "new_customers",
    (
        _ROW_ID,
        _BATCH_ID,
        Field("first_name", TEXT, max_length=NAME_LENGTH),
        Field("last_name", TEXT, max_length=NAME_LENGTH),
        Field("email", TEXT, max_length=EMAIL_LENGTH),
        Field("phone_number", TEXT, max_length=PHONE_LENGTH),
        _RECEIVED_AT,
    ),
    key=("row_id",),
)

NEW_ORDERS = Table(
    "new_orders",
    (
        _ROW_ID,
        _BATCH_ID,
        Field("ticket_id", BIGINT),
        Field("customer_id", BIGINT, required=False),
        Field("store_id", BIGINT),
        Field("order_timestamp", TIME),
        Field("total_amount", RAW_AMOUNT, stored_as=MONEY),
        _RECEIVED_AT,
    ),
    key=("ticket_id",),
    foreign_keys=(ForeignKey("customer_id", CUSTOMERS), ForeignKey("store_id", STORES)),
)

NEW_ORDER_ITEMS = Table(
    "new_order_items",
    (
        _ROW_ID,
        Field("ticket_id", BIGINT),
        Field("line_no", INT),
        Field("item_id", BIGINT),
        Field("quantity", BIGINT, stored_as=INT),
        _RECEIVED_AT,
    ),
    key=("ticket_id", "line_no"),
    foreign_keys=(
        ForeignKey("ticket_id", NEW_ORDERS),
        ForeignKey("item_id", MENU_ITEMS),
    ),
)

CHANGE_REQUESTS = Table(
    "change_requests",
    (
        _ROW_ID,
        Field("request_id", BIGINT),
        Field("request_type", TEXT),
        Field("store_id", BIGINT, required=False),
        Field("customer_id", BIGINT, required=False),
        Field("ingredient_id", BIGINT, required=False),
        Field("item_id", BIGINT, required=False),
        Field("order_id", BIGINT, required=False),
        Field("new_amount", RAW_AMOUNT, required=False, stored_as=MONEY),
        _RECEIVED_AT,
    ),
    key=("row_id",),
)

ORDER_DOCUMENTS = Table(
    "order_documents",
    (Field("document_id", BIGINT), Field("body", TEXT, required=False)),
    key=("document_id",),
)


def _optional_fields(data_type: DataType, names: str) -> list[Field]:
    return [Field(name, data_type, required=False) for name in names.split()]


# One row for any table. It fills that table's columns, except its id and those it lists as omitted.
INSERT_ROWS = Table(
    "insert_rows",
    (
        _ROW_ID,
        _BATCH_ID,
        Field("table_name", TEXT),
        Field("omitted_columns", ArrayType(TEXT), required=False),
        *_optional_fields(
            BIGINT, "store_id customer_id ingredient_id item_id order_id"
        ),
        *_optional_fields(TEXT, "address city first_name last_name email phone_number"),
        *_optional_fields(TEXT, "name unit category size"),
        *_optional_fields(
            RAW_AMOUNT, "stock_quantity price quantity_required total_amount"
        ),
        *_optional_fields(BIGINT, "quantity"),
        *_optional_fields(RAW_AMOUNT, "unit_price"),
        *_optional_fields(TIME, "opened_at created_at order_timestamp"),
    ),
    key=("row_id",),
)

FEEDS = (
    NEW_CUSTOMERS,
    NEW_ORDERS,
    NEW_ORDER_ITEMS,
    CHANGE_REQUESTS,
    ORDER_DOCUMENTS,
    INSERT_ROWS,
)


def get_child_tables(parent: Table) -> list[tuple[Table, ForeignKey]]:
    """The database tables that point at ``parent``, each with the key that does so."""
    return [
        (table, key)
        for table in TABLES
        for key in table.foreign_keys
        if key.parent is parent
    ]


def with_dependents(tables: Iterable[Table]) -> list[Table]:
    """``tables`` and all that point at them, directly or indirectly, parents first."""
    reached = set(tables)
    for table in TABLES:
        if any(key.parent in reached for key in table.foreign_keys):
            reached.add(table)
    return [table for table in TABLES if table in reached]


def group_by_load_order(tables: Iterable[Table]) -> list[list[Table]]:
    """Groups of tables that may be written side by side, each group after its parents."""
    tables = list(tables)
    depths = sorted({table.depth for table in tables})
    return [[table for table in tables if table.depth == depth] for depth in depths]
