"""Declared model of the retail store: table schemas, keys, links, checks and sizes.

Everything here is data, not logic: the loaders, audits and typed scans read it.
Keys are 64-bit everywhere. Text columns carry a declared maximum length in
Unicode characters; Spark strings have no length of their own, so the limit is
kept beside the schema and enforced by the audits and loaders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Table:
    name: str
    schema: T.StructType
    key: str
    text_limits: tuple[tuple[str, int], ...] = ()
    # Declared decimal columns whose raw values may not fit: (column, precision, scale).
    decimal_limits: tuple[tuple[str, int, int], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


@dataclass(frozen=True)
class Link:
    child: str
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class Check:
    table: str
    name: str
    # SQL predicate that must not be false (unknown passes, as in a table check).
    predicate: str


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MONEY = T.DecimalType(10, 2)
ORDER_TOTAL = T.DecimalType(12, 2)
# Raw product weights arrive wider than declared, so values that do not fit the
# declared decimal(5,2) can still be read and reported.
RAW_WEIGHT = T.DecimalType(7, 2)
DECLARED_WEIGHT = T.DecimalType(5, 2)

SUPPLIERS = Table(
    "suppliers",
    _struct(
        ("supplier_id", T.LongType()),
        ("supplier_name", T.StringType()),
        ("country", T.StringType()),
        ("lead_time_days", T.IntegerType()),
    ),
    "supplier_id",
    text_limits=(("supplier_name", 100), ("country", 50)),
)

BRANDS = Table(
    "brands",
    _struct(
        ("brand_id", T.LongType()),
        ("brand_name", T.StringType()),
        ("target_audience", T.StringType()),
    ),
    "brand_id",
    text_limits=(("brand_name", 50), ("target_audience", 50)),
)

WAREHOUSES = Table(
    "warehouses",
    _struct(
        ("warehouse_id", T.LongType()),
        ("location_name", T.StringType()),
        ("city", T.StringType()),
        ("warehouse_type", T.StringType()),
    ),
    "warehouse_id",
    text_limits=(("location_name", 50), ("city", 50), ("warehouse_type", 20)),
)

CUSTOMERS = Table(
    "customers",
    _struct(
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("segment", T.StringType()),
        ("join_date", T.TimestampNTZType()),
    ),
    "customer_id",
    text_limits=(("first_name", 50), ("last_name", 50), ("segment", 20)),
)

PRODUCTS = Table(
    "products",
    _struct(
        ("product_id", T.LongType()),
        ("sku", T.StringType()),
        ("product_name", T.StringType()),
        ("brand_id", T.LongType()),
        ("supplier_id", T.LongType()),
        ("category", T.StringType()),
        ("unit_cost", MONEY),
        ("unit_price", MONEY),
        ("weight_kg", RAW_WEIGHT),
        ("is_active", T.BooleanType()),
    ),
    "product_id",
    text_limits=(("sku", 30), ("product_name", 100), ("category", 50)),
    decimal_limits=(("weight_kg", 5, 2),),
)

ORDERS = Table(
    "customer_orders",
    _struct(
        ("order_id", T.LongType()),
        ("order_date", T.TimestampNTZType()),
        ("customer_id", T.LongType()),
        ("warehouse_id", T.LongType()),
        ("total_amount", ORDER_TOTAL),
        ("status", T.StringType()),
    ),
    "order_id",
    text_limits=(("status", 20),),
)

ORDER_ITEMS = Table(
    "order_items",
    _struct(
        ("order_item_id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("final_price", MONEY),
    ),
    "order_item_id",
)

LEDGER = Table(
    "inventory_ledger",
    _struct(
        ("ledger_id", T.LongType()),
        ("warehouse_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity_change", T.IntegerType()),
        ("transaction_type", T.StringType()),
        ("transaction_date", T.TimestampNTZType()),
        ("reference_id", T.LongType()),
    ),
    "ledger_id",
    text_limits=(("transaction_type", 50),),
)

# Dimensions first, so that parents are loaded before their children.
TABLES: dict[str, Table] = {
    t.name: t
    for t in (SUPPLIERS, BRANDS, WAREHOUSES, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, LEDGER)
}

# The seven declared foreign keys. An order's warehouse and the ledger's
# reference_id are conventions, not declared links, and are not enforced.
LINKS: tuple[Link, ...] = (
    Link("products", "brand_id", "brands", "brand_id"),
    Link("products", "supplier_id", "suppliers", "supplier_id"),
    Link("customer_orders", "customer_id", "customers", "customer_id"),
    Link("order_items", "order_id", "customer_orders", "order_id"),
    Link("order_items", "product_id", "products", "product_id"),
    Link("inventory_ledger", "warehouse_id", "warehouses", "warehouse_id"),
    Link("inventory_ledger", "product_id", "products", "product_id"),
)

# Declared row checks.
CHECKS: tuple[Check, ...] = (
    Check("products", "price_cost_nonnegative", "unit_price >= 0 AND unit_cost >= 0"),
    Check("order_items", "quantity_positive", "quantity > 0"),
)

# The one declared unique column besides the keys; a single NULL is allowed.
UNIQUE: tuple[tuple[str, str], ...] = (("products", "sku"),)

# Declared column defaults, applied when a batch arrives without the column.
DEFAULTS: dict[str, dict[str, object]] = {"products": {"is_active": True}}

# Movement and status labels the analytics read. Labels compare exactly.
SALE = "SALE"
RETURN = "RETURN"
CANCELLED = "CANCELLED"
RETURNED = "RETURNED"
