"""Small builders for hand-made store tables in their declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise.sources.schema import TABLES
from shelfwise.sources.tables import RetailTables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> Decimal:
    return Decimal(text)


def frame(spark, table: str, rows: list[tuple]):
    return spark.createDataFrame(rows, schema=TABLES[table].schema)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(df, expected: list[tuple]) -> bool:
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    return sorted(rows_of(df), key=key) == sorted(expected, key=key)


def worked_store(spark) -> RetailTables:
    """A four-product store with planted returns, dead stock and a cancelled order."""
    suppliers = frame(spark, "suppliers", [(1, "Acme", None, None), (2, "Borg", None, None)])
    brands = frame(spark, "brands", [])
    warehouses = frame(spark, "warehouses", [(1, "North", None, None), (2, "South", None, None)])
    customers = frame(
        spark, "customers", [(1, "Ann", "Ash", None, None), (2, "Bo", "Birch", None, None), (3, "Cy", "Cole", None, None)]
    )
    products = frame(
        spark,
        "products",
        [
            (1, "S1", "Lamp", None, 1, "Home", d("6.00"), d("10.00"), None, None),
            (2, "S2", "Desk", None, 1, "Home", d("30.00"), d("40.00"), None, None),
            (3, "S3", "Cable", None, 2, "Tech", d("1.00"), d("3.00"), None, None),
            (4, "S4", "Vase", None, 2, "Home", d("5.00"), d("8.00"), None, None),
        ],
    )
    orders = frame(
        spark,
        "customer_orders",
        [
            (1, ts("2023-01-10 10:00"), 1, 1, d("600.00"), "RETURNED"),
            (2, ts("2023-03-31 15:00"), 2, 2, d("150.00"), "COMPLETED"),
            (3, ts("2023-06-01 09:00"), 2, 1, d("190.00"), "COMPLETED"),
            (4, ts("2023-06-29 23:00"), 3, 1, d("60.00"), "CANCELLED"),
        ],
    )
    items = frame(
        spark,
        "order_items",
        [
            (1, 1, 1, 40, d("400.00")),
            (2, 1, 2, 5, d("200.00")),
            (3, 2, 3, 50, d("150.00")),
            (4, 3, 1, 19, d("190.00")),
            (5, 4, 1, 1, d("10.00")),
            (6, 4, 1, 1, d("10.00")),
            (7, 4, 2, 1, d("40.00")),
        ],
    )
    ledger = frame(
        spark,
        "inventory_ledger",
        [
            (1, 1, 1, 100, "PURCHASE", ts("2023-01-01 08:00"), None),
            (2, 1, 2, 20, "PURCHASE", ts("2023-01-01 08:00"), None),
            (3, 2, 3, 50, "PURCHASE", ts("2023-01-01 08:00"), None),
            (4, 2, 4, 7, "PURCHASE", ts("2023-01-01 08:00"), None),
            (5, 1, 1, -40, "SALE", ts("2023-01-10 10:00"), 1),
            (6, 1, 2, -5, "SALE", ts("2023-01-10 10:00"), 1),
            (7, 2, 3, -50, "SALE", ts("2023-03-31 15:00"), 2),
            (8, 1, 1, -19, "SALE", ts("2023-06-01 09:00"), 3),
            (9, 1, 2, 5, "RETURN", ts("2023-06-20 11:00"), 1),
            (10, 1, 1, 3, "RETURN", ts("2023-06-20 11:00"), 1),
            (11, 2, 4, 10, "PURCHASE", ts("2023-07-05 08:00"), None),
        ],
    )
    return RetailTables(suppliers, brands, warehouses, customers, products, orders, items, ledger)


WORKED_AS_OF = "2023-06-30 12:00:00"
