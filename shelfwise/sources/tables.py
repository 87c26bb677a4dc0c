"""Typed scans of the store's tables.

`typed_scan` reads one table in its declared schema; `RetailTables` bundles the
eight tables of one store so that jobs can pass them around together.
`collapse_copies` removes re-delivered rows: in the raw exports, rows that share
their key are exact copies.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.schema import TABLES


# Partition column of a loaded ledger: 'YYYY-MM' of its transaction date.
MONTH_PARTITION = "transaction_month"


def table_path(source: str, name: str) -> str:
    """Location of one table inside a store folder (`<source>/<name>.parquet`)."""
    return os.path.join(source, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project a frame onto the declared columns of `name`, casting each one.

    Columns the frame lacks are not invented here; see `apply_defaults`. A
    loaded ledger keeps its `transaction_month` partition column, so that
    date-bounded reports can prune month folders.
    """
    table = TABLES[name]
    present = set(df.columns)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema.fields if f.name in present]
    if name == "inventory_ledger" and MONTH_PARTITION in present:
        cols.append(F.col(MONTH_PARTITION).cast("string").alias(MONTH_PARTITION))
    return df.select(*cols)


def typed_scan(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table `name` of the store at `source` in its declared schema."""
    return conform(spark.read.parquet(table_path(source, name)), name)


def collapse_copies(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key`, for tables whose rows sharing a key are copies.

    This is a shuffle on the key, which is near-unique, so it spreads evenly
    whatever the skew of other columns. Callers filter and project first, so
    that only the rows and columns they need cross the shuffle.
    """
    return df.dropDuplicates([key])


@dataclass(frozen=True)
class RetailTables:
    suppliers: DataFrame
    brands: DataFrame
    warehouses: DataFrame
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    ledger: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "suppliers": self.suppliers,
            "brands": self.brands,
            "warehouses": self.warehouses,
            "customers": self.customers,
            "products": self.products,
            "customer_orders": self.orders,
            "order_items": self.order_items,
            "inventory_ledger": self.ledger,
        }


def read_store(spark: SparkSession, source: str) -> RetailTables:
    """Typed scans of all eight tables of the store at `source`. Lazy."""
    def scan(name: str) -> DataFrame:
        return typed_scan(spark, source, name)

    return RetailTables(
        suppliers=scan("suppliers"),
        brands=scan("brands"),
        warehouses=scan("warehouses"),
        customers=scan("customers"),
        products=scan("products"),
        orders=scan("customer_orders"),
        order_items=scan("order_items"),
        ledger=scan("inventory_ledger"),
    )
