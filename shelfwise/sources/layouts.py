"""Physical layouts that serve the store's lookups and date-range reports.

Each layout rewrites a table so that Spark can skip data: range clustering and
sorting give Parquet files and row groups tight min/max statistics for
customer and SKU lookups, month partitions let date-range reports prune whole
folders, and product buckets let ledger-to-product joins skip the shuffle of
the ledger. Every writer replaces its earlier output and returns the copy read
back, row for row equal to its input.

Clustering keys end with a unique or near-unique column, so one hot customer,
SKU or month is spread over several files instead of one oversized task.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.calendar import period, ts_literal
from shelfwise.sources.schema import LEDGER, ORDERS, PRODUCTS


def layout_orders_by_customer(orders: DataFrame, path: str) -> DataFrame:
    """Orders clustered by customer and sorted by customer then order date."""
    (
        orders.repartitionByRange("customer_id", "order_date", "order_id")
        .sortWithinPartitions("customer_id", "order_date")
        .write.mode("overwrite")
        .parquet(path)
    )
    return orders.sparkSession.read.schema(ORDERS.schema).parquet(path)


def customer_order_lookup(orders: DataFrame, customer_id: int | None = 1) -> DataFrame:
    """Order dates and totals of one customer; on the clustered copy this reads few files."""
    return orders.where(F.col("customer_id") == F.lit(customer_id).cast("bigint")).select(
        "order_id", "order_date", "total_amount"
    )


MONTH = "transaction_month"

# Ledger rows that one product bucket should hold.
ROWS_PER_BUCKET = 4_000_000


def layout_ledger_by_date(ledger: DataFrame, path: str) -> DataFrame:
    """The ledger in one folder per 'YYYY-MM' of its transaction date, sorted by date inside.

    Range partitioning on (month, date) gives each task a contiguous span of
    days, so a task writes to one or two month folders and files stay large.
    The range key ends with the ledger id and then the row's position in its
    input split, so even a large group of re-delivered copies of one movement
    is split over several tasks.
    """
    (
        ledger.withColumn(MONTH, period(F.col("transaction_date")))
        .repartitionByRange(MONTH, "transaction_date", "ledger_id", F.monotonically_increasing_id())
        .sortWithinPartitions(MONTH, "transaction_date")
        .write.mode("overwrite")
        .partitionBy(MONTH)
        .parquet(path)
    )
    return read_ledger_by_date(ledger.sparkSession, path)


def read_ledger_by_date(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(LEDGER.schema.fields + [T.StructField(MONTH, T.StringType())])
    return spark.read.schema(schema).parquet(path)


def ledger_between(ledger_by_month: DataFrame, start, end) -> DataFrame:
    """Movements from `start` to `end` inclusive, with the month predicate that prunes folders."""
    lo, hi = ts_literal(start), ts_literal(end)
    months: Column = (F.col(MONTH) >= period(lo)) & (F.col(MONTH) <= period(hi))
    return ledger_by_month.where(months & (F.col("transaction_date") >= lo) & (F.col("transaction_date") <= hi))


def layout_ledger_by_product(
    ledger: DataFrame, table: str, buckets: int | None, path: str, write_tasks: int | None = None
) -> DataFrame:
    """The ledger as a catalog table bucketed and sorted by product id.

    A join on product_id then reads the buckets in place. Before the write,
    rows are range-partitioned on (bucket, spread), where the bucket is the
    one Spark's writer assigns and the spread is a per-row number, so each
    write task holds about one bucket's rows and writes few files, while a hot
    product's bucket is split over as many tasks as its share of rows calls
    for instead of landing in one; repeated rows get different spreads, so a
    large group of copies is split too. The spread is a row's position in its
    input split, which a re-run task reads again unchanged when the input is a
    table scan, as in the jobs. Without `buckets`, their number follows the
    ledger's rows, at ROWS_PER_BUCKET each and 16 at least. `write_tasks` defaults to the larger of the
    bucket count and `spark.sql.shuffle.partitions`.
    """
    spark = ledger.sparkSession
    buckets = buckets or max(16, -(-ledger.count() // ROWS_PER_BUCKET))
    tasks = write_tasks or max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bucket = F.pmod(F.hash("product_id"), F.lit(buckets))
    spread = F.pmod(F.monotonically_increasing_id(), F.lit(tasks))
    (
        ledger.repartitionByRange(tasks, bucket, spread)
        .write.mode("overwrite")
        .bucketBy(buckets, "product_id")
        .sortBy("product_id")
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)


def layout_products_by_sku(products: DataFrame, path: str) -> DataFrame:
    """Products range-clustered and sorted by SKU, NULLs first."""
    (
        products.repartitionByRange(F.col("sku").asc_nulls_first(), F.col("product_id"))
        .sortWithinPartitions(F.col("sku").asc_nulls_first())
        .write.mode("overwrite")
        .parquet(path)
    )
    schema = T.StructType(
        [f if f.name != "weight_kg" else T.StructField("weight_kg", products.schema["weight_kg"].dataType) for f in PRODUCTS.schema.fields]
    )
    return products.sparkSession.read.schema(schema).parquet(path)


def product_sku_lookup(products: DataFrame, sku: str | None = "SKU-0-000007") -> DataFrame:
    """The product rows carrying one SKU exactly; a NULL SKU finds nothing."""
    return products.where(F.col("sku") == F.lit(sku).cast("string"))


def write_all(spark: SparkSession, stored: dict[str, DataFrame], folder: str, buckets: int | None = None) -> dict[str, DataFrame]:
    """Write the four layouts of a loaded store under `folder`/layouts; the bucketed ledger's table is named after the folder."""
    root = os.path.join(folder, "layouts")
    return {
        "orders_by_customer": layout_orders_by_customer(stored["customer_orders"], os.path.join(root, "orders_by_customer")),
        "ledger_by_date": layout_ledger_by_date(stored["inventory_ledger"], os.path.join(root, "ledger_by_date")),
        "ledger_by_product": layout_ledger_by_product(
            stored["inventory_ledger"],
            f"ledger_by_product_{zlib.crc32(folder.encode()):08x}",
            buckets,
            os.path.join(root, "ledger_by_product"),
        ),
        "products_by_sku": layout_products_by_sku(stored["products"], os.path.join(root, "products_by_sku")),
    }
