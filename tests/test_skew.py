"""Reports stay exact on a store where one product, one movement and one order are hot.

The skewed store is built with Spark from the smallest sample store: one product
gets twice as many extra movements as the whole ledger holds, one movement is
re-delivered hundreds of times, and one order lists every product on two lines.
"""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwise import jobs, reference_sql
from shelfwise.sources.schema import TABLES
from shelfwise.sources.tables import typed_scan

REPORTS = [
    "stock_valuation",
    "basket_pairs",
    "product_return_rates",
    "stock_level_daily",
    "inventory_turnover",
    "reorder_alerts",
]


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    small = os.path.join(data_root, "sf0.001")
    folder = str(tmp_path_factory.mktemp("skewed"))
    for name in TABLES:
        if name not in ("inventory_ledger", "order_items"):
            typed_scan(spark, small, name).write.parquet(os.path.join(folder, f"{name}.parquet"))

    ledger = typed_scan(spark, small, "inventory_ledger")
    top_id = ledger.agg(F.max("ledger_id")).first()[0]
    hot_product = ledger.where(F.col("product_id").isNotNull()).agg(F.min("product_id")).first()[0]
    kinds = F.array(F.lit("SALE"), F.lit("SALE"), F.lit("RETURN"), F.lit("PURCHASE"))
    # made-up movements: the hot product is bought, sold and returned all through the history
    extra = ledger.withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        (F.lit(top_id) + F.monotonically_increasing_id() + 1).alias("ledger_id"),
        F.col("warehouse_id"),
        F.lit(hot_product).cast("bigint").alias("product_id"),
        F.when(F.col("_copy") == 0, F.abs(F.col("quantity_change"))).otherwise(-F.abs(F.col("quantity_change"))).alias("quantity_change"),
        F.element_at(kinds, (F.pmod(F.col("ledger_id"), F.lit(4)) + 1).cast("int")).alias("transaction_type"),
        F.col("transaction_date"),
        F.col("reference_id"),
    )
    repeated = (
        ledger.where(F.col("transaction_type") == "SALE").limit(1).withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("_n")
    )
    ledger.unionByName(extra).unionByName(repeated).write.parquet(os.path.join(folder, "inventory_ledger.parquet"))

    items = typed_scan(spark, small, "order_items")
    top_item = items.agg(F.max("order_item_id")).first()[0]
    big_order = items.agg(F.min("order_id")).first()[0]
    products = typed_scan(spark, small, "products").select("product_id", "unit_price")
    # made-up lines: one order holds every product twice
    huge = products.withColumn("_n", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        (F.lit(top_item) + F.monotonically_increasing_id() + 1).alias("order_item_id"),
        F.lit(big_order).cast("bigint").alias("order_id"),
        "product_id",
        F.lit(1).alias("quantity"),
        F.col("unit_price").alias("final_price"),
    )
    repeated_line = items.limit(1).withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(300)))).drop("_n")
    items.unionByName(huge).unionByName(repeated_line).write.parquet(os.path.join(folder, "order_items.parquet"))
    return folder


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("report", REPORTS)
def test_report_is_exact_on_a_skewed_store(spark, skewed, report):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(skewed, name)}.parquet/*.parquet')")
    want = [tuple(r) for r in con.execute(reference_sql.statement(report)).fetchall()]
    got = [tuple(r) for r in getattr(jobs, report)(spark, skewed).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)
    assert got
