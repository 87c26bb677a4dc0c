"""Rules that only show on unusual rows, with results worked out by hand."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.plans import purchasing, sales
from shelfwise.sources import store
from shelfwise.sources.schema import TABLES
from shelfwise.sources.tables import typed_scan


def _ledger(spark, rows):
    schema = "ledger_id long, warehouse_id long, product_id long, quantity_change int, transaction_type string, day string"
    return spark.createDataFrame(rows, schema).select(
        "ledger_id", "warehouse_id", "product_id", "quantity_change", "transaction_type",
        F.col("day").cast("timestamp_ntz").alias("transaction_date"), F.lit(None).cast("long").alias("reference_id"),
    )


def _products(spark, rows):
    return spark.createDataFrame(rows, "product_id long, product_name string, category string, unit_price decimal(18,2), unit_cost decimal(18,2)")


def test_a_cent_over_the_bound_is_class_b(spark):
    """Of 50,000,000,000,000,000.00 in total, the first name has 80 % and one cent."""
    first, total = Decimal("40000000000000.01"), Decimal("50000000000000.00")
    schema = "product_id long, product_name string, unit_price decimal(18,2)"
    products = spark.createDataFrame([(1, "first", first), (2, "second", total - first)], schema)
    ledger = _ledger(spark, [(i, 1, i, -1000, "SALE", "2024-01-01") for i in (1, 2)])
    got = {r.product_name: r.abc_class for r in sales.abc_classes(ledger, products).collect()}
    assert got == {"first": "B", "second": "C"}


def test_unknown_sales_count_as_zero_whatever_else_moved(spark):
    """Day 1 has one sale of unknown quantity; day 2 has the same and a purchase. Both show 0."""
    products = _products(spark, [(1, "p", "c", Decimal("2.00"), Decimal("1.00"))])
    rows = [(1, 1, 1, None, "SALE", "2024-01-01"), (2, 1, 1, None, "SALE", "2024-01-02"), (3, 1, 1, 5, "PURCHASE", "2024-01-02")]
    got = sales.daily_kpis(_ledger(spark, rows), products).orderBy("report_date").collect()
    assert [(r.revenue, r.gross_profit, r.margin_pct, r.returned_units) for r in got] == [(0, 0, 0, 0)] * 2


def test_an_empty_table_has_its_row_in_the_store_summary(spark, data_root, tmp_path):
    source = str(tmp_path / "raw")
    for name in TABLES:
        rows = typed_scan(spark, os.path.join(data_root, "sf0.001"), name)
        (rows.limit(0) if name == "order_items" else rows.limit(20)).write.parquet(f"{source}/{name}.parquet")
    _, summary = store.build_store(spark, source, str(tmp_path / "store"))
    got = {r.table_name: r.rows_read for r in summary.collect()}
    assert set(got) == set(TABLES) and got["order_items"] == 0


def test_lead_times_of_two_suppliers(spark):
    """Purchase 1 arrives after 5 days and sells that day; 2 arrives late at noon, after the day's sale, and sells next day.

    Purchase 3 has no sale after it, 4 has no receipt, and 5 repeats 1.
    """
    orders = [(1, 1, 7, 10, 101), (2, 1, 7, 10, 102), (3, 2, 8, 10, 103), (4, 2, 8, 10, None), (1, 1, 7, 10, 101)]
    schema = "purchase_id long, supplier_id long, product_id long, quantity int, receipt_id long"
    purchases = spark.createDataFrame(orders, schema).withColumn("order_date", F.expr("timestamp_ntz'2024-01-01 20:00:00'"))
    suppliers = spark.createDataFrame([(1, "a", 6), (2, "b", None), (3, "c", 1)], "supplier_id long, supplier_name string, lead_time_days int")
    ledger = _ledger(spark, [
        (101, 1, 7, 10, "PURCHASE", "2024-01-06 08:00:00"), (102, 1, 7, 10, "PURCHASE", "2024-01-09 12:00:00"),
        (103, 1, 8, 10, "PURCHASE", "2024-01-04 12:00:00"), (1, 1, 7, -1, "SALE", "2024-01-06 08:00:00"),
        (2, 1, 7, -1, "SALE", "2024-01-09 11:00:00"), (3, 1, 7, -1, "SALE", "2024-01-10 01:00:00"), (4, 2, 8, -1, "SALE", "2024-01-05"),
    ])
    got = [tuple(r) for r in purchasing.supplier_lead_times(purchases, suppliers, ledger).orderBy("supplier_id").collect()]
    assert got == [
        (1, "a", 6, 2, Decimal("6.50"), 1, 2, Decimal("7.00"), Decimal("1.00")),
        (2, "b", None, 1, Decimal("3.00"), None, 0, None, None),
    ]
