"""Runnable jobs: each takes a SparkSession and the folder of a store's tables.

A store folder holds one Parquet dataset per table (`<folder>/<table>.parquet`).
Every job reads the tables it needs in their declared schema and returns a
lazy DataFrame; parameters default to the store's standard reporting settings.
Raw exports carry re-delivered ledger and line rows, which the analytics
collapse on their ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.calendar import DEFAULT_AS_OF
from shelfwise.plans import audits, baskets, catalog, customers, demand, inventory, purchasing, reports, returns, sales
from shelfwise.sources import layouts, store
from shelfwise.sources.tables import read_store, table_path, typed_scan
from shelfwise.streaming import live
from shelfwise.sources.workspace import fresh_folder


def _scan(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    return [typed_scan(spark, source, n) for n in names]


# Inventory


def stock_valuation(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, copies: bool = True) -> DataFrame:
    ledger, products, warehouses = _scan(spark, source, "inventory_ledger", "products", "warehouses")
    return inventory.stock_valuation(ledger, products, warehouses, as_of, copies=copies)


def dead_stock(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, idle_days: int = 90, copies: bool = True) -> DataFrame:
    ledger, products, warehouses = _scan(spark, source, "inventory_ledger", "products", "warehouses")
    return inventory.dead_stock(ledger, products, warehouses, as_of, idle_days, copies=copies)


def dead_stock_by_value(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, idle_days: int = 90, copies: bool = True) -> DataFrame:
    return dead_stock(spark, source, as_of, idle_days, copies=copies).orderBy(F.col("frozen_value").desc_nulls_last())


def dead_stock_by_location(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, copies: bool = True) -> DataFrame:
    return inventory.dead_stock_by_location(dead_stock(spark, source, as_of, copies=copies))


def stock_by_location(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, copies: bool = True) -> DataFrame:
    return inventory.stock_by_location(stock_valuation(spark, source, as_of, copies=copies))


def stock_by_category(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, copies: bool = True) -> DataFrame:
    ledger, products = _scan(spark, source, "inventory_ledger", "products")
    return inventory.stock_by_category(ledger, products, as_of, copies=copies)


def stock_level_daily(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    (ledger,) = _scan(spark, source, "inventory_ledger")
    return inventory.stock_level_daily(ledger, copies=copies)


def negative_stock_positions(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    (ledger,) = _scan(spark, source, "inventory_ledger")
    return inventory.negative_stock_positions(ledger, copies=copies)


def inventory_turnover(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    (ledger,) = _scan(spark, source, "inventory_ledger")
    return inventory.inventory_turnover(ledger, copies=copies)


def reorder_alerts(
    spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, window_days: int = 90, copies: bool = True
) -> DataFrame:
    ledger, products, suppliers = _scan(spark, source, "inventory_ledger", "products", "suppliers")
    return inventory.reorder_alerts(ledger, products, suppliers, as_of, window_days, copies=copies)


def stock_age(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, idle_days: int = 90, copies: bool = True) -> DataFrame:
    ledger, products = _scan(spark, source, "inventory_ledger", "products")
    return inventory.stock_age(ledger, products, as_of, idle_days, copies=copies)


def product_demand_forecast(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    ledger, products = _scan(spark, source, "inventory_ledger", "products")
    return demand.product_demand_forecast(ledger, products, copies=copies)


def supplier_lead_time_check(spark: SparkSession, source: str) -> DataFrame:
    ledger, suppliers = _scan(spark, source, "inventory_ledger", "suppliers")
    return purchasing.supplier_lead_times(spark.read.parquet(table_path(source, "purchase_orders")), suppliers, ledger)


def ledger_movements_by_month(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    (ledger,) = _scan(spark, source, "inventory_ledger")
    return inventory.ledger_movements_by_month(ledger, copies=copies)


# Customers


def rfm_segments(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    cust, orders = _scan(spark, source, "customers", "customer_orders")
    return customers.rfm_segments(cust, orders, as_of)


def rfm_segments_approx(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    cust, orders = _scan(spark, source, "customers", "customer_orders")
    return customers.rfm_segments_approx(cust, orders, as_of)


def customers_by_spend(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customers.customers_by_spend(rfm_segments(spark, source, as_of))


def rfm_segment_summary(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customers.rfm_segment_summary(rfm_segments(spark, source, as_of))


def customer_retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    cust, orders = _scan(spark, source, "customers", "customer_orders")
    return customers.retention_cohorts(cust, orders)


# Returns


def supplier_returns(spark: SparkSession, source: str, min_units: int = 50, copies: bool = True) -> DataFrame:
    suppliers, products, ledger = _scan(spark, source, "suppliers", "products", "inventory_ledger")
    return returns.supplier_returns(suppliers, products, ledger, min_units, copies=copies)


def supplier_monthly_returns(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    suppliers, products, ledger = _scan(spark, source, "suppliers", "products", "inventory_ledger")
    return returns.supplier_monthly_returns(suppliers, products, ledger, copies=copies)


def product_return_rates(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    ledger, products = _scan(spark, source, "inventory_ledger", "products")
    return returns.product_return_rates(ledger, products, copies=copies)


def returned_order_movements(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    orders, ledger = _scan(spark, source, "customer_orders", "inventory_ledger")
    return returns.returned_order_movements(orders, ledger, copies=copies)


def returned_orders_summary(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    orders, ledger = _scan(spark, source, "customer_orders", "inventory_ledger")
    return returns.returned_orders_summary(orders, ledger, copies=copies)


def order_ledger_reconciliation(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    items, orders, ledger = _scan(spark, source, "order_items", "customer_orders", "inventory_ledger")
    return returns.order_ledger_reconciliation(items, orders, ledger, copies=copies)


# Baskets


def basket_pairs(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    items, products = _scan(spark, source, "order_items", "products")
    return baskets.basket_pairs(items, products, copies=copies)


def top_basket_pairs(spark: SparkSession, source: str, k: int = 10, copies: bool = True) -> DataFrame:
    items, products = _scan(spark, source, "order_items", "products")
    return baskets.strongest_basket_pairs(items, products, k, copies)


def basket_top_partners(spark: SparkSession, source: str, k: int = 5, copies: bool = True) -> DataFrame:
    items, products = _scan(spark, source, "order_items", "products")
    return baskets.basket_top_partners(items, products, k, copies=copies)


def basket_pairs_frequent(
    spark: SparkSession, source: str, support: float = 0.0005, epsilon: float = 0.0001, copies: bool = True
) -> DataFrame:
    (items,) = _scan(spark, source, "order_items")
    return baskets.basket_pairs_frequent(items, support, epsilon, copies=copies)


# Sales


def product_profitability(spark: SparkSession, source: str, min_units: int = 10, copies: bool = True) -> DataFrame:
    ledger, products = _scan(spark, source, "inventory_ledger", "products")
    return sales.product_profitability(ledger, products, min_units, copies=copies)


def category_profitability(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    ledger, products = _scan(spark, source, "inventory_ledger", "products")
    return sales.category_profitability(ledger, products, copies=copies)


def daily_sales_trend(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    (ledger,) = _scan(spark, source, "inventory_ledger")
    return sales.daily_sales_trend(ledger, copies=copies)


def daily_sales_trend_by_category(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    ledger, products = _scan(spark, source, "inventory_ledger", "products")
    return sales.daily_sales_trend_by_category(ledger, products, copies=copies)


def daily_kpis(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    ledger, products = _scan(spark, source, "inventory_ledger", "products")
    return sales.daily_kpis(ledger, products, copies=copies)


def daily_kpis_by_warehouse(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    ledger, products = _scan(spark, source, "inventory_ledger", "products")
    return sales.daily_kpis_by_warehouse(ledger, products, copies=copies)


def monthly_growth(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    ledger, products = _scan(spark, source, "inventory_ledger", "products")
    return sales.monthly_growth(ledger, products, copies=copies)


def monthly_growth_by_category(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    ledger, products = _scan(spark, source, "inventory_ledger", "products")
    return sales.monthly_growth_by_category(ledger, products, copies=copies)


def abc_classes(spark: SparkSession, source: str, a_pct: float = 80, b_pct: float = 95, copies: bool = True) -> DataFrame:
    ledger, products = _scan(spark, source, "inventory_ledger", "products")
    return sales.abc_classes(ledger, products, a_pct, b_pct, copies=copies)


def class_a_products(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    return sales.class_a_products(abc_classes(spark, source, copies=copies))


def abc_class_summary(spark: SparkSession, source: str, copies: bool = True) -> DataFrame:
    return sales.abc_class_summary(abc_classes(spark, source, copies=copies))


def category_performance(
    spark: SparkSession,
    source: str,
    category: str | None = sales.ELECTRONICS,
    start=sales.REPORT_START,
    end=sales.REPORT_END,
    copies: bool = True,
) -> DataFrame:
    ledger, products = _scan(spark, source, "inventory_ledger", "products")
    return sales.category_performance(ledger, products, category, start, end, copies=copies)


def category_performance_all(
    spark: SparkSession, source: str, start=sales.REPORT_START, end=sales.REPORT_END, copies: bool = True
) -> DataFrame:
    ledger, products = _scan(spark, source, "inventory_ledger", "products")
    return sales.category_performance_all(ledger, products, start, end, copies=copies)


# Audits


def audit_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    return audits.audit_primary_keys(read_store(spark, source).by_name())


def audit_unique_sku(spark: SparkSession, source: str) -> DataFrame:
    (products,) = _scan(spark, source, "products")
    return audits.audit_unique_sku(products)


def audit_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    return audits.audit_foreign_keys(read_store(spark, source).by_name())


def audit_checks(spark: SparkSession, source: str) -> DataFrame:
    return audits.audit_checks(read_store(spark, source).by_name())


def audit_column_bounds(spark: SparkSession, source: str) -> DataFrame:
    return audits.audit_column_bounds(read_store(spark, source).by_name())


def integrity_audit_summary(spark: SparkSession, source: str) -> DataFrame:
    return audits.integrity_audit_summary(read_store(spark, source).by_name())


# Loads and store build


def _target(spark: SparkSession, target: str | None, purpose: str) -> str:
    return target or fresh_folder(spark, purpose)


def load_products(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return store.load_from_source(spark, source, "products", _target(spark, target, "store"))


def load_customers(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return store.load_from_source(spark, source, "customers", _target(spark, target, "store"))


def load_customer_orders(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return store.load_from_source(spark, source, "customer_orders", _target(spark, target, "store"))


def load_order_items(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return store.load_from_source(spark, source, "order_items", _target(spark, target, "store"))


def load_inventory_ledger(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return store.load_from_source(spark, source, "inventory_ledger", _target(spark, target, "store"))


def retail_store_build(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Load all tables into a typed store with quarantine and layouts; return the per-table summary."""
    folder = _target(spark, target, "store")
    stored, summary = store.build_store(spark, source, folder)
    layouts.write_all(spark, stored, folder)
    return summary


# Layouts and lookups


def layout_orders_by_customer(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    (orders,) = _scan(spark, source, "customer_orders")
    return layouts.layout_orders_by_customer(orders, _target(spark, target, "orders-by-customer"))


def layout_ledger_by_date(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    (ledger,) = _scan(spark, source, "inventory_ledger")
    return layouts.layout_ledger_by_date(ledger, _target(spark, target, "ledger-by-date"))


def layout_ledger_by_product(
    spark: SparkSession, source: str, buckets: int | None = None, table: str = "ledger_by_product", target: str | None = None
) -> DataFrame:
    (ledger,) = _scan(spark, source, "inventory_ledger")
    return layouts.layout_ledger_by_product(ledger, table, buckets, _target(spark, target, "ledger-by-product"))


def layout_products_by_sku(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    (products,) = _scan(spark, source, "products")
    return layouts.layout_products_by_sku(products, _target(spark, target, "products-by-sku"))


def customer_order_lookup(spark: SparkSession, source: str, customer_id: int | None = 1) -> DataFrame:
    (orders,) = _scan(spark, source, "customer_orders")
    return layouts.customer_order_lookup(orders, customer_id)


def product_sku_lookup(spark: SparkSession, source: str, sku: str | None = "SKU-0-000007") -> DataFrame:
    (products,) = _scan(spark, source, "products")
    return layouts.product_sku_lookup(products, sku)


# SQL access and stored reports


def register_analytics_views(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return catalog.register_analytics_views(spark, read_store(spark, source), as_of)


def category_performance_sql(
    spark: SparkSession,
    source: str,
    category: str | None = sales.ELECTRONICS,
    start=sales.REPORT_START,
    end=sales.REPORT_END,
) -> DataFrame:
    ledger, products = _scan(spark, source, "inventory_ledger", "products")
    catalog.register_category_performance(spark, ledger, products)
    return catalog.call_category_performance(spark, category, start, end)


def retail_reports_refresh(spark: SparkSession, source: str, target: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.refresh_reports(spark, read_store(spark, source), _target(spark, target, "reports"), as_of)


# Streams: each job runs its stream until it has caught up with the files at
# `source`, then returns the result table. Checkpoints and outputs go to fresh
# folders unless given, so a rerun with the same folders resumes.


def _stream_folders(spark: SparkSession, purpose: str, target: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = fresh_folder(spark, purpose) if target is None or checkpoint is None else ""
    return target or os.path.join(base, "out"), checkpoint or os.path.join(base, "checkpoint")


def _ledger_stream(spark: SparkSession, source: str) -> DataFrame:
    return live.table_stream(spark, table_path(source, "inventory_ledger"), "inventory_ledger")


def ledger_stream_ingest(spark: SparkSession, source: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, ck = _stream_folders(spark, "ledger-ingest", target, checkpoint)
    warehouses, products = _scan(spark, source, "warehouses", "products")
    live.ingest(_ledger_stream(spark, source), "inventory_ledger", {"warehouses": warehouses, "products": products}, out, ck)
    return live.read_ingested(spark, out, "inventory_ledger")


def order_stream_ingest(spark: SparkSession, source: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, ck = _stream_folders(spark, "order-ingest", target, checkpoint)
    (customers_table,) = _scan(spark, source, "customers")
    orders = live.table_stream(spark, table_path(source, "customer_orders"), "customer_orders")
    live.ingest(orders, "customer_orders", {"customers": customers_table}, out, ck)
    return live.read_ingested(spark, out, "customer_orders")


def stream_stock_on_hand(spark: SparkSession, source: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, ck = _stream_folders(spark, "stock-on-hand", target, checkpoint)
    live.live_stock_on_hand(_ledger_stream(spark, source), out, ck)
    return spark.read.parquet(out)


def stream_daily_kpis(spark: SparkSession, source: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, ck = _stream_folders(spark, "daily-kpis", target, checkpoint)
    (products,) = _scan(spark, source, "products")
    live.live_daily_kpis(_ledger_stream(spark, source), products, out, ck)
    return spark.read.parquet(out)


def stream_daily_sales_trend(spark: SparkSession, source: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, ck = _stream_folders(spark, "daily-sales-trend", target, checkpoint)
    live.live_daily_sales_trend(_ledger_stream(spark, source), out, ck)
    return spark.read.parquet(out)


def stream_returned_order_movements(
    spark: SparkSession, source: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    out, ck = _stream_folders(spark, "returns-log", target, checkpoint)
    (orders,) = _scan(spark, source, "customer_orders")
    live.live_returned_order_movements(_ledger_stream(spark, source), orders, out, ck)
    return spark.read.parquet(out)


def stream_supplier_returns(spark: SparkSession, source: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, ck = _stream_folders(spark, "supplier-returns", target, checkpoint)
    products, suppliers = _scan(spark, source, "products", "suppliers")
    live.live_supplier_returns(_ledger_stream(spark, source), products, suppliers, out, ck)
    return spark.read.parquet(out)


def stream_dead_stock(
    spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    out, ck = _stream_folders(spark, "dead-stock", target, checkpoint)
    products, warehouses = _scan(spark, source, "products", "warehouses")
    live.live_dead_stock(_ledger_stream(spark, source), products, warehouses, out, ck, as_of)
    return spark.read.parquet(out)


def stream_basket_pairs(spark: SparkSession, source: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, ck = _stream_folders(spark, "basket-pairs", target, checkpoint)
    (products,) = _scan(spark, source, "products")
    items = live.table_stream(spark, table_path(source, "order_items"), "order_items")
    live.live_basket_pairs(items, products, out, ck)
    return live.read_basket_pairs(spark, out, products)
