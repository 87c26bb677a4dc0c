"""Plan shape: no cartesian products or Python evaluation, and results that do not depend on partitioning."""

import os

import pytest

from shelfwise import jobs

ANALYTICS = [
    "stock_valuation", "rfm_segments", "supplier_returns", "returned_order_movements", "basket_pairs",
    "product_profitability", "daily_sales_trend", "daily_kpis", "abc_classes", "monthly_growth", "dead_stock",
    "category_performance", "customers_by_spend", "class_a_products", "top_basket_pairs", "dead_stock_by_value",
    "audit_primary_keys", "audit_unique_sku", "audit_foreign_keys", "audit_checks", "audit_column_bounds",
    "integrity_audit_summary", "negative_stock_positions", "stock_by_location", "stock_by_category",
    "rfm_segment_summary", "abc_class_summary", "category_profitability", "supplier_monthly_returns",
    "product_return_rates", "returned_orders_summary", "basket_top_partners", "daily_kpis_by_warehouse",
    "daily_sales_trend_by_category", "monthly_growth_by_category", "dead_stock_by_location", "stock_level_daily",
    "category_performance_all", "rfm_segments_approx", "basket_pairs_frequent", "ledger_movements_by_month",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


@pytest.mark.parametrize("name", ANALYTICS)
def test_plan_has_no_cartesian_product_or_python(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, (name, word)


def test_ledger_scan_reads_only_needed_columns_with_pushed_filters(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        df = jobs.category_performance(spark, os.path.join(data_root, "sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    ledger_scan = [line for line in plan.split("\n") if "inventory_ledger" in line][0]
    pushed = ledger_scan.split("PushedFilters: ")[1]
    assert "EqualTo(transaction_type,SALE)" in pushed
    assert "GreaterThanOrEqual(transaction_date,2023-01-01T00:00)" in pushed
    assert "LessThanOrEqual(transaction_date,2023-12-31T00:00)" in pushed
    read = ledger_scan.split("ReadSchema: ")[1]
    assert "reference_id" not in read and "warehouse_id" not in read


@pytest.mark.parametrize("name", ["abc_classes", "rfm_segments", "daily_kpis", "basket_top_partners", "stock_level_daily"])
def test_results_do_not_depend_on_shuffle_partitions(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    runs = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        runs.append(sorted(tuple(str(v) for v in r) for r in getattr(jobs, name)(spark, folder).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert runs[0] == runs[1]
