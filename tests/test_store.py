"""Loads keep exactly the rows obeying the declared rules; layouts round-trip and prune."""

import os

import pytest
from helpers import d, frame, rows_of
from pyspark.sql import functions as F

from shelfwise.sources import layouts, store


def test_product_rules_and_quarantine(spark, tmp_path):
    # made-up rows, each breaking one rule
    brands = frame(spark, "brands", [(1, "B", None)])
    suppliers = frame(spark, "suppliers", [(1, "S", None, None)])
    raw = frame(
        spark,
        "products",
        [
            (1, "A", "ok", 1, 1, "c", d("1.00"), d("2.00"), d("1.00"), None),
            (1, "A", "ok", 1, 1, "c", d("1.00"), d("2.00"), d("1.00"), None),  # exact repeat: collapses
            (2, "B", "x", 1, 1, "c", d("1.00"), d("2.00"), None, True),
            (2, "B2", "x", 1, 1, "c", d("1.00"), d("2.00"), None, True),  # id shared: both rejected
            (3, "C" * 31, "long sku", None, None, None, None, None, None, None),
            (4, "D", "heavy", None, None, None, None, None, d("1000.00"), None),
            (5, "E", "neg", None, None, None, None, d("-1.00"), None, None),
            (6, "F", "null price ok", None, None, None, d("1.00"), None, None, None),
            (7, "G", "null beside negative", None, None, None, d("-1.00"), None, None, None),
            (8, "H", "orphan brand", 9, None, None, None, None, None, None),
            (9, "A", "second A", None, None, None, None, None, None, None),
            (10, None, "null sku", None, None, None, None, None, None, None),
            (11, None, "second null sku", None, None, None, None, None, None, None),
            (None, "N", "null id", None, None, None, None, None, None, None),
        ],
    )
    target = str(tmp_path / "store")
    kept = store.load_table(spark, raw, "products", target, {"brands": brands, "suppliers": suppliers})
    assert sorted(r[0] for r in rows_of(kept.select("product_id"))) == [1, 6, 10]
    assert dict(kept.dtypes)["weight_kg"] == "decimal(5,2)"
    rules = {r["product_id"]: r["rule"] for r in spark.read.parquet(store.quarantine_path(target, "products")).collect()}
    assert rules[2] == "primary_key" and rules[None] == "primary_key"
    assert rules[3] == "size:sku" and rules[4] == "size:weight_kg"
    assert rules[5] == "check:price_cost_nonnegative" and rules[7] == "check:price_cost_nonnegative"
    assert rules[8] == "foreign_key:brand_id"
    assert rules[9] == "unique:sku" and rules[11] == "unique:sku"
    again = store.load_table(spark, raw, "products", target, {"brands": brands, "suppliers": suppliers})
    assert again.count() == 3


def test_defaults_apply_only_to_a_missing_column(spark):
    raw = frame(spark, "products", [(1, "A", "n", None, None, None, None, None, None, None)])
    filled = store.apply_defaults(raw.drop("is_active"), "products")
    assert rows_of(filled.select("is_active")) == [(True,)]
    kept = store.apply_defaults(raw, "products")
    assert rows_of(kept.select("is_active")) == [(None,)]
    assert filled.columns == raw.columns


def test_store_build_rejects_lines_of_rejected_orders(spark, tmp_path, data_root):
    stored, summary = store.build_store(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "built"))
    rows = {r["table_name"]: r for r in summary.collect()}
    assert set(rows) == {"suppliers", "brands", "warehouses", "customers", "products", "customer_orders", "order_items", "inventory_ledger"}
    for r in rows.values():
        assert r["rows_read"] == r["rows_repeated"] + r["rows_rejected"] + r["rows_accepted"]
    orders = stored["customer_orders"].select("order_id")
    orphans = stored["order_items"].where(F.col("order_id").isNotNull()).join(orders, "order_id", "left_anti")
    assert orphans.count() == 0
    assert stored["inventory_ledger"].groupBy("ledger_id").count().where("count > 1").count() == 0


@pytest.fixture(scope="module")
def orders(spark, data_root):
    from shelfwise.sources.tables import typed_scan

    return typed_scan(spark, os.path.join(data_root, "sf0.01"), "customer_orders")


def test_orders_layout_round_trips_and_clusters_by_customer(spark, orders, tmp_path):
    path = str(tmp_path / "orders")
    back = layouts.layout_orders_by_customer(orders.repartition(4), path)
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0
    files = spark.read.parquet(path).select(F.input_file_name().alias("f"), "customer_id")
    per_file = files.groupBy("f").agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi")).collect()
    spans = sorted((r["lo"], r["hi"]) for r in per_file if r["lo"] is not None)
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    found = layouts.customer_order_lookup(back, 1)
    assert found.count() == orders.where("customer_id = 1").count()


def test_ledger_by_date_prunes_months(spark, data_root, tmp_path):
    from shelfwise.sources.tables import typed_scan

    ledger = typed_scan(spark, os.path.join(data_root, "sf0.01"), "inventory_ledger")
    path = str(tmp_path / "ledger")
    back = layouts.layout_ledger_by_date(ledger, path)
    assert back.drop("transaction_month").exceptAll(ledger).count() == 0
    assert back.count() == ledger.count()
    window = layouts.ledger_between(back, "2023-03-01", "2023-03-31")
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "transaction_month" in plan
    expected = ledger.where((F.col("transaction_date") >= "2023-03-01") & (F.col("transaction_date") <= "2023-03-31"))
    assert window.count() == expected.count()
    assert set(r[0] for r in window.select("transaction_month").distinct().collect()) <= {"2023-03"}


def test_bucketed_ledger_joins_products_without_shuffling_the_ledger(spark, data_root, tmp_path):
    from shelfwise.sources.tables import typed_scan

    ledger = typed_scan(spark, os.path.join(data_root, "sf0.01"), "inventory_ledger")
    products = typed_scan(spark, os.path.join(data_root, "sf0.01"), "products")
    table = layouts.layout_ledger_by_product(ledger, "test_ledger_by_product", 8, str(tmp_path / "bucketed"))
    assert table.count() == ledger.count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = table.join(products, "product_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        # only the products side is exchanged; the ledger is read bucket by bucket
        assert plan.count("Exchange hashpartitioning(product_id") == 1
        assert "SelectedBucketsCount: 8 out of 8" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sku_layout_round_trips_and_lookup_is_exact(spark, data_root, tmp_path):
    from shelfwise.sources.tables import typed_scan

    products = typed_scan(spark, os.path.join(data_root, "sf0.01"), "products")
    back = layouts.layout_products_by_sku(products, str(tmp_path / "sku"))
    assert back.exceptAll(products).count() == 0 and products.exceptAll(back).count() == 0
    sku = products.where(F.col("sku").isNotNull()).first()["sku"]
    assert layouts.product_sku_lookup(back, sku).count() == products.where(F.col("sku") == sku).count()
    assert layouts.product_sku_lookup(back, None).count() == 0


def test_a_built_store_is_a_store_folder_for_every_job(spark, data_root, tmp_path):
    from shelfwise import jobs

    raw = os.path.join(data_root, "sf0.001")
    built = str(tmp_path / "built")
    store.build_store(spark, raw, built)
    clean = jobs.daily_kpis(spark, built, copies=False)
    assert clean.count() > 0
    again = jobs.daily_kpis(spark, built)
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    assert sorted(map(tuple, clean.collect()), key=key) == sorted(map(tuple, again.collect()), key=key)
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(ledger_id" not in plan


def test_date_bounded_reports_prune_month_folders_of_a_loaded_ledger(spark, data_root, tmp_path):
    from shelfwise import jobs

    raw = os.path.join(data_root, "sf0.001")
    built = str(tmp_path / "built")
    store.build_store(spark, raw, built)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        report = jobs.category_performance(spark, built, copies=False)
        plan = report._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.split("\n") if "inventory_ledger" in line][0]
    assert "PartitionFilters: [isnotnull(transaction_month" in scan
    assert "2023-01" in scan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    valued = jobs.stock_valuation(spark, built, copies=False)
    assert "transaction_month" in valued._jdf.queryExecution().executedPlan().toString()


def test_a_hot_product_bucket_is_written_by_several_tasks(spark, tmp_path):
    # made-up ledger: product 1 holds most rows, and one movement is re-delivered many times
    rows = [(i, 1, 1 if i % 4 else 2 + i % 7, 1, "SALE", None, None) for i in range(4000)] + [(9999, 1, 3, 1, "SALE", None, None)] * 300
    ledger = frame(spark, "inventory_ledger", rows)
    folder = tmp_path / "hot"
    table = layouts.layout_ledger_by_product(ledger, "test_hot_ledger_by_product", 4, str(folder), write_tasks=16)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, ledger.collect()))
    hot_bucket = spark.range(1).select(F.pmod(F.hash(F.lit(1).cast("bigint")), F.lit(4))).first()[0]
    files = [p.name for p in folder.glob("*.parquet")]
    assert sum(1 for name in files if f"_{hot_bucket:05d}." in name) > 1
    assert len(files) <= 16 + 4


def test_a_load_leaves_only_its_outputs(spark, tmp_path):
    from shelfwise.sources.workspace import checkpoint_root

    # made-up products: of several without a SKU, the lowest id stays
    raw = frame(spark, "products", [(i, None, "p", None, None, None, None, None, None, None) for i in (5, 3, 4)])
    root = checkpoint_root(spark)
    scratch = spark._jvm.org.apache.hadoop.fs.Path(root)
    held = lambda: {s.getPath().getName() for s in scratch.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(scratch)}
    before = held()
    loaded = store.load_table(spark, raw, "products", str(tmp_path), {})
    assert [r["product_id"] for r in loaded.collect()] == [3]
    rejected = spark.read.parquet(store.quarantine_path(str(tmp_path), "products"))
    assert {(r["product_id"], r["rule"]) for r in rejected.collect()} == {(4, "unique:sku"), (5, "unique:sku")}
    assert held() == before
