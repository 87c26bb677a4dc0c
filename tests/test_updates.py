"""Deliveries merged one after another give the store that loading them all at once would give."""

from helpers import d, frame, same_rows, ts

from shelfwise.sources import updates


def product(key, sku):
    return (key, sku, "n", None, None, "c", d("1.00"), d("2.00"), None, True)


def ids(df):
    return sorted(r[0] for r in df.collect())


def test_late_parents_admit_rows_and_smaller_products_push_others_out(spark, tmp_path):
    folder = str(tmp_path / "store")
    order = lambda key, customer: (key, ts("2024-01-01 10:00"), customer, None, None, "COMPLETED")
    first = {
        "customers": frame(spark, "customers", [(1, "Ann", None, None, None)]),
        "products": frame(spark, "products", [product(5, "S"), product(6, "T"), product(7, "T")]),
        "customer_orders": frame(spark, "customer_orders", [order(1, 1), order(2, 2), order(3, 2), (3, None, 2, None, None, None)]),
        "order_items": frame(spark, "order_items", [(1, 1, 5, 1, None), (2, 2, 6, 1, None), (3, 1, 3, 1, None), (4, 3, 6, 1, None)]),
    }
    updates.merge(spark, first, folder)
    assert ids(updates.accepted(spark, folder, "products")) == [5, 6]
    assert ids(updates.accepted(spark, folder, "customer_orders")) == [1]
    assert ids(updates.accepted(spark, folder, "order_items")) == [1]
    second = {
        "customers": frame(spark, "customers", [(1, "Ann", None, None, None), (2, "Bo", None, None, None)]),
        "products": frame(spark, "products", [product(3, "S"), product(6, "other")]),
    }
    merged = updates.merge(spark, second, folder)
    # Product 3 takes the SKU of 5. Two different products 6 cancel each other, so 7 has its SKU for itself.
    assert ids(updates.accepted(spark, folder, "products")) == [3, 7]
    # Order 3 has two versions, so it stays out although its customer has come.
    assert ids(updates.accepted(spark, folder, "customer_orders")) == [1, 2]
    assert ids(updates.accepted(spark, folder, "order_items")) == [3]
    rules = updates.quarantined(spark, folder, "products").select("product_id", "rule")
    assert same_rows(rules, [(5, "unique:sku"), (6, "primary_key"), (6, "primary_key")])
    changes = {r.table_name: tuple(r)[1:] for r in updates.merge_summary(merged).collect()}
    assert changes["products"] == (2, 2, 2, 2) and changes["order_items"] == (1, 1, 1, 1)
    assert changes["customers"] == (1, 1, 0, 2) and changes["brands"] == (0, 0, 0, 0)
    again = updates.merge(spark, second, folder).where("batch = 3")
    assert again.where("rows_added > 0 or rows_removed > 0").isEmpty()
    assert ids(updates.accepted(spark, folder, "order_items")) == [3]


def test_a_merge_writes_only_new_rows(spark, tmp_path):
    folder = str(tmp_path / "store")
    ann, bo = (1, "Ann", None, None, None), (2, "Bo", None, None, None)
    updates.merge(spark, {"customers": frame(spark, "customers", [ann])}, folder)
    updates.merge(spark, {"customers": frame(spark, "customers", [ann, bo])}, folder)
    assert ids(spark.read.parquet(f"{folder}/customers/accepted/batch=2")) == [2]
    assert ids(updates.accepted(spark, folder, "customers")) == [1, 2]
