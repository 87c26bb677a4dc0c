"""Heavy groupings get more tasks as tables grow, so that one task's memory and time stay bounded."""

from helpers import frame, same_rows, ts

from shelfwise.plans import audits, common, purchasing


def lines(spark, orders):
    return frame(spark, "order_items", [(2 * o + p, o, p, 1, None) for o in range(orders) for p in (0, 1)])


def test_keys_are_audited_in_tasks_that_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 2)
    items = lines(spark, 20).unionByName(frame(spark, "order_items", [(3, 1, 1, 1, None), (None, 1, 1, 1, None), (None, 1, 1, 1, None)]))
    found = audits.audit_primary_key(items, "order_items", "order_item_id")
    assert found.rdd.getNumPartitions() >= 20
    assert same_rows(found.select("key_value", "rows"), [(3, 2), (None, 2)])


def test_first_sales_are_found_with_frames_that_only_grow(spark):
    move = lambda key, kind, day: (key, 1, 1, 1, kind, ts(f"2024-01-{day} 12:00"), None)
    ledger = frame(spark, "inventory_ledger", [move(1, "PURCHASE", "05"), move(2, "SALE", "04"), move(3, "SALE", "09"), move(4, "SALE", "07")])
    bought = spark.createDataFrame(
        [(1, 1, 1, ts("2024-01-01 00:00"), 1, 1)],
        "purchase_id long, supplier_id long, product_id long, order_date timestamp_ntz, quantity int, receipt_id long",
    )
    times = purchasing.supplier_lead_times(bought, frame(spark, "suppliers", [(1, "Acme", None, 5)]), ledger)
    assert [float(r.avg_first_sale_days) for r in times.collect()] == [6.0]
    assert "unboundedfollowing" not in times._jdf.queryExecution().toString().lower()
