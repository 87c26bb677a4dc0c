"""Loads compare rows with lists of repeated keys and missing parents, whatever the length of these lists."""

import pytest
from helpers import frame, same_rows

from shelfwise.sources import store


@pytest.mark.parametrize("listed", [0, 100])
def test_short_and_long_lists_give_the_same_verdicts(spark, monkeypatch, listed):
    monkeypatch.setattr(store, "LISTED_VALUES", listed)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        line = lambda key, order, product=1, quantity=1: (key, order, product, quantity, None)
        rows = [line(1, 1), line(1, 1), line(2, 9), line(3, 1), line(3, 2), line(None, 1), line(None, 1), line(4, None), line(5, 1, 7), line(6, 1, 1, 0)]
        orders = frame(spark, "customer_orders", [(1, None, None, None, None, None), (2, None, None, None, None, None)])
        products = frame(spark, "products", [(1, *[None] * 9)])
        tagged = store.tag(frame(spark, "order_items", rows), "order_items", {"customer_orders": orders, "products": products})
        want = [(1, None), (2, "foreign_key:order_id"), (3, "primary_key"), (3, "primary_key"), (None, "primary_key"), (4, None)]
        want += [(5, "foreign_key:product_id"), (6, "check:quantity_positive")]
        assert same_rows(tagged.select("order_item_id", store.RULE), want)
        plan = tagged._jdf.queryExecution().executedPlan().toString()
        assert ("hashpartitioning(_link" in plan) == (listed == 0)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
