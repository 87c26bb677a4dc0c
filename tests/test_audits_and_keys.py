"""Integrity audits and surrogate keys on rows with one planted fault each."""

from helpers import d, frame, same_rows

from shelfwise.operators.keys import assign_keys
from shelfwise.plans import audits
from shelfwise.sources.schema import TABLES


def product(key, sku="S", name="n", brand=None, supplier=None, cost="1.00", price="2.00", weight="1.00"):
    money = [None if x is None else d(x) for x in (cost, price, weight)]
    return (key, sku, name, brand, supplier, "c", *money, None)


def tables(spark, **rows):
    return {name: frame(spark, name, rows.get(name, [])) for name in TABLES}


def test_keys_may_not_repeat_or_be_null(spark):
    t = tables(spark, brands=[(1, "a", None), (1, "a", None), (1, "b", None), (2, "a", None), (None, "a", None)])
    found = audits.audit_primary_keys(t)
    assert same_rows(found, [("brands", "brand_id", 1, 3), ("brands", "brand_id", None, 1)])


def test_one_null_sku_is_allowed_and_two_are_not(spark):
    rows = [product(1, "A"), product(2, "A"), product(3, "a"), product(4, None)]
    assert same_rows(audits.audit_unique_sku(frame(spark, "products", rows)), [("A", 2)])
    rows.append(product(5, None))
    assert same_rows(audits.audit_unique_sku(frame(spark, "products", rows)), [("A", 2), (None, 2)])


def test_links_must_lead_somewhere_unless_null(spark):
    t = tables(
        spark,
        brands=[(1, None, None), (None, None, None)],
        products=[product(1, brand=1), product(2, brand=8), product(3, brand=8), product(4)],
        order_items=[(1, 7, 1, 1, None), (2, None, 4, 1, None)],
    )
    want = [("products", "brand_id", "brands", 8, 2), ("order_items", "order_id", "customer_orders", 7, 1)]
    assert same_rows(audits.audit_foreign_keys(t), want)


def test_unknown_values_pass_checks(spark):
    t = tables(
        spark,
        products=[product(1, cost="0.00", price="0.00"), product(2, cost="-0.01"), product(3, price=None), product(4, cost=None, price="-1.00")],
        order_items=[(1, None, None, 0, None), (2, None, None, 1, None), (3, None, None, None, None), (4, None, None, -5, None)],
    )
    want = [("products", "price_cost_nonnegative", 2), ("products", "price_cost_nonnegative", 4)]
    want += [("order_items", "quantity_positive", 1), ("order_items", "quantity_positive", 4)]
    assert same_rows(audits.audit_checks(t), want)


def test_sizes_are_inclusive_and_count_characters(spark):
    t = tables(
        spark,
        products=[product(1, "é" * 30, "n" * 100, weight="999.99"), product(2, "s" * 31, "n" * 101), product(3, weight="-1000.00")],
        customers=[(1, "a" * 50, "b" * 51, None, None)],
    )
    want = [("products", "sku", 2, "s" * 31), ("products", "product_name", 2, "n" * 101), ("products", "weight_kg", 3, "-1000.00")]
    assert same_rows(audits.audit_column_bounds(t), [*want, ("customers", "last_name", 1, "b" * 51)])


def test_new_keys_follow_the_stated_order_without_gaps(spark):
    batch = spark.createDataFrame([("b", 1), ("a", 2), (None, 3), ("a", 1), ("a", 1)], "name string, n int")
    want = [(7, None, 3), (8, "a", 1), (9, "a", 1), (10, "a", 2), (11, "b", 1)]
    assert same_rows(assign_keys(batch, "id", [("name", True)], start=7, chunk_rows=1), want)
    assert same_rows(assign_keys(batch.limit(0), "id", [("name", True)]), [])
