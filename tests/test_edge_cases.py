"""Traps in the report definitions, one small input each."""

import datetime as dt

from helpers import d, frame, rows_of, same_rows, ts

from shelfwise.plans import customers, inventory, sales


def _products(spark, rows):
    return frame(
        spark,
        "products",
        [(pid, f"S{pid}", name, None, None, cat, cost, price, None, None) for pid, name, cat, cost, price in rows],
    )


def test_six_identical_customers_split_1_1_2_2_3_4_in_id_order(spark):
    cust = frame(spark, "customers", [(i, f"F{i}", f"L{i}", None, None) for i in range(1, 7)])
    orders = frame(
        spark, "customer_orders", [(i, ts("2024-06-01 10:00"), i, 1, d("10.00"), "COMPLETED") for i in range(1, 7)]
    )
    activity = customers.customer_activity(cust, orders)
    for rows_per_bucket in (2, 1000):
        scored = customers.rfm_scores(activity, rows_per_bucket=rows_per_bucket)
        got = sorted((r["customer_id"], r["f_score"], r["m_score"]) for r in scored.collect())
        assert [g[1] for g in got] == [1, 1, 2, 2, 3, 4]
        assert [g[2] for g in got] == [1, 1, 2, 2, 3, 4]
    seg = {r["first_name"]: r["segment"] for r in customers.rfm_segments(cust, orders).collect()}
    assert seg["F6"] == "CHAMPION"


def test_null_status_is_not_counted_and_lower_case_cancelled_is(spark):
    cust = frame(spark, "customers", [(1, "A", "B", None, None)])
    orders = frame(
        spark,
        "customer_orders",
        [
            (1, ts("2024-06-01 10:00"), 1, 1, d("10.00"), None),
            (2, ts("2024-06-02 10:00"), 1, 1, d("20.00"), "cancelled"),
            (3, ts("2024-06-03 10:00"), 1, 1, d("40.00"), "CANCELLED"),
        ],
    )
    row = customers.rfm_segments(cust, orders).collect()[0]
    assert (row["order_count"], row["total_spend"]) == (1, d("20.00"))


def test_recency_counts_midnights(spark):
    cust = frame(spark, "customers", [(1, "A", "B", None, None)])
    orders = frame(spark, "customer_orders", [(1, ts("2024-06-01 23:00"), 1, 1, d("10.00"), "COMPLETED")])
    row = customers.rfm_segments(cust, orders, "2024-06-02 01:00:00").collect()[0]
    assert row["recency_days"] == 1


def _sales_ledger(spark, rows):
    return frame(
        spark,
        "inventory_ledger",
        [(i, 1, pid, q, kind, ts(when), None) for i, (pid, q, kind, when) in enumerate(rows, start=1)],
    )


def test_abc_ties_share_class_and_bounds_are_inclusive(spark):
    prods = _products(spark, [(1, "P1", "c", d("1.00"), d("1.00")), (2, "P2", "c", d("1.00"), d("1.00")),
                              (3, "P3", "c", d("1.00"), d("1.00")), (4, "P4", "c", d("1.00"), d("1.00"))])
    led = _sales_ledger(spark, [(1, -50, "SALE", "2024-01-01"), (2, -20, "SALE", "2024-01-01"),
                                (3, -20, "SALE", "2024-01-01"), (4, -10, "SALE", "2024-01-01")])
    got = {r["product_name"]: (r["cumulative_pct"], r["abc_class"]) for r in sales.abc_classes(led, prods).collect()}
    assert got == {"P1": (d("50.00"), "A"), "P2": (d("90.00"), "B"), "P3": (d("90.00"), "B"), "P4": (d("100.00"), "C")}
    led2 = _sales_ledger(spark, [(1, -80, "SALE", "2024-01-01"), (2, -15, "SALE", "2024-01-01"), (3, -5, "SALE", "2024-01-01")])
    got2 = {r["product_name"]: r["abc_class"] for r in sales.abc_classes(led2, prods).collect()}
    assert got2 == {"P1": "A", "P2": "B", "P3": "C"}


def test_abc_lone_product_is_c(spark):
    prods = _products(spark, [(1, "P1", "c", d("1.00"), d("2.00"))])
    led = _sales_ledger(spark, [(1, -3, "SALE", "2024-01-01")])
    assert rows_of(sales.abc_classes(led, prods).select("abc_class")) == [("C",)]


def test_margin_rounds_once(spark):
    # revenue 100,000.00 and profit 12,344.96 on one day: 12.34496 % → 12.34, not 12.35
    prods = _products(spark, [(1, "P1", "c", d("87655.04"), d("100000.00"))])
    led = _sales_ledger(spark, [(1, -1, "SALE", "2024-01-01 10:00")])
    row = sales.daily_kpis(led, prods).collect()[0]
    assert row["margin_pct"] == d("12.34")


def test_return_rate_above_1000_percent_does_not_overflow(spark):
    prods = _products(spark, [(1, "P1", "c", d("1.00"), d("2.00"))])
    led = _sales_ledger(spark, [(1, -1, "SALE", "2024-01-01 10:00"), (1, 50, "RETURN", "2024-01-01 11:00")])
    row = sales.daily_kpis(led, prods).collect()[0]
    assert row["return_rate_pct"] == d("5000.00")


def test_mixed_sign_sales_follow_each_report_convention(spark):
    prods = _products(spark, [(1, "P1", "c", d("1.00"), d("1.00"))])
    led = _sales_ledger(spark, [(1, -20, "SALE", "2024-01-01 10:00"), (1, 5, "SALE", "2024-01-01 11:00")])
    assert rows_of(sales.daily_sales_trend(led).select("units")) == [(15,)]
    assert rows_of(sales.abc_classes(led, prods).select("revenue")) == [(d("15.00"),)]
    perf = sales.category_performance(led, prods, "c", "2024-01-01", "2024-01-02")
    assert rows_of(perf.select("units_sold")) == [(25,)]


def test_moving_average_after_a_spike(spark):
    led = _sales_ledger(spark, [(1, -u, "SALE", f"2024-01-{day:02d} 10:00") for day, u in
                                zip(range(1, 9), [70, 7, 7, 7, 7, 7, 7, 7])])
    last = sales.daily_sales_trend(led).orderBy("sale_date").collect()[-1]
    assert (last["moving_avg_units"], last["trend"]) == (7, "BELOW TREND")


def test_monthly_growth_crosses_the_year_and_equal_months_are_stable(spark):
    prods = _products(spark, [(1, "P1", "c", d("1.00"), d("1.00"))])
    led = _sales_ledger(spark, [(1, -10, "SALE", "2023-12-05"), (1, -10, "SALE", "2024-01-05")])
    rows = rows_of(sales.monthly_growth(led, prods).orderBy("period"))
    assert rows[1] == ("2024-01", d("10.00"), d("10.00"), d("0.00"), "STABLE")


def test_dead_stock_boundary_is_strict_and_keeps_time_of_day(spark):
    prods = _products(spark, [(1, "P1", "c", d("1.00"), d("1.00")), (2, "P2", "c", d("1.00"), d("1.00"))])
    wh = frame(spark, "warehouses", [(1, "W", None, None)])
    led = _sales_ledger(
        spark,
        [
            (1, 10, "PURCHASE", "2024-01-01"),
            (1, -1, "SALE", "2024-04-02 00:00:00"),
            (2, 10, "PURCHASE", "2024-01-01"),
            (2, -1, "SALE", "2024-04-01 23:59:59"),
        ],
    )
    names = [r[0] for r in rows_of(inventory.dead_stock(led, prods, wh, "2024-07-01 00:00:00"))]
    assert names == ["P2"]


def test_category_report_includes_a_sale_at_midnight_of_the_end_date(spark):
    prods = _products(spark, [(1, "P1", "c", d("1.00"), d("2.00"))])
    led = _sales_ledger(spark, [(1, -3, "SALE", "2024-01-31 00:00:00"), (1, -4, "SALE", "2024-01-31 00:00:01")])
    out = sales.category_performance(led, prods, "c", dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    assert rows_of(out) == [("P1", 3, d("6.00"))]


def test_re_delivered_ledger_rows_count_once(spark):
    prods = _products(spark, [(1, "P1", "c", d("1.00"), d("2.00"))])
    wh = frame(spark, "warehouses", [(1, "W", None, None)])
    led = frame(
        spark,
        "inventory_ledger",
        [(1, 1, 1, 10, "PURCHASE", ts("2024-01-01"), None), (1, 1, 1, 10, "PURCHASE", ts("2024-01-01"), None)],
    )
    assert rows_of(inventory.stock_valuation(led, prods, wh).select("quantity")) == [(10,)]


def test_namesakes_merge(spark):
    prods = _products(spark, [(1, "Same", "c", d("1.00"), d("2.00")), (2, "Same", "c", d("1.00"), d("2.00"))])
    led = _sales_ledger(spark, [(1, -3, "SALE", "2023-06-01"), (2, -4, "SALE", "2023-06-01")])
    assert same_rows(sales.abc_classes(led, prods).select("product_name", "revenue"), [("Same", d("14.00"))])


def test_turnover_carries_stock_across_months_and_counts_copies_once(spark):
    # made-up ledger: 100 bought in January, 30 sold and 10 more bought in February
    # (one sale re-delivered), then a month where stock drops to nothing
    rows = [
        (1, 1, 7, 100, "PURCHASE", ts("2024-01-05 09:00"), None),
        (2, 2, 7, -20, "SALE", ts("2024-02-03 09:00"), 11),
        (2, 2, 7, -20, "SALE", ts("2024-02-03 09:00"), 11),
        (3, 1, 7, -10, "SALE", ts("2024-02-20 09:00"), 12),
        (4, 1, 7, 10, "PURCHASE", ts("2024-02-21 09:00"), None),
        (5, 1, 7, -80, "SALE", ts("2024-03-01 09:00"), 13),
        (6, 1, 7, 5, "ADJUSTMENT", None, None),
    ]
    got = inventory.inventory_turnover(frame(spark, "inventory_ledger", rows))
    assert same_rows(
        got,
        [
            (7, "2024-01", 0, 0, 100, d("0.00")),
            (7, "2024-02", 30, 100, 80, d("0.33")),
            (7, "2024-03", 80, 80, 0, d("2.00")),
        ],
    )


def test_turnover_is_unknown_without_positive_stock(spark):
    # made-up ledger: a product sold before any stock was booked
    rows = [(1, 1, 9, -4, "SALE", ts("2024-05-01 09:00"), 1), (2, 1, 9, 4, "PURCHASE", ts("2024-06-01 09:00"), None)]
    got = inventory.inventory_turnover(frame(spark, "inventory_ledger", rows))
    assert same_rows(got, [(9, "2024-05", 4, 0, -4, None), (9, "2024-06", 0, -4, 0, None)])


def test_reorder_alert_compares_stock_with_lead_time_demand_exactly(spark):
    # made-up store: 90 units sold in the window give 1 unit a day; a 10-day lead time needs 10
    prods = frame(
        spark,
        "products",
        [(p, f"S{p}", f"P{p}", None, 1, "c", d("1.00"), d("2.00"), None, None) for p in (1, 2, 3, 4)]
        + [(5, "S5", "P5", None, None, "c", d("1.00"), d("2.00"), None, None)],
    )
    sups = frame(spark, "suppliers", [(1, "Acme", "X", 10)])
    rows = []
    for p, stock in ((1, 10), (2, 11), (3, -5), (5, 0)):
        rows += [(p, stock + 90, "PURCHASE", "2024-01-01 08:00"), (p, -90, "SALE", "2024-06-15 08:00")]
    rows += [(4, 50, "PURCHASE", "2024-01-01 08:00"), (4, -90, "SALE", "2024-03-01 08:00")]
    rows += [(1, -1000, "SALE", "2024-07-02 08:00")]
    led = _sales_ledger(spark, [(p, q, kind, when) for p, q, kind, when in rows])
    got = inventory.reorder_alerts(led, prods, sups, "2024-07-01 00:00:00", 90)
    assert same_rows(
        got,
        [
            (1, "P1", "Acme", 10, 90, 10, d("10.00"), d("10.00")),
            (3, "P3", "Acme", -5, 90, 10, d("10.00"), d("0.00")),
        ],
    )
