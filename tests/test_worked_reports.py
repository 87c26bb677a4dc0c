"""Samples, rollups, live jobs and later reports on the hand-worked store, with expected rows worked by hand."""

import datetime as dt
import os

import numpy as np
import pytest
from helpers import WORKED_AS_OF, d, frame, rows_of, same_rows, ts, worked_store

from shelfwise import jobs
from shelfwise.plans import customers, demand, inventory, returns, sales

D = dt.date
Z = d("0.00")


@pytest.fixture(scope="module")
def t(spark):
    return worked_store(spark)


@pytest.fixture(scope="module")
def folder(t, tmp_path_factory):
    """The worked store as a folder, with one ledger row delivered twice."""
    root = tmp_path_factory.mktemp("store")
    for name, rows in t.by_name().items():
        rows = rows.union(rows.where("ledger_id = 7")) if name == "inventory_ledger" else rows
        rows.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return str(root)


def test_class_a_products_are_chosen_after_ranking_all_names(spark, folder):
    assert rows_of(jobs.class_a_products(spark, folder)) == [("Lamp", d("590.00"), d("62.77"), d("62.77"), "A")]


def test_dead_stock_by_value_shows_most_cash_first(spark, folder):
    found = rows_of(jobs.dead_stock_by_value(spark, folder, WORKED_AS_OF))
    assert found == [("Desk", "Home", "North", 20, d("600.00"), 10), ("Vase", "Home", "South", 17, d("85.00"), -5)]


def test_segments_from_sampled_bounds_and_their_summary(t):
    exact = customers.rfm_segments(t.customers, t.orders, WORKED_AS_OF)
    assert same_rows(customers.rfm_segments_approx(t.customers, t.orders, WORKED_AS_OF), rows_of(exact))
    assert same_rows(customers.rfm_segment_summary(exact), [("LOST", 1, 1, d("600.00")), ("STANDARD", 1, 2, d("340.00"))])


def test_rollups(t):
    classes = sales.abc_class_summary(sales.abc_classes(t.ledger, t.products))
    assert same_rows(classes, [("A", 1, d("590.00"), d("62.77")), ("B", 1, d("200.00"), d("21.28")), ("C", 1, d("150.00"), d("15.96"))])
    dead = inventory.dead_stock(t.ledger, t.products, t.warehouses, WORKED_AS_OF)
    assert same_rows(inventory.dead_stock_by_location(dead), [("North", 1, 20, d("600.00"), 10), ("South", 1, 17, d("85.00"), -5)])
    assert same_rows(
        sales.monthly_growth_by_category(t.ledger, t.products),
        [
            ("Home", "2023-01", d("600.00"), None, None, "STABLE"),
            ("Home", "2023-06", d("190.00"), d("600.00"), d("-68.33"), "DECLINE"),
            ("Tech", "2023-03", d("150.00"), None, None, "STABLE"),
        ],
    )


def test_each_warehouse_has_its_own_trend(t):
    below, above = "BELOW TREND", "ABOVE TREND"
    assert same_rows(
        sales.daily_kpis_by_warehouse(t.ledger, t.products),
        [
            (1, D(2023, 1, 1), Z, Z, Z, Z, below, 0, Z),
            (1, D(2023, 1, 10), d("600.00"), d("210.00"), d("35.00"), d("300.00"), above, 0, Z),
            (1, D(2023, 6, 1), d("190.00"), d("76.00"), d("40.00"), d("263.33"), below, 0, Z),
            (1, D(2023, 6, 20), Z, Z, Z, d("197.50"), below, 8, Z),
            (2, D(2023, 1, 1), Z, Z, Z, Z, below, 0, Z),
            (2, D(2023, 3, 31), d("150.00"), d("100.00"), d("66.67"), d("75.00"), above, 0, Z),
            (2, D(2023, 7, 5), Z, Z, Z, d("50.00"), below, 0, Z),
        ],
    )


def test_live_jobs_count_a_repeated_row_once(spark, folder):
    stock = jobs.stream_stock_on_hand(spark, folder)
    assert same_rows(
        stock,
        [
            (1, 1, 44, 4, ts("2023-06-20 11:00")),
            (1, 2, 20, 3, ts("2023-06-20 11:00")),
            (2, 3, 0, 2, ts("2023-03-31 15:00")),
            (2, 4, 17, 2, ts("2023-07-05 08:00")),
        ],
    )
    log = jobs.stream_returned_order_movements(spark, folder)
    assert sorted((r.order_id, r.transaction_type, r.quantity_change) for r in log.collect()) == [
        (1, "RETURN", 3), (1, "RETURN", 5), (1, "SALE", -40), (1, "SALE", -5)
    ]
    assert {(r.order_id, r.status) for r in jobs.order_stream_ingest(spark, folder).collect()} == {
        (1, "RETURNED"), (2, "COMPLETED"), (3, "COMPLETED"), (4, "CANCELLED")
    }


def test_stock_age_takes_part_of_the_oldest_receipt(spark):
    rows = [
        (1, 1, 1, 10, "PURCHASE", ts("2024-01-01 08:00"), None),
        (2, 1, 1, 6, "PURCHASE", ts("2024-03-01 09:00"), None),
        (3, 1, 1, 4, "RETURN", ts("2024-03-01 17:00"), 5),
        (4, 1, 1, 5, "PURCHASE", ts("2024-06-21 08:00"), None),
        (5, 1, 1, -13, "SALE", ts("2024-06-30 08:00"), 6),
        (6, 1, 1, 50, "PURCHASE", ts("2024-07-02 08:00"), None),  # after the reporting time
        (7, 1, 9, 3, "PURCHASE", ts("2024-07-01 00:00"), None),
        (8, 2, 1, -1, "SALE", ts("2024-06-01 08:00"), 7),
        (9, 3, 1, 4, None, ts("2024-04-02 00:00"), None),  # 90 days old to the second: not aged
        (10, 3, 1, 4, None, ts("2024-04-01 23:59:59"), None),
    ]
    ledger = frame(spark, "inventory_ledger", rows + rows[:1])
    products = frame(spark, "products", [(1, "S", "Lamp", None, None, None, d("2.50"), None, None, None)])
    # 12 units are left: 5 from June, and 7 of the 10 from 1 March, of which the return came last.
    assert same_rows(
        inventory.stock_age(ledger, products),
        [
            (1, 1, 12, ts("2024-03-01 09:00"), d("75.33"), 7, d("17.50")),
            (1, 9, 3, ts("2024-07-01 00:00"), d("0.00"), 0, None),
            (3, 1, 8, ts("2024-04-01 23:59:59"), d("90.50"), 4, d("10.00")),
        ],
    )


def test_cohorts_count_every_order_once(t, spark):
    rows = [
        (5, ts("2023-03-01 00:00"), 1, 1, None, "PENDING"),
        (6, ts("2023-03-31 23:59"), 1, 1, d("1.50"), "cancelled"),
        (7, ts("2023-04-01 00:00"), 9, 1, d("9.00"), "COMPLETED"),
        (8, None, 3, 1, d("9.00"), "COMPLETED"),
        (9, ts("2023-01-01 00:00"), 3, 1, d("2.00"), "SHIPPED"),
    ]
    found = customers.retention_cohorts(t.customers, t.orders.union(frame(spark, "customer_orders", rows)))
    assert same_rows(
        found,
        [
            (D(2023, 1, 1), 0, 2, 2, d("100.00"), 2, d("602.00")),
            (D(2023, 1, 1), 2, 2, 1, d("50.00"), 2, d("1.50")),
            (D(2023, 3, 1), 0, 1, 1, d("100.00"), 1, d("150.00")),
            (D(2023, 3, 1), 3, 1, 1, d("100.00"), 1, d("190.00")),
        ],
    )


def test_reconciliation_finds_what_either_side_lacks(t, spark):
    sold = [
        (21, 1, 1, -2, "SALE", ts("2023-06-29 23:30"), 4),  # of a cancelled order
        (22, 1, 3, -1, "SALE", ts("2023-06-29 23:30"), 77),  # of no order
        (23, 1, 1, 30, "RETURN", ts("2023-06-29 23:30"), 3),  # more than was sold
        (24, 1, 1, 1, "RETURN", None, None),
    ]
    lines = [(8, 2, 4, 5, None), (9, 3, None, 5, None), (10, None, 1, 5, None)]
    found = returns.order_ledger_reconciliation(
        t.order_items.union(frame(spark, "order_items", lines)), t.orders, t.ledger.union(frame(spark, "inventory_ledger", sold))
    )
    assert same_rows(
        found,
        [(2, 4, "COMPLETED", 5, 5, 0, 0), (3, 1, "COMPLETED", 19, 19, 19, 30), (4, 1, "CANCELLED", 2, 0, 2, 0), (77, 3, None, 0, 0, 1, 0)],
    )


def test_forecasts_equal_a_direct_least_squares_fit(spark):
    rng = np.random.default_rng(3)
    first, last = demand.HISTORY
    days = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    units = {(i, day): int(rng.poisson(3 + i * day.month / 4 + day.weekday())) for i in (1, 2) for day in days}
    at = lambda day: dt.datetime.combine(day, dt.time(23))
    rows = [(n, 1, i, -u, "SALE", at(day), None) for n, ((i, day), u) in enumerate(units.items())]
    rows += [(90_000, 1, 1, -999, "SALE", at(last + dt.timedelta(1)), None), (90_001, 1, 5, -9, "SALE", at(last), None), rows[5]]
    rows += [(90_002, 1, 3, -7, "SALE", at(first), None), (90_003, 1, 4, -4, "SALE", at(last), None)]
    products = [(i, None, None, None, None, c, None, None, None, None) for i, c in ((1, "a"), (2, "a"), (3, "a"), (4, None))]
    found = {r.product_id: r for r in demand.product_demand_forecast(frame(spark, "inventory_ledger", rows), frame(spark, "products", products)).collect()}
    assert set(found) == {1, 2, 4} and found[4].category is None

    def row(n):
        day = first + dt.timedelta(n)
        return [1, n, *(day.weekday() == w for w in range(1, 7)), *(day.month == m for m in range(2, 13))]

    y = np.array([units[1, day] + units[2, day] for day in days], float)
    y[0] += 7
    fitted, *_ = np.linalg.lstsq(np.array([row(n) for n in range(len(days))], float), y, rcond=None)
    want = sum(np.array([row(len(days) + n) for n in range(28)], float) @ fitted)
    recent = {i: sum(u for (p, day), u in units.items() if p == i and day >= dt.date(2024, 4, 2)) for i in (1, 2)}
    assert [found[i].recent_units for i in (1, 2)] == [recent[1], recent[2]]
    assert found[1].category_forecast == pytest.approx(want, rel=1e-9)
    assert found[1].forecast_units == pytest.approx(want * recent[1] / sum(recent.values()), rel=1e-9)
