"""Every analytic on a hand-worked four-product store, with the expected rows worked by hand."""

import datetime as dt

import pytest
from helpers import WORKED_AS_OF, d, rows_of, same_rows, worked_store

from shelfwise.plans import customers, inventory, returns, sales


@pytest.fixture(scope="module")
def t(spark):
    return worked_store(spark)


def test_stock_valuation_leaves_out_zero_stock_and_future_rows(t):
    out = inventory.stock_valuation(t.ledger, t.products, t.warehouses, WORKED_AS_OF)
    assert same_rows(
        out,
        [("North", "Lamp", "S1", 44, d("264.00")), ("North", "Desk", "S2", 20, d("600.00")), ("South", "Vase", "S4", 7, d("35.00"))],
    )


def test_rfm_counts_returned_but_not_cancelled_orders(t):
    out = customers.rfm_segments(t.customers, t.orders, WORKED_AS_OF)
    assert same_rows(
        out, [("Ann", "Ash", 171, 1, d("600.00"), "LOST"), ("Bo", "Birch", 29, 2, d("340.00"), "STANDARD")]
    )


def test_supplier_rate_is_a_whole_percent_and_threshold_is_strict(t):
    out = returns.supplier_returns(t.suppliers, t.products, t.ledger)
    assert same_rows(out, [("Acme", 2, 64, 8, d("13.00"))])


def test_returned_order_log_shows_sales_beside_returns(t):
    out = returns.returned_order_movements(t.orders, t.ledger)
    assert sorted(r[4] for r in rows_of(out)) == [-40, -5, 3, 5]
    assert {r[0] for r in rows_of(out)} == {1}


def test_profitability_threshold_and_margin(t):
    out = sales.product_profitability(t.ledger, t.products)
    assert same_rows(
        out,
        [
            ("Home", "Lamp", 59, d("590.00"), d("354.00"), d("236.00"), d("40.00")),
            ("Tech", "Cable", 50, d("150.00"), d("50.00"), d("100.00"), d("66.67")),
        ],
    )


def test_daily_trend_truncates_and_spans_gaps(t):
    out = sales.daily_sales_trend(t.ledger)
    D = dt.date
    assert same_rows(
        out,
        [
            (D(2023, 1, 10), 45, 45, "BELOW TREND"),
            (D(2023, 3, 31), 50, 47, "ABOVE TREND"),
            (D(2023, 6, 1), 19, 38, "BELOW TREND"),
        ],
    )


def test_daily_kpis_days_without_sales_and_zero_guards(t):
    out = sales.daily_kpis(t.ledger, t.products)
    D = dt.date
    z = d("0.00")
    assert same_rows(
        out,
        [
            (D(2023, 1, 1), z, z, z, z, "BELOW TREND", 0, z),
            (D(2023, 1, 10), d("600.00"), d("210.00"), d("35.00"), d("300.00"), "ABOVE TREND", 0, z),
            (D(2023, 3, 31), d("150.00"), d("100.00"), d("66.67"), d("250.00"), "BELOW TREND", 0, z),
            (D(2023, 6, 1), d("190.00"), d("76.00"), d("40.00"), d("235.00"), "BELOW TREND", 0, z),
            (D(2023, 6, 20), z, z, z, d("188.00"), "BELOW TREND", 8, z),
            (D(2023, 7, 5), z, z, z, d("156.67"), "BELOW TREND", 0, z),
        ],
    )


def test_abc_product_crossing_80_percent_is_b(t):
    out = sales.abc_classes(t.ledger, t.products)
    assert same_rows(
        out,
        [
            ("Lamp", d("590.00"), d("62.77"), d("62.77"), "A"),
            ("Desk", d("200.00"), d("21.28"), d("84.04"), "B"),
            ("Cable", d("150.00"), d("15.96"), d("100.00"), "C"),
        ],
    )


def test_monthly_growth_skips_missing_months(t):
    out = sales.monthly_growth(t.ledger, t.products)
    assert same_rows(
        out,
        [
            ("2023-01", d("600.00"), None, None, "STABLE"),
            ("2023-03", d("150.00"), d("600.00"), d("-75.00"), "DECLINE"),
            ("2023-06", d("190.00"), d("150.00"), d("26.67"), "GROWTH"),
        ],
    )


def test_dead_stock_despite_recent_return_and_with_future_rows(t):
    out = inventory.dead_stock(t.ledger, t.products, t.warehouses, WORKED_AS_OF)
    assert same_rows(out, [("Desk", "Home", "North", 20, d("600.00"), 10), ("Vase", "Home", "South", 17, d("85.00"), -5)])


def test_category_report_loses_the_end_day_after_midnight(t):
    out = sales.category_performance(t.ledger, t.products, "Home", "2023-01-01", "2023-06-01")
    assert rows_of(out) == [("Lamp", 40, d("400.00")), ("Desk", 5, d("200.00"))]


def test_category_report_null_or_reversed_arguments_give_no_rows(t):
    assert sales.category_performance(t.ledger, t.products, None, "2023-01-01", "2023-06-01").count() == 0
    assert sales.category_performance(t.ledger, t.products, "Home", "2023-06-01", "2023-01-01").count() == 0
    assert sales.category_performance(t.ledger, t.products, "Home", None, "2023-06-01").count() == 0


def test_empty_inputs_give_empty_results_with_the_same_schema(spark, t):
    empty = t.ledger.limit(0)
    full = inventory.stock_valuation(t.ledger, t.products, t.warehouses, WORKED_AS_OF)
    none = inventory.stock_valuation(empty, t.products, t.warehouses, WORKED_AS_OF)
    assert none.count() == 0 and none.schema == full.schema
    assert sales.abc_classes(empty, t.products).count() == 0
    assert customers.rfm_segments(t.customers, t.orders.limit(0)).count() == 0
