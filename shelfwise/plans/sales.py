"""Sales analytics: profitability, daily and monthly trends, category reports.

Revenue is ledger quantity times the current list price, gross of returns,
as the store's reports define it. Three sign conventions are kept apart on
purpose, since they differ once a sale is booked positive: `abs(sum(q))` for
units in the profitability, trend and growth reports, `sum(abs(q))` for money
and for the category report, and `sum(-q)` in the ABC classes.

Sales are pre-aggregated per product (or product and day/month) before the
product join, so the join sees one row per product and period.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import month_index, ts_literal
from shelfwise.functions.exact import (
    count,
    exceeds_mean,
    mean_money,
    money,
    pct,
    pct_or_zero,
    truncated_mean,
)
from shelfwise.operators.ranking import running_total
from shelfwise.plans.common import abs_q, is_return, is_sale, months_within, movements, non_null, q, trend_label

TimeLike = str | dt.datetime | dt.date

ELECTRONICS = "Electronics"
REPORT_START = "2023-01-01"
REPORT_END = "2023-12-31"


def _sales(ledger: DataFrame, columns: list[str], extra: Column | None = None, copies: bool = True) -> DataFrame:
    where = is_sale() & non_null("product_id")
    if extra is not None:
        where = where & extra
    return movements(ledger, ["product_id", *columns], where=where, copies=copies)


def _product_sales(ledger: DataFrame, copies: bool, extra: Column | None = None) -> DataFrame:
    """Per product: signed sum and absolute sum of sold quantities."""
    return (
        _sales(ledger, ["quantity_change"], extra, copies)
        .groupBy("product_id")
        .agg(F.sum(q()).alias("signed_units"), F.sum(abs_q()).alias("abs_units"))
    )


def product_profitability(
    ledger: DataFrame, products: DataFrame, min_units: int = 10, copies: bool = True
) -> DataFrame:
    """Units, revenue, cost, profit and margin per (category, name, price, cost) group.

    Groups with `units_sold` above `min_units` are kept; the margin is that of
    the price and cost, NULL when the price is 0 or NULL.
    """
    per = _product_sales(ledger, copies).join(
        products.select("product_id", "category", "product_name", "unit_price", "unit_cost"), "product_id"
    )
    price, cost, units = F.col("unit_price"), F.col("unit_cost"), F.col("abs_units")
    grouped = per.groupBy("category", "product_name", "unit_price", "unit_cost").agg(
        F.abs(F.sum("signed_units")).alias("units_sold"),
        F.sum(units * price).alias("revenue"),
        F.sum(units * cost).alias("cost"),
        F.sum(units * (price - cost)).alias("profit"),
    )
    margin = F.when((price == 0) | price.isNull(), F.lit(None)).otherwise(pct(price - cost, price))
    return grouped.where(F.col("units_sold") > min_units).select(
        "category",
        "product_name",
        count(F.col("units_sold")).alias("units_sold"),
        money(F.col("revenue")).alias("revenue"),
        money(F.col("cost")).alias("cost"),
        money(F.col("profit")).alias("profit"),
        money(margin).alias("margin_pct"),
    )


def category_profitability(ledger: DataFrame, products: DataFrame, copies: bool = True) -> DataFrame:
    """Units, revenue, cost, profit and margin of all sales per category, no threshold."""
    per = _product_sales(ledger, copies).join(
        products.select("product_id", "category", "unit_price", "unit_cost"), "product_id"
    )
    units = F.col("abs_units")
    grouped = per.groupBy("category").agg(
        F.abs(F.sum("signed_units")).alias("units_sold"),
        F.sum(units * F.col("unit_price")).alias("revenue"),
        F.sum(units * F.col("unit_cost")).alias("cost"),
    )
    profit = F.col("revenue") - F.col("cost")
    return grouped.select(
        "category",
        count(F.col("units_sold")).alias("units_sold"),
        money(F.col("revenue")).alias("revenue"),
        money(F.col("cost")).alias("cost"),
        money(profit).alias("profit"),
        money(F.when(F.col("revenue") == 0, F.lit(None)).otherwise(pct(profit, F.col("revenue")))).alias(
            "margin_pct"
        ),
    )


def _trend(daily: DataFrame, key: str, partition: list[str]) -> DataFrame:
    """Seven-row truncated moving average of `units` in `key` order within `partition`."""
    frame = Window.partitionBy(*partition).orderBy(F.col(key).asc_nulls_first()).rowsBetween(-6, 0)
    avg = truncated_mean(F.sum("units").over(frame), F.count("units").over(frame))
    return daily.withColumn("moving_avg_units", avg).withColumn(
        "trend", trend_label(F.col("units") > F.col("moving_avg_units"))
    )


def daily_sales_trend(ledger: DataFrame, copies: bool = True) -> DataFrame:
    """Daily units sold against the truncated mean of the last seven sale days.

    The frame counts rows, not days, so it spans gaps; the mean is truncated
    as an integer average is (45 and 50 give 47). Products are not joined. The
    window sees one row per day, so its single partition stays small.
    """
    sales = movements(ledger, ["quantity_change", "transaction_date"], where=is_sale(), copies=copies)
    daily = sales.groupBy(F.to_date("transaction_date").alias("sale_date")).agg(
        F.abs(F.sum(q())).alias("units")
    )
    return _trend(daily, "sale_date", []).select(
        "sale_date", count(F.col("units")).alias("units"), "moving_avg_units", "trend"
    )


def daily_sales_trend_by_category(ledger: DataFrame, products: DataFrame, copies: bool = True) -> DataFrame:
    """Daily units per category against its own truncated seven-row mean."""
    per = (
        _sales(ledger, ["quantity_change", "transaction_date"], non_null("transaction_date"), copies)
        .groupBy("product_id", F.to_date("transaction_date").alias("sale_date"))
        .agg(F.sum(q()).alias("signed_units"))
        .join(products.select("product_id", "category"), "product_id")
    )
    daily = per.groupBy("category", "sale_date").agg(F.abs(F.sum("signed_units")).alias("units"))
    return _trend(daily, "sale_date", ["category"]).select(
        "category", "sale_date", count(F.col("units")).alias("units"), "moving_avg_units", "trend"
    )


def _kpi_terms(ledger: DataFrame, products: DataFrame, grain: list[Column], where: Column, copies: bool) -> DataFrame:
    """Per product and `grain`: the sale, cost and return sums of the KPI dashboard.

    Sales of a product without a price have no known value and are skipped.
    """
    mv = movements(
        ledger,
        ["product_id", "warehouse_id", "quantity_change", "transaction_type", "transaction_date"],
        where=where & non_null("product_id"),
        copies=copies,
    )
    per = mv.groupBy("product_id", *grain).agg(
        F.sum(F.when(is_sale(), abs_q()).otherwise(F.lit(0))).alias("sold"),
        F.sum(F.when(is_return(), q()).otherwise(F.lit(0))).alias("returned"),
    )
    per = per.join(products.select("product_id", "unit_price", "unit_cost"), "product_id")
    return per.select(
        *[c for c in per.columns if c not in ("product_id", "unit_price", "unit_cost")],
        (F.col("unit_price") * F.col("sold")).alias("revenue_term"),
        (F.col("unit_cost") * F.col("sold")).alias("cost_term"),
    )


def kpi_row_terms(rows: DataFrame) -> DataFrame:
    """Row-level KPI terms of movements already joined to unit_price and unit_cost."""
    sold = F.when(is_sale(), abs_q()).otherwise(F.lit(0))
    return rows.select(
        F.to_date("transaction_date").alias("report_date"),
        (F.when(is_sale(), abs_q() * F.col("unit_price")).otherwise(F.lit(0))).alias("revenue_term"),
        (F.when(is_sale(), abs_q() * F.col("unit_cost")).otherwise(F.lit(0))).alias("cost_term"),
        F.when(is_return(), q()).otherwise(F.lit(0)).alias("returned"),
        sold.alias("sold"),
    )


def kpis_of_terms(terms: DataFrame) -> DataFrame:
    """The daily dashboard from KPI terms (report_date, revenue_term, cost_term, returned, sold)."""
    return _kpis(terms, ["report_date"], "report_date", [])


def trend_of_daily_sums(daily: DataFrame) -> DataFrame:
    """The daily sales trend from (sale_date, signed_units) sums of sales."""
    units = daily.select("sale_date", F.abs(F.col("signed_units")).alias("units"))
    return _trend(units, "sale_date", []).select(
        "sale_date", count(F.col("units")).alias("units"), "moving_avg_units", "trend"
    )


#: Terms of the dashboard and their names as sums of a day. Unknown terms are skipped,
#: so a day with nothing but unknown terms sums to 0, whatever else moved that day.
DAY_SUMS = {"revenue_term": "revenue", "cost_term": "cost", "returned": "returned_units", "sold": "sold"}


def _kpis(terms: DataFrame, keys: list[str], date_key: str, partition: list[str]) -> DataFrame:
    day = terms.groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(n) for c, n in DAY_SUMS.items()]
    )
    frame = Window.partitionBy(*partition).orderBy(F.col(date_key).asc_nulls_first()).rowsBetween(-6, 0)
    revenue = F.col("revenue")
    total, n = F.sum(revenue).over(frame), F.count(revenue).over(frame)
    profit = revenue - F.col("cost")
    return day.select(
        *keys,
        money(revenue).alias("revenue"),
        money(profit).alias("gross_profit"),
        pct_or_zero(profit, revenue).alias("margin_pct"),
        mean_money(total, n).alias("moving_avg_revenue"),
        trend_label(exceeds_mean(revenue, total, n)).alias("trend"),
        count(F.col("returned_units")).alias("returned_units"),
        pct_or_zero(F.col("returned_units"), F.col("sold")).alias("return_rate_pct"),
    )


def daily_kpis(ledger: DataFrame, products: DataFrame, copies: bool = True) -> DataFrame:
    """Daily revenue, profit, margin, seven-row revenue trend and return rate.

    One row per day with any movement, so days without sales show revenue 0 and
    take a slot in the frame. Percentages are 0 when the divisor is 0. The
    average is shown rounded but compared unrounded.
    """
    day = F.to_date("transaction_date").alias("report_date")
    terms = _kpi_terms(ledger, products, [day], F.lit(True), copies)
    return _kpis(terms, ["report_date"], "report_date", [])


def daily_kpis_by_warehouse(ledger: DataFrame, products: DataFrame, copies: bool = True) -> DataFrame:
    """The daily KPI dashboard per warehouse, each with its own seven-row trend."""
    day = F.to_date("transaction_date").alias("report_date")
    terms = _kpi_terms(
        ledger, products, [F.col("warehouse_id"), day], non_null("warehouse_id", "transaction_date"), copies
    )
    return _kpis(terms, ["warehouse_id", "report_date"], "report_date", ["warehouse_id"])


def _growth(monthly: DataFrame, partition: list[str]) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(F.col("month_key").asc_nulls_first())
    prev = F.lag("revenue").over(w)
    m = F.col("month_key")
    label = F.when(m.isNull(), F.lit(None)).otherwise(
        F.format_string("%04d-%02d", F.call_function("div", m, F.lit(100)), m % 100)
    )
    out = monthly.withColumn("prev_revenue", prev).withColumn("period", label)
    revenue, previous = F.col("revenue"), F.col("prev_revenue")
    growth = F.when(previous.isNull() | (previous == 0), F.lit(None)).otherwise(pct(revenue - previous, previous))
    trend = F.when(revenue > previous, "GROWTH").when(revenue < previous, "DECLINE").otherwise("STABLE")
    return out.select(
        *partition,
        "period",
        money(revenue).alias("revenue"),
        money(previous).alias("prev_revenue"),
        money(growth).alias("growth_pct"),
        trend.alias("trend"),
    )


def _monthly_product_sales(ledger: DataFrame, products: DataFrame, columns: list[str], extra, copies: bool):
    return (
        _sales(ledger, ["quantity_change", "transaction_date"], extra, copies)
        .groupBy("product_id", month_index(F.col("transaction_date")).alias("month_key"))
        .agg(F.sum(q()).alias("signed_units"))
        .join(products.select("product_id", "unit_price", *columns), "product_id")
    )


def monthly_growth(ledger: DataFrame, products: DataFrame, copies: bool = True) -> DataFrame:
    """Monthly sales revenue against the previous month that had sales.

    Months without sales are skipped rather than filled, so "previous" can be
    more than a month back. Undated sales form one row with period NULL.
    """
    per = _monthly_product_sales(ledger, products, [], None, copies)
    monthly = per.groupBy("month_key").agg(F.abs(F.sum(F.col("signed_units") * F.col("unit_price"))).alias("revenue"))
    return _growth(monthly, [])


def monthly_growth_by_category(ledger: DataFrame, products: DataFrame, copies: bool = True) -> DataFrame:
    """Month-over-month sales revenue growth within each category."""
    per = _monthly_product_sales(ledger, products, ["category"], non_null("transaction_date"), copies)
    monthly = per.groupBy("category", "month_key").agg(
        F.abs(F.sum(F.col("signed_units") * F.col("unit_price"))).alias("revenue")
    )
    return _growth(monthly, ["category"])


def _in_range(start: TimeLike | None, end: TimeLike | None, ledger: DataFrame | None = None) -> Column:
    """Sales dated from `start` 00:00 to `end` 00:00, both inclusive.

    The bounds are dates compared with timestamps, so the end day counts only at
    midnight, as the reporting procedure behaves.
    """
    d = F.col("transaction_date")
    months = months_within(ledger, ts_literal(start), ts_literal(end)) if ledger is not None else F.lit(True)
    return (d >= ts_literal(start)) & (d <= ts_literal(end)) & months


def category_performance(
    ledger: DataFrame,
    products: DataFrame,
    category: str | None = ELECTRONICS,
    start: TimeLike | None = REPORT_START,
    end: TimeLike | None = REPORT_END,
    copies: bool = True,
) -> DataFrame:
    """Units and revenue per product name of one category in a date range, best first."""
    per = _sales(ledger, ["quantity_change"], _in_range(start, end, ledger), copies).groupBy("product_id").agg(
        F.sum(abs_q()).alias("abs_units")
    )
    chosen = products.where(F.col("category") == F.lit(category)).select("product_id", "product_name", "unit_price")
    report = (
        per.join(chosen, "product_id")
        .groupBy("product_name")
        .agg(
            F.sum("abs_units").alias("units_sold"),
            F.sum(F.col("abs_units") * F.col("unit_price")).alias("revenue"),
        )
    )
    return report.select(
        "product_name", count(F.col("units_sold")).alias("units_sold"), money(F.col("revenue")).alias("revenue")
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first())


def category_performance_all(
    ledger: DataFrame,
    products: DataFrame,
    start: TimeLike | None = REPORT_START,
    end: TimeLike | None = REPORT_END,
    copies: bool = True,
) -> DataFrame:
    """The category report for every category at once, per category and product name."""
    per = _sales(ledger, ["quantity_change"], _in_range(start, end, ledger), copies).groupBy("product_id").agg(
        F.sum(abs_q()).alias("abs_units")
    )
    report = (
        per.join(products.select("product_id", "category", "product_name", "unit_price"), "product_id")
        .groupBy("category", "product_name")
        .agg(
            F.sum("abs_units").alias("units_sold"),
            F.sum(F.col("abs_units") * F.col("unit_price")).alias("revenue"),
        )
    )
    return report.select(
        "category",
        "product_name",
        count(F.col("units_sold")).alias("units_sold"),
        money(F.col("revenue")).alias("revenue"),
    )


def _decimal(x: float | int) -> Column:
    return F.lit(Decimal(str(x)))


def abc_classes(
    ledger: DataFrame, products: DataFrame, a_pct: float = 80, b_pct: float = 95, copies: bool = True
) -> DataFrame:
    """Pareto classes of product names by cumulative share of sales revenue.

    Revenue is sum(-q × price) per name, namesakes merged. The cumulative value
    of a name covers every name with revenue greater than or equal to its own,
    so equal revenues share one cumulative value and one class. It is computed
    over distinct revenue values with a distributed running total, then joined
    back, so neither the ranking nor a tie group lands in one task.
    """
    per = (
        _sales(ledger, ["quantity_change"], None, copies)
        .groupBy("product_id")
        .agg(F.sum(-q().cast("bigint")).alias("units"))
        .join(products.select("product_id", "product_name", "unit_price"), "product_id")
    )
    names = per.groupBy("product_name").agg(F.sum(F.col("units") * F.col("unit_price")).alias("revenue"))
    values = names.groupBy("revenue").agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("value_total"))
    ranked = running_total(
        values, [("revenue", False)], "value_total", at_most=products.count(), prefix="cumulative", total="grand_total"
    ).select(F.col("revenue").alias("_revenue"), "cumulative", "grand_total")
    joined = names.join(ranked, names["revenue"].eqNullSafe(ranked["_revenue"]))
    total, cum = F.col("grand_total"), F.col("cumulative")
    signed_cum = F.when(total < 0, -cum).otherwise(cum) * F.lit(100)

    def within(bound: float | int) -> Column:
        return signed_cum <= _decimal(bound) * F.abs(total)

    klass = (
        F.when(total.isNull() | (total == 0), F.lit("C"))
        .when(within(a_pct), F.lit("A"))
        .when(within(b_pct), F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return joined.select(
        "product_name",
        money(F.col("revenue")).alias("revenue"),
        pct(F.col("revenue"), total).alias("share_pct"),
        pct(cum, total).alias("cumulative_pct"),
        klass.alias("abc_class"),
    )


def class_a_products(abc: DataFrame) -> DataFrame:
    """ABC rows of class A; classes are computed over all names first."""
    return abc.where(F.col("abc_class") == "A")


def abc_class_summary(abc: DataFrame) -> DataFrame:
    """Names, revenue and share of total revenue per ABC class."""
    per_class = abc.groupBy("abc_class").agg(
        F.count(F.lit(1)).alias("names"), F.sum("revenue").alias("revenue")
    )
    overall = Window.partitionBy()
    total = F.sum("revenue").over(overall)
    return per_class.select(
        "abc_class",
        "names",
        money(F.col("revenue")).alias("revenue"),
        pct(F.col("revenue"), total).alias("share_pct"),
    )
