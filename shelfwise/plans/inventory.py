"""Stock on hand: valuation, dead stock, running balances, turnover and rollups.

Stock is never stored; it is the signed sum of ledger movements. Every report
here first sums movements per (warehouse, product) position, so the hot
positions of a busy warehouse or product become single rows before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import DEFAULT_AS_OF, days_between, minus_days, period, ts_literal
from shelfwise.functions.exact import count, money, ratio
from shelfwise.plans.common import abs_q, is_sale, months_within, movements, non_null, q

TimeLike = str | dt.datetime | dt.date


def _positions(ledger: DataFrame, where, copies: bool) -> DataFrame:
    mv = movements(
        ledger,
        ["warehouse_id", "product_id", "quantity_change", "transaction_type", "transaction_date"],
        where=where,
        copies=copies,
    )
    return position_sums(mv)


def position_sums(mv: DataFrame) -> DataFrame:
    """Per (warehouse, product): net quantity, last sale and last movement."""
    return mv.groupBy("warehouse_id", "product_id").agg(
        F.sum(q()).alias("quantity"),
        F.max(F.when(is_sale(), F.col("transaction_date"))).alias("last_sale"),
        F.max("transaction_date").alias("last_movement"),
    )


def stock_valuation(
    ledger: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    as_of: TimeLike = DEFAULT_AS_OF,
    copies: bool = True,
) -> DataFrame:
    """On-hand quantity and cost value per location name, product name, SKU and unit cost.

    All movement types are netted; only movements at or before `as_of` count.
    Sites sharing a location name merge, and the unit cost is a grouping column
    that is not shown, so two rows can carry the same names and SKU.
    """
    where = (
        (F.col("transaction_date") <= ts_literal(as_of))
        & non_null("warehouse_id", "product_id")
        & months_within(ledger, end=ts_literal(as_of))
    )
    pos = _positions(ledger, where, copies)
    joined = pos.join(
        products.select("product_id", "product_name", "sku", "unit_cost"), "product_id"
    ).join(warehouses.select("warehouse_id", "location_name"), "warehouse_id")
    grouped = joined.groupBy("location_name", "product_name", "sku", "unit_cost").agg(
        F.sum("quantity").alias("quantity")
    )
    return grouped.where(F.col("quantity") > 0).select(
        "location_name",
        "product_name",
        "sku",
        count(F.col("quantity")).alias("quantity"),
        money(F.col("quantity") * F.col("unit_cost")).alias("stock_value"),
    )


def dead_stock(
    ledger: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    as_of: TimeLike = DEFAULT_AS_OF,
    idle_days: int = 90,
    copies: bool = True,
) -> DataFrame:
    """Stock on hand with no sale in the `idle_days` before `as_of`, or never sold.

    Groups are product name, category, location name and unit cost (no SKU).
    Future-dated movements count. The idle test uses the last sale, time of day
    included, while `days_since_movement` uses the last movement of any type,
    so it can be under `idle_days`, or negative.
    """
    pos = _positions(ledger, non_null("warehouse_id", "product_id"), copies)
    return dead_stock_of_positions(pos, products, warehouses, as_of, idle_days)


def dead_stock_of_positions(
    pos: DataFrame, products: DataFrame, warehouses: DataFrame, as_of: TimeLike = DEFAULT_AS_OF, idle_days: int = 90
) -> DataFrame:
    """Dead stock from per-position sums: (warehouse_id, product_id, quantity, last_sale, last_movement)."""
    joined = pos.join(
        products.select("product_id", "product_name", "category", "unit_cost"), "product_id"
    ).join(warehouses.select("warehouse_id", "location_name"), "warehouse_id")
    grouped = joined.groupBy("product_name", "category", "location_name", "unit_cost").agg(
        F.sum("quantity").alias("quantity"),
        F.max("last_sale").alias("last_sale"),
        F.max("last_movement").alias("last_movement"),
    )
    clock = ts_literal(as_of)
    idle = F.col("last_sale").isNull() | (F.col("last_sale") < minus_days(clock, idle_days))
    return grouped.where((F.col("quantity") > 0) & idle).select(
        "product_name",
        "category",
        "location_name",
        count(F.col("quantity")).alias("quantity"),
        money(F.col("quantity") * F.col("unit_cost")).alias("frozen_value"),
        days_between(F.col("last_movement"), clock).alias("days_since_movement"),
    )


def stock_by_location(valuation: DataFrame) -> DataFrame:
    """Stock valuation rolled up per location name."""
    return valuation.groupBy("location_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        money(F.sum("stock_value")).alias("stock_value"),
    )


def stock_by_category(
    ledger: DataFrame, products: DataFrame, as_of: TimeLike = DEFAULT_AS_OF, copies: bool = True
) -> DataFrame:
    """Positions with positive stock at `as_of`, their units and cost value, per category."""
    where = (
        (F.col("transaction_date") <= ts_literal(as_of))
        & non_null("warehouse_id", "product_id")
        & months_within(ledger, end=ts_literal(as_of))
    )
    pos = _positions(ledger, where, copies).where(F.col("quantity") > 0)
    joined = pos.join(products.select("product_id", "category", "unit_cost"), "product_id")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("quantity").alias("quantity"),
        money(F.sum(F.col("quantity") * F.col("unit_cost"))).alias("stock_value"),
    )


def dead_stock_by_location(dead: DataFrame) -> DataFrame:
    """Dead stock alerts rolled up per location name."""
    return dead.groupBy("location_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        money(F.sum("frozen_value")).alias("frozen_value"),
        F.max("days_since_movement").alias("oldest_days"),
    )


def stock_level_daily(ledger: DataFrame, copies: bool = True) -> DataFrame:
    """End-of-day stock per warehouse and product on each day it moves.

    Movements are summed per position and day first; the running balance is a
    window per position, whose rows are bounded by the number of trading days.
    """
    mv = movements(
        ledger,
        ["warehouse_id", "product_id", "quantity_change", "transaction_date"],
        where=non_null("warehouse_id", "product_id", "quantity_change", "transaction_date"),
        copies=copies,
    )
    daily = mv.groupBy("warehouse_id", "product_id", F.to_date("transaction_date").alias("stock_date")).agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum(q()).alias("net_change"),
    )
    running = (
        Window.partitionBy("warehouse_id", "product_id")
        .orderBy("stock_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "warehouse_id",
        "product_id",
        "stock_date",
        "movements",
        "net_change",
        F.sum("net_change").over(running).alias("on_hand"),
    )


def negative_stock_positions(ledger: DataFrame, copies: bool = True) -> DataFrame:
    """Positions whose end-of-day stock falls below zero: first such date and the low point."""
    daily = stock_level_daily(ledger, copies)
    return (
        daily.where(F.col("on_hand") < 0)
        .groupBy("warehouse_id", "product_id")
        .agg(
            F.min("stock_date").alias("first_negative_date"),
            F.min("on_hand").alias("lowest_on_hand"),
        )
    )


def ledger_movements_by_month(ledger: DataFrame, copies: bool = True) -> DataFrame:
    """Movement counts and net units per month and movement type, labels as stored."""
    mv = movements(ledger, ["quantity_change", "transaction_type", "transaction_date"], copies=copies)
    return mv.groupBy(period(F.col("transaction_date")).alias("period"), "transaction_type").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum(q()).alias("net_units"),
    )


def inventory_turnover(ledger: DataFrame, copies: bool = True) -> DataFrame:
    """Units sold over average stock on hand, per product and month it moves.

    Stock is netted over all warehouses and movement types. A month opens with
    the net of every earlier dated movement of the product and closes with that
    plus its own net; average stock is the mean of the two. Turnover is units
    sold (absolute SALE quantities) over average stock, that is
    2 · units / (opening + closing), rounded once to two places, and NULL when
    average stock is not positive. Undated movements belong to no month and are
    left out. Movements are summed per product and month before the running
    balance, so its window sees one row per month, however hot the product.
    """
    mv = movements(
        ledger,
        ["product_id", "quantity_change", "transaction_type", "transaction_date"],
        where=non_null("product_id", "transaction_date"),
        copies=copies,
    )
    monthly = mv.groupBy("product_id", period(F.col("transaction_date")).alias("period")).agg(
        F.coalesce(F.sum(q()), F.lit(0)).alias("net_change"),
        F.coalesce(F.sum(F.when(is_sale(), abs_q())), F.lit(0)).alias("units_sold"),
    )
    so_far = Window.partitionBy("product_id").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balanced = monthly.withColumn("closing_on_hand", F.sum("net_change").over(so_far)).withColumn(
        "opening_on_hand", F.col("closing_on_hand") - F.col("net_change")
    )
    stock_twice = F.col("opening_on_hand") + F.col("closing_on_hand")
    return balanced.select(
        "product_id",
        "period",
        count(F.col("units_sold")).alias("units_sold"),
        count(F.col("opening_on_hand")).alias("opening_on_hand"),
        count(F.col("closing_on_hand")).alias("closing_on_hand"),
        F.when(stock_twice > 0, ratio(F.col("units_sold") * F.lit(2), stock_twice)).alias("turnover"),
    )


def reorder_alerts(
    ledger: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    as_of: TimeLike = DEFAULT_AS_OF,
    window_days: int = 90,
    copies: bool = True,
) -> DataFrame:
    """Products whose stock would not last through their supplier's lead time.

    Stock on hand is the net of every movement at or before `as_of`, over all
    warehouses. The sales rate is the units of SALE movements after
    `as_of` − `window_days` and at or before `as_of`, per day of the window.
    Lead-time demand is that rate times the supplier's `lead_time_days`, and
    a product is listed when it sold in the window, has a known lead time, and
    its stock is at most its lead-time demand (decided exactly, by
    cross-multiplying). Days of cover is stock over the daily rate, 0 when
    stock is not positive. Both are rounded once to two places. Movements are summed per product before the
    joins, so a hot product is one row by then.
    """
    clock = ts_literal(as_of)
    since = minus_days(clock, window_days)
    mv = movements(
        ledger,
        ["product_id", "quantity_change", "transaction_type", "transaction_date"],
        where=non_null("product_id") & (F.col("transaction_date") <= clock) & months_within(ledger, end=clock),
        copies=copies,
    )
    recent_sale = is_sale() & (F.col("transaction_date") > since)
    per_product = mv.groupBy("product_id").agg(
        F.coalesce(F.sum(q()), F.lit(0)).alias("on_hand"),
        F.coalesce(F.sum(F.when(recent_sale, abs_q())), F.lit(0)).alias("units_sold"),
    )
    joined = per_product.join(products.select("product_id", "product_name", "supplier_id"), "product_id").join(
        suppliers.select("supplier_id", "supplier_name", "lead_time_days"), "supplier_id"
    )
    on_hand, sold, lead = F.col("on_hand"), F.col("units_sold"), F.col("lead_time_days").cast("long")
    days = F.lit(window_days).cast("long")
    short = (sold > 0) & lead.isNotNull() & (on_hand * days <= sold * lead)
    return joined.where(short).select(
        "product_id",
        "product_name",
        "supplier_name",
        count(on_hand).alias("on_hand"),
        count(sold).alias("units_sold"),
        F.col("lead_time_days"),
        ratio(sold * lead, days).alias("lead_time_demand"),
        ratio(F.greatest(on_hand, F.lit(0)) * days, sold).alias("days_of_cover"),
    )


def stock_age(
    ledger: DataFrame, products: DataFrame, as_of: TimeLike = DEFAULT_AS_OF, idle_days: int = 90, copies: bool = True
) -> DataFrame:
    """Age of the stock on hand per position, and the cash in units older than `idle_days`.

    Old stock leaves first, so the units on hand are the last ones that came in.
    Receipts are summed per day before the running total from the latest day back, so
    that a busy position is one row a day. Only the day on which its oldest unit came in
    is then looked at movement by movement, to find that unit's time.
    """
    at = ts_literal(as_of)
    position = ["warehouse_id", "product_id"]
    date = F.to_date("transaction_date")
    aged = F.col("transaction_date") < minus_days(at, idle_days)
    mv = movements(
        ledger,
        [*position, "quantity_change", "transaction_date"],
        where=(F.col("transaction_date") <= at) & non_null(*position, "quantity_change") & months_within(ledger, end=at),
        copies=copies,
    )
    on_hand = F.sum("net").over(Window.partitionBy(*position))
    # The day on which units turn old has two parts if that happens within the day.
    back = Window.partitionBy(*position).orderBy(F.desc("day"), "aged").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (
        mv.groupBy(*position, date.alias("day"), aged.alias("aged"))
        .agg(F.sum(q()).alias("net"), F.sum(F.greatest(q(), F.lit(0)).cast("long")).alias("received"))
        .withColumn("on_hand", on_hand)
        .where("on_hand > 0 and received > 0")
        .withColumn("later", F.sum("received").over(back) - F.col("received"))
        .where("later < on_hand")
        .withColumn("held", F.least("received", F.col("on_hand") - F.col("later")))
    )
    aged_days = F.datediff(F.to_date(at), F.col("day"))
    last = F.struct(F.col("later"), "day", "aged", "held")
    held = days.groupBy(*position).agg(
        F.first("on_hand").alias("on_hand"),
        F.sum(F.col("held") * aged_days).alias("unit_days"),
        F.sum(F.when(F.col("aged"), F.col("held")).otherwise(0)).alias("aged_units"),
        F.max(last).alias("last"),
    )
    oldest_day = held.select(*position, F.col("last.day").alias("day"), F.col("last.aged").alias("aged"), F.col("last.held").alias("needed"))
    within = Window.partitionBy(*position).orderBy(F.desc("transaction_date")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    oldest = (
        mv.where(q() > 0).withColumns({"day": date, "aged": aged}).join(oldest_day, [*position, "day", "aged"])
        .withColumn("received", F.sum("quantity_change").over(within))
        .where("received >= needed")
        .groupBy(*position).agg(F.max("transaction_date").alias("oldest_in"))
    )
    costs = products.where("product_id is not null").select("product_id", "unit_cost")
    return held.join(oldest, position).join(costs, "product_id", "left").select(
        *position,
        count(F.col("on_hand")).alias("on_hand"),
        "oldest_in",
        ratio(F.col("unit_days"), F.col("on_hand")).alias("mean_age_days"),
        count(F.col("aged_units")).alias("aged_units"),
        money(F.col("aged_units") * F.col("unit_cost")).alias("aged_value"),
    )
