"""Demand forecasts per product, from a trend and seasons of its category.

Every category has a linear model of its daily units: a level, a slope, an effect of
the weekday and one of the calendar month, fitted by least squares. All categories
share the days, so the fitted sum over the days ahead is one weighted sum of the
daily units, whose weights follow from the days alone. They are worked out once, for
the few hundred days of the history, and Spark adds up the rest.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import date_literal, ts_literal
from shelfwise.plans.common import abs_q, is_sale, months_within, movements, non_null

HISTORY = (dt.date(2022, 7, 1), dt.date(2024, 6, 30))
HORIZON_DAYS = 28
RECENT_FROM = dt.date(2024, 4, 2)


def _terms(first: dt.date, start: int, days: int) -> np.ndarray:
    """Per day: one, its number, and marks for its weekday and month."""
    numbers = np.arange(start, start + days)
    dates = [first + dt.timedelta(int(n)) for n in numbers]
    weekday = np.eye(7)[[d.weekday() for d in dates]]
    month = np.eye(12)[[d.month - 1 for d in dates]]
    return np.column_stack([np.ones(days), numbers / 365, weekday, month])


def day_weights(first: dt.date, last: dt.date, horizon_days: int) -> list[float]:
    """How much a unit sold on each day adds to the forecast of the days after the history."""
    days = (last - first).days + 1
    ahead = _terms(first, days, horizon_days).sum(axis=0)
    return (ahead @ np.linalg.pinv(_terms(first, 0, days))).tolist()


def product_demand_forecast(
    ledger: DataFrame,
    products: DataFrame,
    history: tuple[dt.date, dt.date] = HISTORY,
    horizon_days: int = HORIZON_DAYS,
    recent_from: dt.date = RECENT_FROM,
    copies: bool = True,
) -> DataFrame:
    """Units that each product will sell in the days after the history.

    A category's forecast, 0 at least, is shared out by its products' recent sales.
    Days without sales count as 0. The month effects need a history of a year or more.
    """
    first, last = history
    start, end = ts_literal(first), ts_literal(last + dt.timedelta(1))
    sold = movements(
        ledger,
        ["product_id", "quantity_change", "transaction_date"],
        where=is_sale() & non_null("product_id", "quantity_change") & (F.col("transaction_date") >= start) & (F.col("transaction_date") < end)
        & months_within(ledger, start, end),
        copies=copies,
    )
    daily = sold.groupBy("product_id", F.to_date("transaction_date").alias("day")).agg(F.sum(abs_q()).alias("units"))
    named = daily.join(products.select("product_id", "category"), "product_id")
    recent = F.sum(F.when(F.col("day") >= date_literal(recent_from), F.col("units")).otherwise(0))
    by_product = named.groupBy("product_id", "category").agg(recent.alias("recent_units")).where("recent_units > 0")
    # Days are added up in order, so that equal tables give equal sums.
    by_day = named.groupBy("category", F.datediff("day", date_literal(first)).alias("day")).agg(F.sum("units").alias("units"))
    weights = F.lit(day_weights(first, last, horizon_days))
    total = F.aggregate(F.sort_array(F.collect_list(F.struct("day", "units"))), F.lit(0.0), lambda t, d: t + F.get(weights, d["day"]) * d["units"])
    forecasts = by_day.groupBy(F.col("category").alias("of")).agg(F.greatest(total, F.lit(0.0)).alias("category_forecast"))
    shares = by_product.groupBy(F.col("category").alias("of")).agg(F.sum("recent_units").alias("category_units"))
    models = forecasts.join(shares, forecasts["of"].eqNullSafe(shares["of"])).select(forecasts["of"], "category_forecast", "category_units")
    return by_product.join(models, F.col("category").eqNullSafe(F.col("of"))).select(
        "product_id",
        "category",
        "recent_units",
        "category_forecast",
        (F.col("category_forecast") * F.col("recent_units") / F.col("category_units")).alias("forecast_units"),
    )
