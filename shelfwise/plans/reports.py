"""The standing report set: eleven analytic views and five sample reports, stored as tables.

`refresh_reports` computes every result for one reporting time and writes each
as a Parquet table, replacing the previous refresh. Ordered reports carry a
`report_position` column from a distributed rank, so their order survives the
round trip without sorting in one task; `read_report` returns them in order.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.calendar import DEFAULT_AS_OF
from shelfwise.operators.ranking import ordered_prefix
from shelfwise.plans import baskets, customers, sales
from shelfwise.plans.catalog import analytics
from shelfwise.sources.tables import RetailTables

TimeLike = str | dt.datetime | dt.date

POSITION = "report_position"

# Ordered reports and their sort column (descending, NULL last).
ORDERED = {
    "customers_by_spend": "total_spend",
    "top_basket_pairs": "frequency",
    "dead_stock_by_value": "frozen_value",
    "category_performance": "revenue",
}

RESULT_NAMES = (
    "stock_valuation",
    "rfm_segments",
    "supplier_returns",
    "returned_order_movements",
    "basket_pairs",
    "product_profitability",
    "daily_sales_trend",
    "daily_kpis",
    "abc_classes",
    "monthly_growth",
    "dead_stock",
    "customers_by_spend",
    "class_a_products",
    "top_basket_pairs",
    "dead_stock_by_value",
    "category_performance",
)


def sample_reports(t: RetailTables, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five sample reports, four of them read from stored analytics."""
    return {
        "customers_by_spend": customers.customers_by_spend(stored["rfm_segments"]),
        "class_a_products": sales.class_a_products(stored["abc_classes"]),
        "top_basket_pairs": baskets.top_basket_pairs(stored["basket_pairs"]),
        "dead_stock_by_value": stored["dead_stock"].orderBy(F.col("frozen_value").desc_nulls_last()),
        "category_performance": sales.category_performance(t.ledger, t.products),
    }


def _with_position(df: DataFrame, column: str) -> DataFrame:
    order = [(column, False)] + [(c, True) for c in df.columns if c != column]
    return ordered_prefix(df, order, prefix=POSITION)


def refresh_reports(spark: SparkSession, t: RetailTables, target: str, as_of: TimeLike = DEFAULT_AS_OF) -> DataFrame:
    """Write every result under `target`/<name>; return (result_name, row_count) per result."""
    stored: dict[str, DataFrame] = {}

    def write(frames: dict[str, DataFrame]) -> None:
        for name, df in frames.items():
            if name in ORDERED:
                df = _with_position(df, ORDERED[name])
            path = os.path.join(target, name)
            df.write.mode("overwrite").parquet(path)
            stored[name] = spark.read.parquet(path)

    write(analytics(t, as_of))
    write(sample_reports(t, stored))
    counts = [
        stored[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("result_name"), "row_count")
        for name in RESULT_NAMES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_report(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A stored result; ordered reports come back in their report order."""
    df = spark.read.parquet(os.path.join(target, name))
    if POSITION in df.columns:
        return df.orderBy(POSITION).drop(POSITION)
    return df
