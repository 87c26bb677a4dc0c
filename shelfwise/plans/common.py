"""Row selections shared by the analytics.

Every analytic follows one pattern, chosen for large ledgers:

1. filter and project the ledger first, so predicates reach the Parquet scan;
2. collapse re-delivered copies on `ledger_id` (an even shuffle, whatever the skew);
3. pre-aggregate at product or position grain, which shrinks hot products and
   warehouses to one row per group before any join;
4. join the dimensions, whose keys are unique, and aggregate to the report grain.

Dimension joins are left to Spark's planner: it broadcasts a side only when its
measured size is under `spark.sql.autoBroadcastJoinThreshold` and otherwise
uses a sort-merge join, and adaptive execution revisits the choice at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.schema import RETURN, SALE
from shelfwise.sources.tables import MONTH_PARTITION, collapse_copies

ABOVE_TREND = "ABOVE TREND"
BELOW_TREND = "BELOW TREND"


#: Rows that one task should group or join, so that its memory stays the same in larger stores.
ROWS_PER_TASK = 300_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """`df` shuffled by `keys` into tasks of about ROWS_PER_TASK of its `rows`; groups and joins on the keys then stay in place."""
    tasks = max(-(-rows // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)


def q() -> Column:
    """The signed quantity of a movement."""
    return F.col("quantity_change")


def is_sale() -> Column:
    return F.col("transaction_type") == F.lit(SALE)


def is_return() -> Column:
    return F.col("transaction_type") == F.lit(RETURN)


def abs_q() -> Column:
    return F.abs(q().cast(T.LongType()))


def movements(ledger: DataFrame, columns: list[str], where: Column | None = None, copies: bool = True) -> DataFrame:
    """The ledger rows matching `where`, with `columns`, one row per movement.

    With `copies`, re-delivered rows (equal `ledger_id`) are collapsed after the
    filter, so only the rows that are needed cross the shuffle.
    """
    df = ledger if where is None else ledger.where(where)
    df = df.select("ledger_id", *[c for c in columns if c != "ledger_id"])
    return collapse_copies(df, "ledger_id") if copies else df


def lines(order_items: DataFrame, columns: list[str], where: Column | None = None, copies: bool = True) -> DataFrame:
    """Order lines matching `where`, one row per line id."""
    df = order_items if where is None else order_items.where(where)
    df = df.select("order_item_id", *[c for c in columns if c != "order_item_id"])
    return collapse_copies(df, "order_item_id") if copies else df


def non_null(*names: str) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def months_within(ledger: DataFrame, start: Column | None = None, end: Column | None = None) -> Column:
    """Month-partition predicate matching a date range, for ledgers stored by month.

    On a month-partitioned ledger Spark reads only the folders that can hold
    the range; on other ledgers the predicate is simply true.
    """
    if MONTH_PARTITION not in ledger.columns:
        return F.lit(True)
    month = F.col(MONTH_PARTITION)
    cond = month.isNotNull()
    if start is not None:
        cond = cond & (month >= F.date_format(start, "yyyy-MM"))
    if end is not None:
        cond = cond & (month <= F.date_format(end, "yyyy-MM"))
    return cond


def trend_label(above: Column) -> Column:
    """'ABOVE TREND' when `above` is true; unknown counts as below."""
    return F.when(above, F.lit(ABOVE_TREND)).otherwise(F.lit(BELOW_TREND))
