"""Returns: supplier and product return rates, and the log of returned orders.

A return is a positive RETURN movement; sales are negative SALE movements. The
ledger's reference_id holds the order id of a sale or return; it is a
convention, not a declared link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import period
from shelfwise.functions.exact import count, pct, whole_percent_of_rounded_ratio
from shelfwise.plans.common import is_return, is_sale, lines, movements, non_null, q
from shelfwise.sources.schema import CANCELLED, RETURNED
from shelfwise.sources.tables import collapse_copies

def _sold() -> Column:
    return F.sum(F.when(is_sale(), q()).otherwise(F.lit(0)))


def _returned() -> Column:
    return F.sum(F.when(is_return(), q()).otherwise(F.lit(0)))


def supplier_returns(
    suppliers: DataFrame, products: DataFrame, ledger: DataFrame, min_units: int = 50, copies: bool = True
) -> DataFrame:
    """Units sold and returned and the return rate per supplier name.

    Suppliers sharing a name merge. `products_supplied` counts products with
    any ledger row. The rate is the ratio rounded to two places and then times
    100, so it is a whole percent. Movements are summed per product first, so
    the distinct product count needs no second shuffle.
    """
    mv = movements(
        ledger, ["product_id", "quantity_change", "transaction_type"], where=non_null("product_id"), copies=copies
    )
    return supplier_returns_of_products(product_sale_return_sums(mv), products, suppliers, min_units)


def product_sale_return_sums(mv: DataFrame) -> DataFrame:
    """Per product: the signed sums of sold and returned quantities (0 when none)."""
    return mv.groupBy("product_id").agg(_sold().alias("sold"), _returned().alias("returned"))


def supplier_returns_of_products(
    per: DataFrame, products: DataFrame, suppliers: DataFrame, min_units: int = 50
) -> DataFrame:
    """The supplier report from per-product sums (product_id, sold, returned)."""
    joined = per.join(products.select("product_id", "supplier_id"), "product_id").join(
        suppliers.select("supplier_id", "supplier_name"), "supplier_id"
    )
    grouped = joined.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("products_supplied"),
        F.abs(F.sum("sold")).alias("units_sold"),
        F.sum("returned").alias("units_returned"),
    )
    return grouped.where(F.col("units_sold") > min_units).select(
        "supplier_name",
        count(F.col("products_supplied")).alias("products_supplied"),
        count(F.col("units_sold")).alias("units_sold"),
        count(F.col("units_returned")).alias("units_returned"),
        whole_percent_of_rounded_ratio(F.col("units_returned"), F.col("units_sold")).alias("return_rate_pct"),
    )


def _sale_or_return(ledger: DataFrame, columns: list[str], copies: bool) -> DataFrame:
    kinds = F.col("transaction_type").isin("SALE", "RETURN")
    return movements(ledger, columns, where=kinds & non_null("product_id"), copies=copies)


def _rates(df: DataFrame) -> DataFrame:
    return df.withColumn("units_sold", F.coalesce(F.abs(F.col("units_sold")), F.lit(0)).cast("bigint")).withColumn(
        "units_returned", F.coalesce(F.col("units_returned"), F.lit(0)).cast("bigint")
    ).withColumn(
        "return_rate_pct",
        F.when(F.col("units_sold") == 0, F.lit(None)).otherwise(pct(F.col("units_returned"), F.col("units_sold"))),
    )


def supplier_monthly_returns(
    suppliers: DataFrame, products: DataFrame, ledger: DataFrame, copies: bool = True
) -> DataFrame:
    """Units sold and returned and the exact return rate per supplier name and month."""
    per = (
        _sale_or_return(
            ledger.where(F.col("transaction_date").isNotNull()),
            ["product_id", "quantity_change", "transaction_type", "transaction_date"],
            copies,
        )
        .groupBy("product_id", period(F.col("transaction_date")).alias("period"))
        .agg(
            F.sum(F.when(is_sale(), q())).alias("sold"),
            F.sum(F.when(is_return(), q())).alias("returned"),
        )
    )
    joined = per.join(products.select("product_id", "supplier_id"), "product_id").join(
        suppliers.select("supplier_id", "supplier_name"), "supplier_id"
    )
    grouped = joined.groupBy("supplier_name", "period").agg(
        F.sum("sold").alias("units_sold"), F.sum("returned").alias("units_returned")
    )
    return _rates(grouped).select("supplier_name", "period", "units_sold", "units_returned", "return_rate_pct")


def product_return_rates(ledger: DataFrame, products: DataFrame, copies: bool = True) -> DataFrame:
    """Units sold and returned and the return rate per product id."""
    per = (
        _sale_or_return(ledger, ["product_id", "quantity_change", "transaction_type"], copies)
        .groupBy("product_id")
        .agg(F.sum(F.when(is_sale(), q())).alias("units_sold"), F.sum(F.when(is_return(), q())).alias("units_returned"))
    )
    joined = per.join(products.select("product_id", "product_name"), "product_id")
    return _rates(joined).select("product_id", "product_name", "units_sold", "units_returned", "return_rate_pct")


def _returned_order_rows(orders: DataFrame, ledger: DataFrame, copies: bool) -> DataFrame:
    """Ledger rows referencing a RETURNED order, one per movement.

    Order ids are unique, so each movement matches at most one order and copies
    can be collapsed after the join, where only matching rows remain.
    """
    returned = orders.where(F.col("status") == F.lit(RETURNED)).select(
        "order_id", "order_date", F.col("status").alias("order_status")
    )
    mv = ledger.where(F.col("reference_id").isNotNull()).select(
        "ledger_id", "reference_id", "transaction_type", "quantity_change", "transaction_date"
    )
    joined = mv.join(returned, mv["reference_id"] == returned["order_id"])
    return collapse_copies(joined, "ledger_id") if copies else joined


def returned_order_movements(orders: DataFrame, ledger: DataFrame, copies: bool = True) -> DataFrame:
    """Every movement referencing a RETURNED order, sales and returns alike."""
    return _returned_order_rows(orders, ledger, copies).select(
        "order_id", "order_date", "order_status", "transaction_type", "quantity_change", "transaction_date"
    )


def returned_orders_summary(orders: DataFrame, ledger: DataFrame, copies: bool = True) -> DataFrame:
    """Per returned order: referencing movements, units sold and units returned."""
    rows = _returned_order_rows(orders, ledger, copies)
    return rows.groupBy("order_id", "order_date").agg(
        F.count(F.lit(1)).alias("movements"),
        F.coalesce(F.abs(F.sum(F.when(is_sale(), q()))), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum(F.when(is_return(), q())), F.lit(0)).cast("bigint").alias("units_returned"),
    )


#: Orders of these statuses should not have left the warehouse.
NOT_DUE = (CANCELLED, "PENDING")


def order_ledger_reconciliation(order_items: DataFrame, orders: DataFrame, ledger: DataFrame, copies: bool = True) -> DataFrame:
    """Orders and products whose ordered units differ from what the ledger shipped, or that came back in greater number.

    Lines and movements are stacked and summed once per order and product, which finds
    what either side lacks without an outer join.
    """
    key = ["order_id", "product_id"]
    nothing = F.lit(0).cast("long")
    ordered = lines(order_items, [*key, "quantity"], where=non_null(*key), copies=copies).select(
        *key, F.col("quantity").cast("long").alias("ordered"), nothing.alias("shipped"), nothing.alias("returned")
    )
    moved = movements(
        ledger,
        ["reference_id", "product_id", "quantity_change", "transaction_type"],
        where=(is_sale() | is_return()) & non_null("reference_id", "product_id"),
        copies=copies,
    ).select(
        F.col("reference_id").alias("order_id"),
        "product_id",
        nothing.alias("ordered"),
        F.when(is_sale(), -q().cast("long")).otherwise(0).alias("shipped"),
        F.when(is_return(), q().cast("long")).otherwise(0).alias("returned"),
    )
    sums = [F.coalesce(F.sum(c), nothing).alias(f"{c}_units") for c in ("ordered", "shipped", "returned")]
    due = F.when(F.col("status").isin(*NOT_DUE), 0).otherwise(F.col("ordered_units"))
    return (
        ordered.unionByName(moved).groupBy(*key).agg(*sums)
        .join(orders.select("order_id", "status"), "order_id", "left")
        .withColumn("due_units", due)
        .where((F.col("shipped_units") != F.col("due_units")) | (F.col("returned_units") > F.col("shipped_units")))
        .select(*key, "status", "ordered_units", "due_units", "shipped_units", "returned_units")
    )
