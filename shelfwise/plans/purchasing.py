"""How long suppliers really take, from purchase orders and the stock ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import days_between
from shelfwise.functions.exact import ratio
from shelfwise.plans.common import is_sale, non_null, spread


def supplier_lead_times(purchases: DataFrame, suppliers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Days from purchase to receipt and to first sale per supplier, against the declared lead time.

    Only the date of a first sale counts. Sales are therefore reduced to the last
    one of each site, product and day before receipts look for the next: it is on
    the day of the receipt if that day's last sale is not earlier, else on the next
    day with a sale. A busy product has one row a day, however much it sells.
    """
    movements = ledger.select("ledger_id", "warehouse_id", "product_id", "transaction_type", "transaction_date")
    ordered = purchases.select("purchase_id", "supplier_id", "product_id", "order_date", "quantity", "receipt_id")
    bought = ordered.distinct().where(non_null("order_date", "receipt_id", "supplier_id"))
    received = (
        movements.where(non_null("ledger_id", "transaction_date")).distinct()
        .join(bought.select("supplier_id", "order_date", "receipt_id"), F.col("ledger_id") == F.col("receipt_id"))
        .select("warehouse_id", "product_id", "supplier_id", "order_date", F.col("transaction_date").alias("receipt"))
        .withColumn("day", F.to_date("receipt"))
    )
    sold = (
        movements.where(is_sale() & non_null("warehouse_id", "product_id", "transaction_date"))
        .groupBy("warehouse_id", "product_id", F.to_date("transaction_date").alias("day"))
        .agg(F.max("transaction_date").alias("last_sale"))
    )
    # Latest day first: a frame that only grows is kept up row by row, one that shrinks is read again for each row.
    latest_first = Window.partitionBy("warehouse_id", "product_id").orderBy(F.desc("number"))
    later, same_day = latest_first.rangeBetween(Window.unboundedPreceding, -1), latest_first.rangeBetween(0, 0)
    first = (
        spread(received.unionByName(sold, allowMissingColumns=True), ledger.count(), "warehouse_id", "product_id")
        .withColumn("number", F.unix_date("day"))
        .withColumn("next_day", F.min(F.when(F.col("last_sale").isNotNull(), F.col("day"))).over(later))
        .withColumn("last_sale", F.max("last_sale").over(same_day))
        .where("receipt is not null")
        .withColumn("first_sale", F.when(F.col("last_sale") >= F.col("receipt"), F.col("day")).otherwise(F.col("next_day")))
        .withColumn("first_sale", F.when(non_null("warehouse_id", "product_id"), F.col("first_sale")))
    )
    to_receipt = days_between(F.col("order_date"), F.col("receipt"))
    to_sale = days_between(F.col("order_date"), F.col("first_sale"))
    lead = F.col("lead_time_days")
    per = (
        first.withColumns({"to_receipt": to_receipt, "to_sale": to_sale})
        .groupBy("supplier_id", "to_receipt").agg(F.count("*").alias("n"), F.count("to_sale").alias("sold"), F.sum("to_sale").alias("to_sale"))
        .join(suppliers.select("supplier_id", "supplier_name", "lead_time_days"), "supplier_id")
        .groupBy("supplier_id", "supplier_name", "lead_time_days")
        .agg(
            F.sum("n").alias("purchases"),
            F.sum(F.col("to_receipt") * F.col("n")).alias("to_receipt"),
            F.sum(F.when(lead.isNotNull(), F.when(F.col("to_receipt") > lead, F.col("n")).otherwise(0))).alias("late_purchases"),
            F.sum("sold").alias("purchases_sold"),
            F.sum("to_sale").alias("to_sale"),
        )
    )
    return per.select(
        "supplier_id", "supplier_name", "lead_time_days", "purchases",
        ratio(F.col("to_receipt"), F.col("purchases")).alias("avg_receipt_days"),
        "late_purchases", "purchases_sold",
        ratio(F.col("to_sale"), F.col("purchases_sold")).alias("avg_first_sale_days"),
        ratio(F.col("to_sale") - lead * F.col("purchases_sold"), F.col("purchases_sold")).alias("first_sale_gap_days"),
    )
