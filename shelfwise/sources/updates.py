"""A store that grows by deliveries: each one is merged without loading earlier ones again.

The store keeps, for every table, the accepted rows of each merge, the keys of those
that gave way later, and the quarantine after each merge. A delivery can change the
verdict on earlier rows: a quarantined row becomes valid when its parent arrives, and an
accepted one gives way when another row takes its key, when a smaller product id has its
SKU, or when its parent gives way. `merge` therefore judges the new rows together with
the quarantine and just those accepted rows that they can touch, tables with parents
last. Accepted rows are compared by key and hash, and are not written again. Afterwards
they are those that a single load of all deliveries would accept.

A merge counts once its summary is written, which happens last. An interrupted one
leaves only files that readers skip and the next merge overwrites. Merging the same
delivery again finds no new rows and changes nothing. One merge may run at a time.
"""

from __future__ import annotations

import os
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.schema import LINKS, TABLES
from shelfwise.sources.store import RULE, apply_defaults, short_list, split, tag
from shelfwise.sources.workspace import exists, materialized


def _merges(folder: str) -> str:
    return os.path.join(folder, "merges")


def merges(spark: SparkSession, folder: str) -> DataFrame:
    """Per merge and table, how many rows were accepted and how many gave way."""
    schema = "table_name string, rows_added bigint, rows_removed bigint, batch int"
    return spark.read.schema(schema).parquet(_merges(folder)) if exists(spark, _merges(folder)) else spark.createDataFrame([], schema)


def _part(folder: str, table: str, part: str, batch: int) -> str:
    return os.path.join(folder, table, part, f"batch={batch}")


def _kept(spark: SparkSession, folder: str, table: str, batch: int) -> DataFrame:
    """The rows accepted after a merge, as delivered, with the merge that accepted them."""
    spec = TABLES[table]
    schema = T.StructType(spec.schema.fields + [T.StructField("batch", T.IntegerType())])
    if not batch:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(os.path.join(folder, table, "accepted")).where(F.col("batch") <= batch)
    gone = spark.read.schema("_gone bigint, earlier int, batch int").parquet(os.path.join(folder, table, "gave_way"))
    gone = gone.where(F.col("batch") <= batch).select("_gone", "earlier")
    return rows.join(gone, (F.col(spec.key) == F.col("_gone")) & (F.col("batch") == F.col("earlier")), "left_anti")


def _rejected(spark: SparkSession, folder: str, table: str, batch: int) -> DataFrame:
    """The rows in quarantine after a merge, with the rule that each breaks."""
    schema = T.StructType(TABLES[table].schema.fields + [T.StructField(RULE, T.StringType())])
    return spark.read.schema(schema).parquet(_part(folder, table, "rejected", batch)) if batch else spark.createDataFrame([], schema)


def _touched(kept: DataFrame, pool: DataFrame, table: str, gone: dict[str, DataFrame], scratch: ExitStack) -> DataFrame:
    """Accepted rows whose verdict can depend on the rows in `pool` or on parents that gave way."""
    key = TABLES[table].key
    contested = short_list(pool.where("_held is not null").select(F.col(key).alias("_value")).distinct(), scratch)
    parts = [kept.join(contested, F.col(key) == F.col("_value"), "left_semi")]
    for link in LINKS:
        if link.child == table:
            parts.append(kept.join(gone[link.parent], F.col(link.column) == F.col("_gone"), "left_semi"))
    if table == "products":
        first = scratch.enter_context(materialized(reduce(DataFrame.unionByName, parts)))
        skus = pool.select("sku").unionByName(first.select("sku")).distinct().withColumnRenamed("sku", "_sku")
        parts = [first, kept.join(skus, F.col("sku").eqNullSafe(F.col("_sku")), "left_semi")]
    return scratch.enter_context(materialized(reduce(DataFrame.unionByName, parts).dropDuplicates([key])))


def _merge_table(
    spark: SparkSession, raw: DataFrame | None, table: str, folder: str, batch: int, gone: dict[str, DataFrame], scratch: ExitStack
) -> None:
    """Judge the delivered rows of one table and write what is accepted, what gives way and what is in quarantine."""
    spec = TABLES[table]
    parents = {k.parent: accepted(spark, folder, k.parent, batch) for k in LINKS if k.child == table}
    kept = _kept(spark, folder, table, batch - 1)
    rows = _rejected(spark, folder, table, batch - 1).select(*spec.columns)
    if raw is not None:
        rows = rows.unionByName(apply_defaults(raw, table))
    touched = kept.limit(0)
    if batch > 1:
        content = F.xxhash64(*spec.columns)
        held = kept.select(F.col(spec.key).alias("_key"), content.alias("_held"))
        unknown = rows.join(held, F.col(spec.key) == F.col("_key"), "left").where(F.col("_held").isNull() | (F.col("_held") != content))
        pool = scratch.enter_context(materialized(unknown.drop("_key")))
        touched = _touched(kept, pool, table, gone, scratch)
        rows = pool.select(*spec.columns).unionByName(touched.select(*spec.columns))
    judged = tag(rows, table, parents, scratch)
    judged.where(F.col(RULE).isNotNull()).select(*spec.columns, RULE).write.mode("overwrite").parquet(_part(folder, table, "rejected", batch))
    before = short_list(touched.select(F.col(spec.key).alias("_gone"), F.col("batch").alias("earlier")), scratch)
    (
        judged.where(F.col(RULE).isNull()).join(before, F.col(spec.key) == F.col("_gone"), "left_anti")
        .select(*spec.columns).write.mode("overwrite").parquet(_part(folder, table, "accepted", batch))
    )
    rejected = _rejected(spark, folder, table, batch).select(F.col(spec.key).alias("_gone"))
    before.join(rejected, "_gone", "left_semi").write.mode("overwrite").parquet(_part(folder, table, "gave_way", batch))


def merge(spark: SparkSession, delivery: dict[str, DataFrame], folder: str) -> DataFrame:
    """Merge raw rows of some tables into the store at `folder`; returns `merges`, this one included."""
    batch = _last(spark, folder) + 1
    gone, tallies = {}, []
    with ExitStack() as scratch:
        for table in TABLES:
            _merge_table(spark, delivery.get(table), table, folder, batch, gone, scratch)
            gave_way = spark.read.schema("_gone bigint, earlier int").parquet(_part(folder, table, "gave_way", batch))
            gone[table] = short_list(gave_way.select("_gone"), scratch)
            added = spark.read.schema(TABLES[table].schema).parquet(_part(folder, table, "accepted", batch))
            tallies.append((table, added.count(), gave_way.count()))
    summary = spark.createDataFrame(tallies, "table_name string, rows_added bigint, rows_removed bigint")
    summary.coalesce(1).write.mode("overwrite").parquet(os.path.join(_merges(folder), f"batch={batch}"))
    return merges(spark, folder)


def _last(spark: SparkSession, folder: str) -> int:
    return merges(spark, folder).agg(F.max("batch")).first()[0] or 0


def accepted(spark: SparkSession, folder: str, table: str, batch: int | None = None) -> DataFrame:
    """The rows of a table that the store accepts after a merge, by default the last one."""
    rows = _kept(spark, folder, table, _last(spark, folder) if batch is None else batch)
    return split(rows.withColumn(RULE, F.lit(None).cast("string")), table).accepted


def quarantined(spark: SparkSession, folder: str, table: str, batch: int | None = None) -> DataFrame:
    """The rejected rows of a table with its name and the first rule that each breaks."""
    return split(_rejected(spark, folder, table, _last(spark, folder) if batch is None else batch), table).rejected


def merge_summary(merged: DataFrame) -> DataFrame:
    """Per table, the accepted rows before and after the last merge, and those that came and went with it."""
    last = F.col("batch") == merged.agg(F.max("batch").alias("last")).first()["last"]
    net = F.col("rows_added") - F.col("rows_removed")
    return merged.groupBy("table_name").agg(
        F.sum(F.when(last, 0).otherwise(net)).alias("rows_before"),
        F.sum(F.when(last, F.col("rows_added")).otherwise(0)).alias("rows_added"),
        F.sum(F.when(last, F.col("rows_removed")).otherwise(0)).alias("rows_removed"),
        F.sum(net).alias("rows_after"),
    )
