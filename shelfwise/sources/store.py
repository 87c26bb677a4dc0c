"""Loading raw exports into typed store tables that obey the declared rules.

Each load collapses exact repeats, then tags every distinct row with the first
rule it breaks: its key (NULL or shared with a different row), a declared
size, a declared check, or a declared link. Products also keep only the
lowest id per SKU among otherwise valid rows. Accepted rows are written
unchanged as the table; rejected rows go to a quarantine with the table name
and the rule. Writes replace earlier outputs, so a rerun never doubles rows.

Only keys and link values are shuffled to find repeated keys and missing parents.
Whole rows then meet these lists where they are read, and just the rows whose key
repeats are compared with each other. Lists too long for that are joined by a
shuffle, in which rows with a NULL link or SKU are spread over many tasks.
"""

from __future__ import annotations

import os
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.calendar import period
from shelfwise.sources.schema import CHECKS, DECLARED_WEIGHT, DEFAULTS, LINKS, TABLES
from shelfwise.sources.tables import conform, table_path, typed_scan
from shelfwise.sources.workspace import materialize, materialized

RULE = "_rule"

# Join keys that rows without a SKU are spread over.
NULL_SKU_PARTS = 256

# Values that a list may hold to be sent to every executor.
LISTED_VALUES = 4_000_000


def short_list(values: DataFrame, scratch: ExitStack | None = None) -> DataFrame:
    """A written list of values, marked for a broadcast join unless it is long; deleted when `scratch` closes."""
    listed = scratch.enter_context(materialized(values)) if scratch else materialize(values)
    return F.broadcast(listed) if listed.count() <= LISTED_VALUES else listed


def _first_rule(df: DataFrame, rule: str, broken: Column) -> DataFrame:
    """Record `rule` for rows that break it and have no earlier broken rule."""
    first = F.col(RULE).isNull() & F.coalesce(broken, F.lit(False))
    return df.withColumn(RULE, F.when(first, F.lit(rule)).otherwise(F.col(RULE)))


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add declared defaults for columns the batch lacks, in declared column order.

    Only a missing column is defaulted; an explicit NULL in a present column stays.
    """
    spec = TABLES[table]
    defaults = DEFAULTS.get(table, {})
    cols = []
    for field in spec.schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _key_rule(rows: DataFrame, key: str) -> DataFrame:
    """Tag rows whose key is NULL or shared by two distinct rows."""
    shared = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_holders"))
        .where(F.col("_holders") > 1)
        .select(key, F.lit(True).alias("_shared"))
    )
    tagged = rows.join(shared, key, "left")
    tagged = _first_rule(tagged, "primary_key", F.col(key).isNull() | F.col("_shared"))
    return tagged.drop("_shared")


def _size_rules(rows: DataFrame, table: str) -> DataFrame:
    spec = TABLES[table]
    for column, limit in spec.text_limits:
        rows = _first_rule(rows, f"size:{column}", F.length(F.col(column)) > F.lit(limit))
    for column, precision, scale in spec.decimal_limits:
        rows = _first_rule(rows, f"size:{column}", F.abs(F.col(column)) >= F.lit(10 ** (precision - scale)))
    return rows


def _check_rules(rows: DataFrame, table: str) -> DataFrame:
    for check in CHECKS:
        if check.table == table:
            rows = _first_rule(rows, f"check:{check.name}", ~F.expr(check.predicate))
    return rows


def _link_rules(
    rows: DataFrame, table: str, parents: dict[str, DataFrame], raw: DataFrame, scratch: ExitStack | None = None
) -> DataFrame:
    """Tag rows whose non-NULL link value is absent from the parent's keys; `raw` holds the same link values."""
    for link in LINKS:
        if link.child != table or link.parent not in parents:
            continue
        keys = parents[link.parent].select(F.col(link.parent_key).cast("long").alias("_absent"))
        linked = raw.select(F.col(link.column).cast("long").alias("_absent")).where(F.col("_absent").isNotNull()).distinct()
        absent = short_list(linked.join(keys, "_absent", "left_anti"), scratch)
        # A NULL link breaks no rule; its row joins by a hash of its key, so that such rows don't meet in one task.
        spread = F.coalesce(F.col(link.column).cast("long"), F.xxhash64(TABLES[table].key))
        joined = rows.withColumn("_link", spread).join(absent, F.col("_link") == F.col("_absent"), "left")
        broken = F.col(link.column).isNotNull() & F.col("_absent").isNotNull()
        rows = _first_rule(joined, f"foreign_key:{link.column}", broken).drop("_link", "_absent")
    return rows


def _unique_sku_rule(rows: DataFrame) -> DataFrame:
    """Among rows passing every other rule, keep the lowest product id per SKU (NULL included)."""
    part = F.when(F.col("sku").isNull(), F.pmod(F.xxhash64("product_id"), F.lit(NULL_SKU_PARTS)).cast("int")).otherwise(0)
    parts = F.when(F.col("sku").isNull(), F.sequence(F.lit(0), F.lit(NULL_SKU_PARTS - 1))).otherwise(F.array(F.lit(0)))
    lowest = (
        rows.where(F.col(RULE).isNull())
        .groupBy("sku")
        .agg(F.min("product_id").alias("_lowest"))
        .select(F.col("sku").alias("_sku"), "_lowest", F.explode(parts).alias("_of"))
    )
    joined = rows.withColumn("_part", part).join(
        lowest, F.col("sku").eqNullSafe(F.col("_sku")) & (F.col("_part") == F.col("_of")), "left"
    )
    return _first_rule(joined, "unique:sku", F.col("product_id") > F.col("_lowest")).drop("_lowest", "_sku", "_part", "_of")


@dataclass(frozen=True)
class Validated:
    """Rows of one table after validation: accepted rows and tagged rejects."""

    table: str
    accepted: DataFrame
    rejected: DataFrame


def tag(
    df: DataFrame, table: str, parents: dict[str, DataFrame] | None = None, scratch: ExitStack | None = None
) -> DataFrame:
    """Distinct rows with the first rule that each breaks, or NULL. They can be read until `scratch` closes."""
    spec = TABLES[table]
    raw = apply_defaults(df, table)
    untagged = raw.withColumn(RULE, F.lit(None).cast(T.StringType()))
    key = F.col(spec.key)
    counted = raw.where(key.isNotNull()).groupBy(key.alias("_repeated")).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = short_list(counted.where("_rows > 1").select("_repeated"), scratch)
    same_key = key == F.col("_repeated")
    once = untagged.where(key.isNotNull()).join(repeated, same_key, "left_anti")
    several = untagged.join(repeated, same_key, "left_semi").unionByName(untagged.where(key.isNull()))
    rows = once.unionByName(_key_rule(several.dropDuplicates(), spec.key).select(once.columns))
    rows = _size_rules(rows, table)
    rows = _check_rules(rows, table)
    rows = _link_rules(rows, table, parents or {}, raw, scratch)
    if table == "products":
        rows = _unique_sku_rule(rows)
    return rows


def split(rows: DataFrame, table: str) -> Validated:
    """Part tagged rows into accepted and rejected ones."""
    spec = TABLES[table]
    accepted = rows.where(F.col(RULE).isNull()).select(*spec.columns)
    if table == "products":
        accepted = accepted.withColumn("weight_kg", F.col("weight_kg").cast(DECLARED_WEIGHT))
    rejected = rows.where(F.col(RULE).isNotNull()).select(
        F.lit(table).alias("table_name"), F.col(RULE).alias("rule"), *spec.columns
    )
    return Validated(table, accepted, rejected)


def validate(df: DataFrame, table: str, parents: dict[str, DataFrame] | None = None) -> Validated:
    """Collapse exact repeats and split rows into accepted and rejected ones."""
    return split(materialize(tag(df, table, parents)), table)


def validate_batch(df: DataFrame, table: str, parents: dict[str, DataFrame] | None = None) -> Validated:
    """Size, check and link rules for an arriving batch whose repeats are already dropped.

    Key uniqueness across batches is kept by the stream's de-duplication, not here.
    """
    rows = apply_defaults(df, table).withColumn(RULE, F.lit(None).cast(T.StringType()))
    rows = _first_rule(rows, "primary_key", F.col(TABLES[table].key).isNull())
    rows = _size_rules(rows, table)
    rows = _check_rules(rows, table)
    rows = _link_rules(rows, table, parents or {}, rows)
    spec = TABLES[table]
    return Validated(
        table,
        rows.where(F.col(RULE).isNull()).select(*spec.columns),
        rows.where(F.col(RULE).isNotNull()).select(F.lit(table).alias("table_name"), F.col(RULE).alias("rule"), *spec.columns),
    )


def write_table(df: DataFrame, path: str, table: str) -> None:
    """Write one typed table, replacing any earlier copy. The ledger is split by month."""
    if table == "inventory_ledger":
        (
            df.withColumn("transaction_month", period(F.col("transaction_date")))
            # The unique id splits undated rows and busy moments over several tasks.
            .repartitionByRange("transaction_month", "transaction_date", "ledger_id")
            .sortWithinPartitions("transaction_month", "transaction_date")
            .write.mode("overwrite")
            .partitionBy("transaction_month")
            .parquet(path)
        )
    else:
        df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a typed table written by `write_table`, in its declared schema."""
    spec = TABLES[table]
    if table == "inventory_ledger":
        schema = T.StructType(spec.schema.fields + [T.StructField("transaction_month", T.StringType())])
        return spark.read.schema(schema).parquet(path).select(*spec.columns)
    return conform(spark.read.parquet(path), table)


def quarantine_path(target: str, table: str) -> str:
    """Where the rejected rows of `table` go, with their table name and broken rule."""
    return os.path.join(target, "quarantine", f"{table}.parquet")


def load_table(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    target: str,
    parents: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Validate one raw table, write accepted rows and the quarantine, return the stored table.

    Accepted rows go to `<target>/<table>.parquet`, so a loaded store is itself a
    store folder that every job can read; its keys are unique, so reports over
    it can skip collapsing copies (`copies=False`).
    """
    table_dir = table_path(target, table)
    with ExitStack() as scratch:
        result = split(tag(raw, table, parents, scratch), table)
        write_table(result.accepted, table_dir, table)
        result.rejected.write.mode("overwrite").parquet(quarantine_path(target, table))
    stored = read_table(spark, table_dir, table)
    if table == "products":
        stored = stored.withColumn("weight_kg", F.col("weight_kg").cast(DECLARED_WEIGHT))
    return stored


# Parents checked by each standalone load job, read from the raw store.
STANDALONE_PARENTS = {
    "products": ("brands", "suppliers"),
    "customers": (),
    "customer_orders": ("customers",),
    "order_items": ("customer_orders", "products"),
    "inventory_ledger": ("warehouses", "products"),
    "suppliers": (),
    "brands": (),
    "warehouses": (),
}


def load_from_source(spark: SparkSession, source: str, table: str, target: str) -> DataFrame:
    """Load one table of a raw store, checking links against the raw parent tables."""
    parents = {p: typed_scan(spark, source, p) for p in STANDALONE_PARENTS[table]}
    return load_table(spark, spark.read.parquet(table_path(source, table)), table, target, parents)


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_repeated", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("rows_accepted", T.LongType()),
    ]
)


def build_store(spark: SparkSession, source: str, target: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load all eight tables, parents first, each link checked against accepted parents.

    Returns the stored tables and a per-table summary of rows read, repeated,
    rejected and accepted. The summary is computed from the written outputs.
    """
    stored: dict[str, DataFrame] = {}
    summaries = []
    for table in TABLES:
        raw = spark.read.parquet(table_path(source, table))
        parents = {link.parent: stored[link.parent] for link in LINKS if link.child == table}
        stored[table] = load_table(spark, raw, table, target, parents)
        rejected = spark.read.parquet(quarantine_path(target, table))

        for counted, name in ((raw, "rows_read"), (rejected, "rows_rejected"), (stored[table], "rows_accepted")):
            # A count over all rows gives a row for an empty table as well.
            summaries.append(counted.agg(F.count(F.lit(1)).alias("n")).select(F.lit(table).alias("table_name"), F.lit(name).alias("kind"), "n"))
    tallies = reduce(DataFrame.unionByName, summaries)
    kinds = ("rows_read", "rows_rejected", "rows_accepted")
    summary = tallies.groupBy("table_name").agg(*[F.sum(F.when(F.col("kind") == k, F.col("n"))).alias(k) for k in kinds]).withColumn(
        "rows_repeated", F.col("rows_read") - F.col("rows_rejected") - F.col("rows_accepted")
    )
    return stored, summary.select(*[F.col(f.name).cast(f.dataType) for f in SUMMARY_SCHEMA.fields])
