"""Integrity audits: the declared rules, reported as violations instead of rejected writes.

Parquet tables cannot enforce keys, checks or column sizes, so each declared
rule becomes a job that returns the rows breaking it. Key audits count each key in
one of many tasks, whose number follows the table's rows, and
link audits pre-aggregate child values before an anti-join with the parent keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.plans.common import spread
from shelfwise.sources.schema import CHECKS, LINKS, TABLES, UNIQUE


def _union(frames: list[DataFrame], schema: T.StructType) -> DataFrame:
    if not frames:
        raise ValueError("no frames")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


PK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("key_column", T.StringType()),
        T.StructField("key_value", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def audit_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values of one table that are NULL or held by more than one row (copies included)."""
    rows = F.count(F.lit(1)).alias("rows")
    # Nearly all keys differ, so counting them before the shuffle would only fill memory. NULL keys are counted there.
    filled = spread(df.select(key).where(F.col(key).isNotNull()), df.count(), key)
    missing = df.select(key).where(F.col(key).isNull())
    bad = filled.groupBy(key).agg(rows).where(F.col("rows") > 1).unionByName(missing.groupBy(key).agg(rows))
    return bad.select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.col(key).cast("bigint").alias("key_value"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def audit_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated primary keys in every table."""
    frames = [audit_primary_key(tables[name], name, TABLES[name].key) for name in TABLES]
    return _union(frames, PK_SCHEMA)


def audit_unique(df: DataFrame, column: str) -> DataFrame:
    """Values of a unique column held by two or more rows; NULL counts only when repeated."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.col(column), F.col("rows").cast("bigint").alias("rows"))
    )


def audit_unique_sku(products: DataFrame) -> DataFrame:
    return audit_unique(products, "sku")


FK_SCHEMA = T.StructType(
    [
        T.StructField("child_table", T.StringType()),
        T.StructField("child_column", T.StringType()),
        T.StructField("parent_table", T.StringType()),
        T.StructField("missing_id", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def audit_foreign_key(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """(missing_id, rows): non-NULL child values absent from the parent key."""
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.where(F.col(key).isNotNull()).select(F.col(key).alias(column))
    return values.join(keys, column, "left_anti").select(
        F.col(column).cast("bigint").alias("missing_id"), F.col("rows").cast("bigint").alias("rows")
    )


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphans on all seven declared links; NULL child values pass."""
    frames = []
    for link in LINKS:
        orphans = audit_foreign_key(tables[link.child], link.column, tables[link.parent], link.parent_key)
        frames.append(
            orphans.select(
                F.lit(link.child).alias("child_table"),
                F.lit(link.column).alias("child_column"),
                F.lit(link.parent).alias("parent_table"),
                "missing_id",
                "rows",
            )
        )
    return _union(frames, FK_SCHEMA)


CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("row_id", T.LongType()),
    ]
)


def audit_check(df: DataFrame, table: str, name: str, predicate: str, key: str) -> DataFrame:
    """Rows where the check is false; an unknown result passes, as in a table check."""
    return df.where(~F.expr(predicate)).select(
        F.lit(table).alias("table_name"), F.lit(name).alias("check_name"), F.col(key).cast("bigint").alias("row_id")
    )


def audit_checks(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [audit_check(tables[c.table], c.table, c.name, c.predicate, TABLES[c.table].key) for c in CHECKS]
    return _union(frames, CHECK_SCHEMA)


BOUNDS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("bad_value", T.StringType()),
    ]
)


def bound_breaches(table: str) -> list[tuple[str, Column, Column]]:
    """(column, breach test, value as text) for each sized column of `table`."""
    spec = TABLES[table]
    out = [(c, F.length(F.col(c)) > F.lit(n), F.col(c)) for c, n in spec.text_limits]
    for c, precision, scale in spec.decimal_limits:
        # A whole-number bound keeps the value's own scale in the comparison.
        out.append((c, F.abs(F.col(c)) >= F.lit(10 ** (precision - scale)), F.col(c).cast(T.StringType())))
    return out


def audit_column_bounds_of(df: DataFrame, table: str) -> DataFrame | None:
    """Values of one table too long or too large for their declared type, in one scan."""
    breaches = bound_breaches(table)
    if not breaches:
        return None
    key = TABLES[table].key
    found = F.array(
        *[
            F.when(test, F.struct(F.lit(c).alias("column_name"), value.alias("bad_value")))
            for c, test, value in breaches
        ]
    )
    flagged = df.select(F.col(key).alias("row_id"), F.filter(found, lambda s: s.isNotNull()).alias("found"))
    return flagged.where(F.size("found") > 0).select(
        F.lit(table).alias("table_name"), "row_id", F.inline("found")
    )


def audit_column_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [f for name in TABLES if (f := audit_column_bounds_of(tables[name], name)) is not None]
    return _union(frames, BOUNDS_SCHEMA)


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_kind", T.StringType()),
        T.StructField("violations", T.LongType()),
    ]
)


def integrity_audit_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each kind of declared rule, per table; kinds without breaches are omitted."""
    pk = audit_primary_keys(tables).groupBy("table_name").agg(F.sum("rows").alias("violations"))
    unique_frames = [
        audit_unique(tables[t], c).agg(F.sum("rows").alias("violations")).select(F.lit(t).alias("table_name"), "violations")
        for t, c in UNIQUE
    ]
    fk = audit_foreign_keys(tables).groupBy(F.col("child_table").alias("table_name")).agg(
        F.sum("rows").alias("violations")
    )
    checks = audit_checks(tables).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
    bounds = audit_column_bounds(tables).groupBy("table_name").agg(
        F.count_distinct("row_id").alias("violations")
    )
    parts = [
        pk.withColumn("check_kind", F.lit("primary_key")),
        *[u.withColumn("check_kind", F.lit("unique")) for u in unique_frames],
        fk.withColumn("check_kind", F.lit("foreign_key")),
        checks.withColumn("check_kind", F.lit("check")),
        bounds.withColumn("check_kind", F.lit("bounds")),
    ]
    summary = _union(parts, SUMMARY_SCHEMA)
    return summary.where(F.col("violations") > 0)
