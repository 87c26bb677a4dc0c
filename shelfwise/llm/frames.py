"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_bytes(column: str = "text"):
    """UTF-8 length of a text; 0 for null."""
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long")


def parts(total: float, each: float) -> int:
    """How many parts of about `each` hold `total`."""
    return max(1, math.ceil(total / each))


def numbered(rows: DataFrame, key: str, order: list[str], name: str, each: int = 200_000) -> DataFrame:
    """Number the rows of each key from 0 without gaps, in pieces of about `each` rows.

    `rows` must be a stored table, as it is read three times. Rows are dealt to
    pieces by the hash of `order`, so a frequent key is numbered by many tasks.
    """
    n = parts(rows.count(), each)
    dealt = rows.withColumn("_piece", F.pmod(F.xxhash64(*order), F.lit(n)))
    earlier = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(key, "_piece").agg(F.count("*").alias("_n"))
        .select(key, "_piece", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    place = F.row_number().over(Window.partitionBy(key, "_piece").orderBy(*order)) - 1
    return (
        dealt.withColumn("_place", place)
        .join(offsets, [key, "_piece"])
        .withColumn(name, F.col("_before") + F.col("_place"))
        .select(*rows.columns, name)
    )
