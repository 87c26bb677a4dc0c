"""The distributed rank and running total equal Spark's single-partition windows."""

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.ranking import first_places, ordered_prefix, row_at, running_total


@pytest.fixture(scope="module")
def values(spark):
    rows = []
    for i in range(1, 2001):
        v = None if i % 97 == 0 else (i * 7919) % 113  # many ties and some NULLs
        rows.append((i, v, Decimal(v if v is not None else 0) / Decimal(4)))
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("v", T.LongType()),
            T.StructField("m", T.DecimalType(10, 2)),
        ]
    )
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("rows_per_bucket", [1, 37, 500, 5000])
@pytest.mark.parametrize("ascending", [True, False])
def test_rank_equals_row_number(values, rows_per_bucket, ascending):
    order = [("v", ascending), ("id", True)]
    got = ordered_prefix(values, order, prefix="rank", rows_per_bucket=rows_per_bucket)
    v = F.col("v").asc_nulls_first() if ascending else F.col("v").desc_nulls_last()
    want = values.withColumn("rank", F.row_number().over(Window.orderBy(v, F.col("id"))))
    assert sorted(got.select("id", "rank").collect()) == sorted(want.select("id", "rank").collect())


@pytest.mark.parametrize("rows_per_bucket", [3, 250])
def test_weighted_running_total_with_grand_total(values, rows_per_bucket):
    got = ordered_prefix(
        values, [("m", False), ("id", True)], weight="m", prefix="running", total="total", rows_per_bucket=rows_per_bucket
    )
    w = Window.orderBy(F.col("m").desc_nulls_last(), F.col("id")).rowsBetween(Window.unboundedPreceding, 0)
    want = values.withColumn("running", F.sum("m").over(w))
    total = values.agg(F.sum("m")).first()[0]
    g = {r["id"]: (r["running"], r["total"]) for r in got.collect()}
    for r in want.collect():
        assert g[r["id"]] == (r["running"], total)


def test_quartiles_match_ntile_for_every_size(spark):
    numbers = spark.range(1, 60).select(F.col("id").alias("n"), F.explode(F.sequence(F.lit(1), "id")).alias("rank"))
    tiles = numbers.select("n", "rank", F.ntile(4).over(Window.partitionBy("n").orderBy("rank")).alias("q"))
    for r in tiles.collect():
        assert r.q == 1 + sum(first < r["rank"] for first in first_places(r.n)), r


def test_result_does_not_depend_on_partitioning(values):
    order = [("v", True), ("id", True)]
    a = ordered_prefix(values.repartition(1), order, prefix="rank", rows_per_bucket=50)
    b = ordered_prefix(values.repartition(13), order, prefix="rank", rows_per_bucket=50)
    assert sorted(a.select("id", "rank").collect()) == sorted(b.select("id", "rank").collect())


@pytest.mark.parametrize("rows_per_bucket", [100, 5000])
def test_a_running_total_without_written_rows(values, rows_per_bucket):
    order = [("m", False), ("id", True)]
    got = running_total(values, order, "m", at_most=3000, rows_per_bucket=rows_per_bucket)
    want = ordered_prefix(values, order, weight="m", total="total")
    assert sorted(got.select("id", "prefix", "total").collect()) == sorted(want.select("id", "prefix", "total").collect())


@pytest.mark.parametrize("ascending", [True, False])
def test_a_row_is_found_by_counting(values, ascending):
    v = F.col("v").asc_nulls_first() if ascending else F.col("v").desc_nulls_last()
    ordered = [tuple(r) for r in values.orderBy(v, "id").select("v", "id").collect()]
    for place in (0, 1000, 1999):
        assert row_at(values, [("v", ascending), ("id", True)], place, 2000, few=60) == ordered[place]
