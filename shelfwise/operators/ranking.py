"""Global ranks and running totals without a single-partition window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
`ordered_prefix` computes the same inclusive running total in two levels:

1. Spark's range partitioning (`repartitionByRange`) cuts the rows into
   buckets of consecutive sort positions, from bounds it samples itself; the
   bucket is the partition a row lands in. The tagged rows are written once, so
   every later pass sees the same buckets.
2. Buckets are totalled; the prefix over those few totals gives each bucket
   its offset, and that table of at most `max_buckets` rows is broadcast.
3. A window partitioned by bucket adds the in-bucket running total to the offset.

The bounds only affect balance, never the result. The order must be total;
callers add a unique tie-breaker, so that one hot value cannot fill a bucket.
`bucket_of` places rows against a few explicit boundaries, as an expression.

`running_total` gives the same totals as a plan over its input alone, which reads no
written rows and so suits a view; its buckets have bounds from a sample.
`row_at` finds the row at one place of the order, such as a quartile's first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.calendar import date_literal, ts_literal
from shelfwise.sources.workspace import materialize

OrderSpec = Sequence[tuple[str, bool]]  # (column, ascending); ascending sorts NULL first

# Rows one ordered window may sort in a single task; larger inputs are bucketed.
ROWS_PER_BUCKET = 500_000

# Bounds that one expression compares; Spark doesn't compile much longer ones.
MOST_BOUNDS = 64


def _typed(value: object, dtype: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.TimestampNTZType):
        return ts_literal(value)
    if isinstance(dtype, T.DateType):
        return date_literal(value)
    return F.lit(value).cast(dtype)


def _before(c: Column, ascending: bool, value: object, dtype: T.DataType) -> Column:
    """c sorts strictly before `value` (NULL is the lowest value)."""
    if ascending:
        if value is None:
            return F.lit(False)
        return c.isNull() | F.coalesce(c < _typed(value, dtype), F.lit(False))
    if value is None:
        return c.isNotNull()
    return F.coalesce(c > _typed(value, dtype), F.lit(False))


def _same(c: Column, value: object, dtype: T.DataType) -> Column:
    if value is None:
        return c.isNull()
    return F.coalesce(c == _typed(value, dtype), F.lit(False))


def _row_before(order: OrderSpec, dtypes: dict[str, T.DataType], split: tuple) -> Column:
    acc: Column | None = None
    for (name, ascending), value in reversed(list(zip(order, split))):
        c = F.col(name)
        here = _before(c, ascending, value, dtypes[name])
        acc = here if acc is None else here | (_same(c, value, dtypes[name]) & acc)
    assert acc is not None
    return acc


def bucket_of(order: OrderSpec, dtypes: dict[str, T.DataType], splits: list[tuple]) -> Column:
    """Number of split points at or before the row: a binary search over sorted splits."""

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(_row_before(order, dtypes, splits[mid]), search(lo, mid)).otherwise(
            search(mid + 1, hi)
        )

    return search(0, len(splits))


def _sort_columns(order: OrderSpec) -> list[Column]:
    return [F.col(n).asc_nulls_first() if a else F.col(n).desc_nulls_last() for n, a in order]


def sorted_sample(df: DataFrame, order: OrderSpec, rows: int, *, n: int | None = None, seed: int = 17) -> list[tuple]:
    """About `rows` rows of the order columns of `df`, sorted by `order`; all rows if fewer."""
    n = df.count() if n is None else n
    if n == 0:
        return []
    names = [name for name, _ in order]
    picked = df.select(*names)
    if rows < n:
        picked = picked.sample(withReplacement=False, fraction=rows / n, seed=seed)
    sample = picked.orderBy(*_sort_columns(order)).collect()
    return [tuple(r) for r in sample]


def ordered_prefix(
    df: DataFrame,
    order: OrderSpec,
    *,
    weight: str | None = None,
    prefix: str = "prefix",
    total: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = 4096,
    materialized: bool = False,
) -> DataFrame:
    """Add `prefix`, the running total of `weight` (row count if None) in `order`, inclusive.

    With `total`, also add the grand total of `weight` over all rows. Reads the
    input several times, so it is materialised first unless `materialized`.
    """
    base = df if materialized else materialize(df)
    n = base.count()
    buckets = max(1, min(max_buckets, -(-n // rows_per_bucket)))
    w = F.col(weight) if weight else F.lit(1).cast(T.LongType())
    if buckets == 1:
        return _in_one_window(base, order, w, prefix, total)
    tagged = materialize(
        base.repartitionByRange(buckets, *_sort_columns(order)).withColumn("_bucket", F.spark_partition_id())
    )
    return _in_buckets(tagged, order, w, prefix, total)


def _in_one_window(base: DataFrame, order: OrderSpec, w: Column, prefix: str, total: str | None) -> DataFrame:
    """Running totals of few enough rows for one task."""
    running = Window.orderBy(*_sort_columns(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = base.withColumn(prefix, F.coalesce(F.sum(w).over(running), F.lit(0)))
    return out.withColumn(total, F.sum(w).over(Window.partitionBy())) if total else out


def _in_buckets(tagged: DataFrame, order: OrderSpec, w: Column, prefix: str, total: str | None) -> DataFrame:
    """Running totals of rows whose `_bucket` follows the order."""
    totals = tagged.groupBy("_bucket").agg(F.sum(w).alias("_bucket_total"))
    by_bucket = Window.orderBy("_bucket")
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_total").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_bucket_total").over(Window.partitionBy()).alias("_grand_total"),
    )
    within = (
        Window.partitionBy("_bucket")
        .orderBy(*_sort_columns(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The offsets table has one row per bucket, at most `max_buckets` rows.
    out = tagged.join(F.broadcast(offsets), "_bucket").withColumn(
        prefix, F.col("_offset") + F.coalesce(F.sum(w).over(within), F.lit(0))
    )
    if total:
        out = out.withColumn(total, F.col("_grand_total"))
    return out.drop("_bucket", "_offset", "_grand_total", "_bucket_total")


def running_total(
    df: DataFrame,
    order: OrderSpec,
    weight: str,
    *,
    at_most: int,
    prefix: str = "prefix",
    total: str = "total",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Running and grand total of `weight` in `order`, as a plan that writes nothing; `df` has `at_most` rows."""
    buckets = min(MOST_BOUNDS, -(-at_most // rows_per_bucket))
    if buckets <= 1:
        return _in_one_window(df, order, F.col(weight), prefix, total)
    sample = sorted_sample(df, order, 50 * buckets, n=at_most)
    bounds = sample[:: max(1, len(sample) // buckets)][1:]
    tagged = df.withColumn("_bucket", bucket_of(order, {f.name: f.dataType for f in df.schema.fields}, bounds))
    return _in_buckets(tagged, order, F.col(weight), prefix, total)


def row_at(df: DataFrame, order: OrderSpec, place: int, n: int, few: int = 10_000) -> tuple:
    """The order columns of the row at a place, from 0, among the `n` rows of a stored table.

    A sorted sample brackets the place, and counting the rows below and inside the
    bracket tells where to go on, until `few` rows are left to sort.
    """
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    rows, seed = df.select(*[name for name, _ in order]), 0
    while n > few:
        seed += 1
        sample = sorted_sample(rows, order, max(50, few // 10), n=n, seed=seed)
        if len(sample) < 2:
            continue
        at, margin = place * len(sample) // n, min(len(sample) // 4, int(2 * len(sample) ** 0.5)) or 1
        below = _row_before(order, dtypes, sample[at - margin]) if at >= margin else F.lit(False)
        under = _row_before(order, dtypes, sample[at + margin]) if at + margin < len(sample) else F.lit(True)
        before, reach = rows.agg(F.count_if(below), F.count_if(under)).first()
        if place < before:
            rows, n = rows.where(below), before
        elif place < reach:
            rows, n, place = rows.where(under & ~below), reach - before, place - before
        else:
            rows, n, place = rows.where(~under), n - reach, place - reach
    return tuple(rows.orderBy(*_sort_columns(order)).collect()[place])


def first_places(n: int, tiles: int = 4) -> list[int]:
    """Where, from 0, each part after the first begins when `n` rows are cut as `ntile(tiles)` does.

    Parts hold n div tiles rows each, and the first n mod tiles parts one more.
    """
    size, extra = divmod(n, tiles)
    return [p for t in range(1, tiles) if (p := t * size + min(t, extra)) < n]
