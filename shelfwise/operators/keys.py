"""Surrogate keys: consecutive ids in a stated order, as an identity column gives.

Rows equal in every column are interchangeable, so the batch is first reduced
to distinct rows with their multiplicity. A distributed running total of the
multiplicities (see `ordered_prefix`) gives each distinct row its first id.
Distinct rows are then expanded back in bounded chunks, so a row repeated a
billion times is spread over many tasks rather than exploded in one. The ids do
not depend on partitioning or reruns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ranking import ordered_prefix


def assign_keys(
    df: DataFrame,
    key: str,
    order: Sequence[tuple[str, bool]],
    start: int = 1,
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Add `key` = start, start + 1, ... following `order` (ascending sorts NULL first).

    Columns not named in `order` break ties ascending; the key comes first in
    the output, followed by the input columns.
    """
    columns = list(df.columns)
    named = [c for c, _ in order]
    full_order = list(order) + [(c, True) for c in columns if c not in named]
    distinct = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    placed = ordered_prefix(distinct, full_order, weight="_copies", prefix="_last")
    first = F.col("_last") - F.col("_copies") + F.lit(start)
    chunks = placed.select(
        *columns,
        first.alias("_first"),
        "_copies",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.call_function("div", F.col("_copies") - 1, F.lit(chunk_rows)))).alias("_chunk"),
    )
    spread = chunks.repartition(F.xxhash64(*columns, F.col("_chunk")))
    chunk_first = F.col("_first") + F.col("_chunk") * F.lit(chunk_rows)
    chunk_size = F.least(F.lit(chunk_rows).cast("bigint"), F.col("_copies") - F.col("_chunk") * F.lit(chunk_rows))
    ids = spread.select(
        *columns,
        F.explode(F.sequence(chunk_first, chunk_first + chunk_size - 1)).alias(key),
    )
    return ids.select(F.col(key).cast("bigint").alias(key), *columns)
