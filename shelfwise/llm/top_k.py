"""Exact top-k search over vectors by reading sorted lists, without random access.

Every block of candidates keeps, for each dimension, its values in order. A query
reads all lists in step, each from the end that raises its score. A candidate's
values that were read count in full; those not yet read lie between the list's far
end and its frontier, which gives lower and upper score bounds. Candidates whose
upper bound lies below the k-th best lower bound can't qualify. Reading stops once
few others are left, and these get their final scores. Blocks report k rows a
query, and the best k of those are the answer.

Vectors that are null or hold null or non-finite components take no part. Vectors
are compared with those of the same length only. Of several vectors with one
vec_id the lowest counts. Of equal scores the smaller vec_id wins. Fewer than k
candidates give fewer rows; empty tables none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import parts, table
from shelfwise.sources.workspace import materialize

SCALE = 256
K = 5
QUERY_STEP = 50
BLOCK_ROWS = 4096
QUERY_ROWS = 1024
#: Shares of the lists after which bounds are compared. With many dimensions of like
#: weight, most candidates drop out between 0.7 and 0.9, so steps are fine there.
DEPTHS = (0.3, 0.6, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 1.0)
FEW = 0.1


def bounds(queries: np.ndarray, block: np.ndarray, lists: np.ndarray, depth: float) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper score bounds of all queries and candidates after reading a share of each list.

    A list is read from its top where the query's component is positive, else from
    its bottom. Whole numbers below 2**53 are exact in double precision.
    """
    if depth >= 1:
        return (scores := queries @ block.T), scores
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    read = int(depth * len(block))
    top, bottom = lists[len(block) - 1 - read], lists[read]
    least = up @ np.where(block >= top, block, lists[0]).T + down @ np.where(block <= bottom, block, lists[-1]).T
    most = up @ np.maximum(block, top).T + down @ np.minimum(block, bottom).T
    return least, most


def best_of_block(
    queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Query id, candidate ids and scores of the block's k best candidates for each query."""
    lists = np.sort(block, axis=0)
    left = np.arange(len(queries))
    for depth in DEPTHS:
        least, most = bounds(queries[left], block, lists, depth)
        own = ids == query_ids[left, None]
        least, most = np.where(own, -np.inf, least), np.where(own, -np.inf, most)
        kth = np.partition(least, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(left), -np.inf)
        could = (most >= kth[:, None]) & ~own
        stop = (could.sum(axis=1) <= max(k, FEW * len(ids))) | (depth >= 1)
        for q, candidates in zip(left[stop], could[stop], strict=True):
            at = np.flatnonzero(candidates)
            scores = block[at] @ queries[q]
            best = np.lexsort((ids[at], -scores))[:k]
            yield query_ids[q], ids[at][best], scores[best]
        left = left[~stop]
        if not len(left):
            return


def search(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k best other vectors, by integer inner product."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = materialize(
        vectors.where("vec_id is not null and embedding is not null").where(finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
        .select("vec_id", whole.alias("v"), F.size("embedding").alias("n"), is_query.alias("is_query"))
    )
    blocks, query_blocks = parts(rows.count(), BLOCK_ROWS), parts(rows.where("is_query").count(), QUERY_ROWS)
    key = F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("vec_id", "v", "n", F.pmod(key, F.lit(blocks)).cast("int").alias("b"), every(query_blocks).alias("q"))
    queries = rows.where("is_query").select(
        "vec_id", "v", "n", F.pmod(key, F.lit(query_blocks)).cast("int").alias("q"), every(blocks).alias("b")
    )

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            a, b = (np.stack(x["v"].to_numpy()) for x in (asked, held))
            found = list(best_of_block(a, asked["vec_id"].to_numpy(), b, held["vec_id"].to_numpy(), k))
        return pd.DataFrame({
            "query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype("int64"),
            "vec_id": np.concatenate([i for _, i, _ in found] or [[]]).astype("int64"),
            "score": np.concatenate([s for _, _, s in found] or [[]]).astype("int64"),
        })

    best = (
        queries.groupBy("n", "q", "b").cogroup(candidates.groupBy("n", "q", "b"))
        .applyInPandas(compare, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best other vectors for every vector whose id is divisible by 50."""
    return search(table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
