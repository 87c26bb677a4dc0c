"""Approximate nearest vectors by counting collisions of random projections.

Every block of candidates keeps one sorted array for each random projection. A query
opens a window around its own projection in each array and widens all windows in
step; a wider window holds the narrower one's entries, so only the new ones are read
and no hash is computed again. Vectors that lie in THRESHOLD of the windows or more
are verified: they get their true cosine. On unit vectors, one at distance `radius`
lies in a window of half-width WIDTH * `radius` with the probability COLLISION, so
that the threshold misses few vectors within the radius. The search stops once the k-th best
verified distance lies within it. Blocks report k rows a query, and the best k of
those are the answer.

Each vector is sent to its block once, and each query to every block, where it is
answered as it comes in, so that a task holds one block and one batch of queries.

Vectors that are null, zero or hold null or non-finite components take no part.
Vectors are compared with those of the same length only. Of several vectors with one
vec_id the lowest counts. Of equal scores the smaller vec_id wins. Fewer than k
candidates give fewer rows; empty tables none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import parts, table
from shelfwise.sources.workspace import materialize

K = 5
QUERY_STEP = 50
BLOCK_ROWS = 8192
QUERY_ROWS = 256
PROJECTIONS, WIDTH = 80, 1.5
#: Share of the windows that hold a vector at distance `radius`: |N(0, 1)| <= WIDTH.
COLLISION = math.erf(WIDTH / math.sqrt(2))
#: A share of windows that such a vector reaches in 98 of 100 cases.
THRESHOLD = COLLISION - 2.05 * math.sqrt(COLLISION * (1 - COLLISION) / PROJECTIONS)
#: Distances at which the cosine of unit vectors is 1/16 lower than at the one before.
RADII = np.sqrt(np.arange(1, 33) / 8)
SEED = 11


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors multiplied by powers of two, so that their squares neither overflow nor vanish."""
    _, power = np.frexp(np.abs(vectors).max(axis=1))
    return np.ldexp(vectors, -power[:, None])


class Block:
    """The vectors of a block with a sorted array of their values for each projection."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, scaled(vectors)
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        self.directions = np.random.default_rng(SEED).normal(size=(PROJECTIONS, vectors.shape[1]))
        values = self.directions @ (self.vectors / self.norms[:, None]).T
        order = np.argsort(values, axis=1)
        self.values, self.order = np.take_along_axis(values, order, axis=1), list(order)

    def cosines(self, at: np.ndarray, query: np.ndarray, norm: float) -> np.ndarray:
        """Row sums, unlike matrix products, give equal vectors equal scores."""
        return (self.vectors[at] * query).sum(axis=1) / (self.norms[at] * norm)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each query's id, and ids and cosines of the k vectors found nearest to it, without its own."""
        queries = scaled(queries)
        norms = np.sqrt((queries**2).sum(axis=1))
        centres = self.directions @ (queries / norms[:, None]).T
        windows = centres[:, :, None] + WIDTH * np.concatenate([-RADII[::-1], RADII])
        # For each query and radius, from where to where its window reaches in each array.
        reach = np.stack([np.searchsorted(v, w) for v, w in zip(self.values, windows, strict=True)], axis=-1)
        lows, highs = reach[:, len(RADII) - 1 :: -1].tolist(), reach[:, len(RADII) :].tolist()
        for query_id, query, norm, low, high in zip(query_ids.tolist(), queries, norms, lows, highs, strict=True):
            yield query_id, *self.widen(self.ids == query_id, query, norm, low, high, k)

    def widen(self, seen: np.ndarray, query: np.ndarray, norm: float, lows: list, highs: list, k: int) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(self.ids), np.int64)
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        start = end = lows[0]
        for radius, low, high in zip(RADII, lows, highs, strict=True):
            fresh = [o[a:b] for o, a, b in zip(self.order, low, start, strict=True)]
            fresh += [o[a:b] for o, a, b in zip(self.order, end, high, strict=True)]
            counts += np.bincount(np.concatenate(fresh), minlength=len(counts))
            start, end = low, high
            reached = (counts >= THRESHOLD * PROJECTIONS) | (radius == RADII[-1])  # no vector lies beyond the last one
            new = np.flatnonzero(reached & ~seen)
            seen[new] = True
            found, scores = np.concatenate([found, new]), np.concatenate([scores, self.cosines(new, query, norm)])
            best = np.lexsort((self.ids[found], -scores))[:k]
            found, scores = found[best], scores[best]
            if len(found) == k and 2 - 2 * scores[-1] <= radius**2:
                break
        return self.ids[found], scores


def valid(vectors: DataFrame) -> DataFrame:
    """vec_id and v, a vector of doubles with a direction, once for each vec_id."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return (
        vectors.where("vec_id is not null and embedding is not null").where(finite & F.exists("embedding", lambda x: x != 0))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").cast("array<double>").alias("v"))
    )


def search(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """query_id, rank, vec_id and score of the k other vectors found nearest to each query by cosine."""
    rows = materialize(valid(vectors).withColumn("is_query", is_query))
    blocks = parts(rows.count(), BLOCK_ROWS)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    held = rows.select("vec_id", "v", F.lit(False).alias("asks"), block.alias("block"))
    asked = rows.where("is_query").select("vec_id", "v", F.lit(True).alias("asks"), every.alias("block"))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, vectors, held = None, [], [], None
        for batch in batches:
            names = ("n", "block", "asks", "vec_id")
            n, at, asks, vec_id = (batch.column(c).to_numpy(zero_copy_only=False) for c in names)
            edges = np.flatnonzero((np.diff(n) != 0) | (np.diff(at) != 0) | (asks[1:] != asks[:-1])) + 1
            found = []
            for a, b in zip([0, *edges], [*edges, len(n)], strict=True):
                if b == a:
                    continue
                if key != (n[a], at[a]):
                    key, ids, vectors, held = (n[a], at[a]), [], [], None
                some = batch.column("v").slice(a, b - a).flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)
                if not asks[a]:
                    ids.append(vec_id[a:b])
                    vectors.append(some)
                elif ids:
                    held = held or Block(np.concatenate(ids), np.concatenate(vectors))
                    for c in range(0, b - a, QUERY_ROWS):
                        found += held.nearest(vec_id[a:b][c : c + QUERY_ROWS], some[c : c + QUERY_ROWS], k)
            columns = [
                np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64),
                np.concatenate([i for _, i, _ in found] or [[]]).astype(np.int64),
                np.concatenate([s for _, _, s in found] or [[]]).astype(np.float64),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    best = (
        held.union(asked).withColumn("n", F.size("v")).repartition(2 * blocks, "n", "block")
        .sortWithinPartitions("n", "block", "asks").mapInArrow(answer, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar other vectors found for every vector whose id is divisible by 50."""
    return search(table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
