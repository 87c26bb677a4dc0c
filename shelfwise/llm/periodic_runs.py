"""Runs in which a text repeats the same few words over and over.

A run is a stretch of consecutive words that repeats with its smallest period, at
least MIN_REPEATS times and over at least MIN_WORDS words, and that no neighbouring
word extends. Runs of one text are found from its word suffixes:

1. Suffixes are sorted, and neighbours compared for the number of words they share.
2. Suffixes are united into classes by decreasing number of shared words, with
   union-find. Each class keeps the places of its suffixes in order.
3. When a union brings two places side by side whose distance is at most the number
   of words they share, the text between them repeats: a run with that distance as
   its period. In between no third place of the class lies, so no period is smaller.

Texts in which no few words in a row occur twice have no runs, and are not sorted.
Words are split at ASCII white space. Null texts count as empty and have no runs.
Every row has its own result, repeated and null doc_ids as well. Other columns play
no part. An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import MULTIPLIER, mixed

MIN_WORDS, MIN_REPEATS = 6, 4
#: Words that the first two periods of any run share at least, by the two minima.
LEAST_SHARED = min(max(MIN_WORDS - p, (MIN_REPEATS - 1) * p) for p in range(1, MIN_WORDS + 1))
CHUNK = 1024


def any_repeat(words: np.ndarray, length: int) -> bool:
    """Whether some `length` words in a row may occur twice; a chance match of hashes costs work only."""
    n = len(words) - length + 1
    if n < 2:
        return False
    h = np.zeros(n, np.uint64)
    for i in range(length):
        h = mixed(h * MULTIPLIER + words[i : i + n].astype(np.uint64) + np.uint64(1))
    h.sort()
    return bool((h[1:] == h[:-1]).any())


def sorted_suffixes(words: np.ndarray) -> np.ndarray:
    """Starts of all suffixes, so that those with a common beginning stand together."""
    n, step = len(words), 1
    _, rank = np.unique(words, return_inverse=True)
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, np.int64)
        rank[order] = new
        step *= 2
        if new[-1] == n - 1 or step >= n:
            return order


def shared_words(words: list[int], order: list[int]) -> list[int]:
    """For each sorted suffix, how many first words it shares with the one before it."""
    n = len(words)
    before = [-1] * n
    for a, b in zip(order, order[1:]):
        before[b] = a
    shared, same = [0] * n, 0
    for i, j in enumerate(before):
        if j < 0:
            same = 0
            continue
        most = n - max(i, j)
        while same < most and words[i + same] == words[j + same]:
            same += 1
        shared[i] = same
        same = max(0, same - 1)
    return [shared[i] for i in order]


class Places:
    """An ordered set of places, in chunks, so that adding one moves few others."""

    __slots__ = ("chunks", "size")

    def __init__(self, place: int):
        self.chunks, self.size = [[place]], 1

    def add(self, place: int) -> tuple[int, int]:
        """Add a place; returns its neighbours, or the place itself where it has none."""
        chunks = self.chunks
        c = 0 if len(chunks) == 1 else max(0, bisect_left(chunks, place, key=lambda x: x[0]) - 1)
        chunk = chunks[c]
        at = bisect_left(chunk, place)
        below = chunk[at - 1] if at else place
        above = chunk[at] if at < len(chunk) else chunks[c + 1][0] if c + 1 < len(chunks) else place
        chunk.insert(at, place)
        self.size += 1
        if len(chunk) > 2 * CHUNK:
            chunks[c : c + 1] = [chunk[:CHUNK], chunk[CHUNK:]]
        return below, above


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, in order."""
    if not any_repeat(words, LEAST_SHARED):
        return []
    order = sorted_suffixes(words).tolist()
    listed = words.tolist()
    shared = np.array(shared_words(listed, order))
    links = np.flatnonzero(shared >= LEAST_SHARED)
    links = links[np.argsort(-shared[links], kind="stable")]
    parent: dict[int, int] = {}
    classes: dict[int, Places] = {}
    runs = []

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    for r, same in zip(links.tolist(), shared[links].tolist()):
        a, b = root(order[r - 1]), root(order[r])
        large, small = (classes.pop(x, None) or Places(x) for x in (a, b))
        if large.size < small.size:
            large, small, a, b = small, large, b, a
        parent[b] = a
        classes[a] = large
        places = [p for chunk in small.chunks for p in chunk]
        for last, place, following in zip([-1, *places], places, [*places[1:], len(words)]):
            below, above = large.add(place)
            # Places that were side by side before the union are not new neighbours.
            for first, second in ((below if below > last else place, place), (place, above if above < following else place)):
                period = second - first
                if 0 < period * (MIN_REPEATS - 1) <= same and same + period >= MIN_WORDS:
                    if not first or listed[first - 1] != listed[second - 1]:  # else the run starts earlier
                        runs.append((first, same + period, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run repeats: each run keeps its first period, unless another one drops it."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return b" ".join(words)


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, `runs` in order of start and period, and `collapsed`, the words that remain without repeats."""
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, left = [], []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode().split()  # bytes are split at ASCII white space only
                numbers: dict[bytes, int] = {}
                runs = runs_of(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                left.append(collapsed(words, runs).decode())
            columns = [batch.column("doc_id"), pa.array(found, pa.list_(run)), pa.array(left, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {kind}, runs array<struct<start long, length long, period long>>, collapsed string")
