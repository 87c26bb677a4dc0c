"""Packing of tokenised documents into training sequences by length patterns.

A pattern is a set of few lengths that fill a sequence exactly. How often to repeat
each pattern is a non-negative least-squares fit to the histogram of lengths. The
repeats are rounded, and what the patterns leave over is packed by best fit. All of
this works on the histogram, whose size is bounded by the sequence length; Spark
then numbers the documents of each length and looks up their places.

A document is its token ids and a closing id. Only longer ones than a sequence are
cut, so that all pieces but the first fill a sequence. Null texts count as empty
and still have their closing id. Repeated doc_ids are packed row by row.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.byte_pairs import encoder
from shelfwise.llm.frames import numbered, table, tokenizer_file
from shelfwise.llm.text import slices
from shelfwise.sources.workspace import materialize

SEQUENCE = 1024
CLOSING_ID = 2
FIT_STEPS = 300

#: Lengths in a sequence, each with how often it occurs there.
Pattern = tuple[tuple[int, int], ...]


def patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All sets of one to three of the lengths that fill a sequence, a row each, padded with 0."""
    there = np.zeros(size + 1, bool)
    there[lengths] = True
    there[0] = True
    low, middle = (x.ravel() for x in np.meshgrid(np.arange(size + 1), np.arange(size + 1), indexing="ij"))
    high = size - low - middle
    fits = (low <= middle) & (middle <= high)
    rows = np.column_stack([low, middle, high])[fits]
    return rows[there[rows].all(axis=1)]


def fit_repeats(rows: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Repeats of the patterns, none negative, whose lengths come closest to the histogram in squares.

    Multiplicative steps keep the repeats positive and never raise the error.
    """
    size = len(histogram)
    weight = histogram.astype(float)
    weight[0] = 0
    gather = lambda x: x[rows].sum(axis=1)
    repeats = weight[rows].max(axis=1) / np.maximum(np.bincount(rows.ravel(), minlength=size)[rows].max(axis=1), 1) + 1e-3
    wanted = gather(weight)
    for _ in range(FIT_STEPS):
        made = np.bincount(rows.ravel(), np.repeat(repeats, rows.shape[1]), size)
        made[0] = 0
        repeats *= wanted / np.maximum(gather(made), 1e-12)
    return repeats


def best_fit(left: np.ndarray, size: int) -> list[tuple[Pattern, int]]:
    """Pack counts of lengths, longest first, each into the fullest sequences that still have room."""
    room: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        for space in range(length, size):
            groups = room.pop(space, [])
            while groups and n:
                pattern, times = groups.pop()
                fits = min(space // length, n)
                used = min(times, n // fits)
                room[space - fits * length].append(((*pattern, (length, fits)), used))
                n -= used * fits
                if times > used:
                    groups.append((pattern, times - used))
            room[space] += groups
            if not n:
                break
        each = size // length
        for fits, times in ((each, n // each), (n % each, 1)):
            if fits and times:
                room[size - fits * length].append((((length, fits),), times))
    return [group for groups in room.values() for group in groups]


def plan(histogram: np.ndarray, size: int = SEQUENCE) -> list[tuple[Pattern, int]]:
    """Patterns and repeats that use up the histogram; histogram[n] counts the pieces of n tokens."""
    left = histogram.astype(np.int64).copy()
    out: list[tuple[Pattern, int]] = []
    rows = patterns(np.flatnonzero(left), size)
    if len(rows):
        repeats = fit_repeats(rows, left)
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] < 0.5:
                break
            lengths, times = np.unique(rows[i][rows[i] > 0], return_counts=True)
            n = min(round(repeats[i]), int((left[lengths] // times).min()))
            if n:
                left[lengths] -= n * times
                out.append((tuple(zip(lengths.tolist(), times.tolist(), strict=True)), n))
    return out + best_fit(left, size)


def places(planned: list[tuple[Pattern, int]], stride: int) -> np.ndarray:
    """Where the pieces of each length go: rows of first number, times, first sequence and offset.

    The first number of a row holds its length as well, as length * stride + number.
    """
    used: dict[int, int] = defaultdict(int)
    out, sequence = [], 0
    for pattern, repeats in planned:
        offset = 0
        for length, times in pattern:
            out.append((length * stride + used[length], times, sequence, offset))
            used[length] += repeats * times
            offset += length * times
        sequence += repeats
    return np.array(sorted(out), np.int64).reshape(-1, 4)


def pieces(docs: DataFrame, path: str, size: int = SEQUENCE, closing_id: int = CLOSING_ID) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of every document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        for batch in batches:
            doc_ids, done = batch.column("doc_id"), 0
            for texts in slices(batch.column("text")):
                ids, bounds = coder.encode(texts)
                ids = np.insert(ids, bounds[1:], closing_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                lengths = np.diff(bounds)
                n = -(-lengths // size)
                row = np.repeat(np.arange(len(texts)), n)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                end = lengths[row] - (n[row] - 1 - piece) * size
                start = np.maximum(end - size, 0)
                data = memoryview(ids).cast("B")
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds[row] + start, bounds[row] + end, strict=True)]
                columns = [doc_ids.take(pa.array(row + done)), *map(pa.array, (piece, start, end - start)), pa.array(sums, pa.int64())]
                done += len(texts)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece long, start long, length long, ids_crc32 long").withColumn(
        "piece", F.col("piece").cast("int")
    )


def pack(docs: DataFrame, path: str, size: int = SEQUENCE) -> DataFrame:
    """Every piece of every document with its sequence_id and its offset there."""
    cut = materialize(pieces(docs, path, size))
    counts = cut.groupBy("length").count().collect()
    histogram = np.zeros(size + 1, np.int64)
    histogram[[r["length"] for r in counts]] = [r["count"] for r in counts]
    stride = int(histogram.max()) + 1
    found = places(plan(histogram, size), stride)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            key = length * stride + number
            first, times, sequence, offset = found[np.searchsorted(found[:, 0], key, "right") - 1].T
            along, within = np.divmod(key - first, times)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + along), pa.array(offset + within * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    rows = numbered(cut, "length", ["doc_id", "piece", "start", "ids_crc32"], "number")
    return rows.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in sequences of 1024 tokens, with the vocabulary in TOKENIZER_DIR."""
    return pack(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
