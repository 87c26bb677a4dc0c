"""Quality rules: how far a document's histograms lie from those of real text.

Each document is reduced to two histograms: character classes, and common words
of some languages with one bin for all other words. The documents that pass the
plain base rules give each language its reference histograms. A document is kept
if, for some language, the Jensen-Shannon distance of both histograms to the
language's references stays within the limits. Word histograms of short texts are
mostly noise, so the word test only applies from `min_words_to_compare` words on.

Null and empty texts have no words; they fail the base rules. Repeated doc_ids
give a row each. Other columns of the input are ignored. Without any document
that passes the base rules there are no references, and nothing is rejected
beyond the base rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.frames import table
from shelfwise.llm.text import Texts, listed, repeated, slices
from shelfwise.sources.workspace import materialize

#: Frequent function words by language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "en": "the of and to a in is that for it as was with be by on not he his are this at from",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
    "fr": "de la le et les des en un du une que est pour qui dans a par sur au pas plus",
}
VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
SYMBOLS = "#*$%&|<>"
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\v\f\r", ".,;:'\"!?-()", SYMBOLS]
MIN_WORDS = 50
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.34
MIN_WORDS_TO_COMPARE = 100

COUNTS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def hashed_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes in ascending order, and the place of each in the list."""
    texts = Texts(words)
    h = texts.hashes(texts.bounds[:-1], texts.bounds[1:])
    order = np.argsort(h)
    return h[order], order


def repeated_words(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words of each text in 3-word windows that the text has twice or more."""
    rows = texts.rows(starts)
    whole = np.flatnonzero(rows[2:] == rows[:-2])
    h = texts.hashes(starts, ends)
    with np.errstate(over="ignore"):
        window = (h[whole] * np.uint64(3) + h[whole + 1]) * np.uint64(5) + h[whole + 2] * np.uint64(7)
        window = window ^ ((rows[whole] + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    again = whole[repeated(window)]
    inside = np.zeros(len(starts), bool)
    for shift in range(3):
        inside[again + shift] = True
    return np.bincount(rows[inside], minlength=len(texts))


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    starts, ends = texts.lines()
    words, _ = texts.words()
    filled = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    starts, ends = starts[filled], ends[filled]
    rows = texts.rows(starts)
    keys = texts.hashes(starts, ends) ^ ((rows + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(rows, minlength=len(texts)) - np.bincount(rows[first], minlength=len(texts))


def class_counts(texts: Texts) -> np.ndarray:
    """Characters by class for each text; the last class is everything beyond the listed ones."""
    named = np.stack([texts.count_where(texts.is_in(listed(c))) for c in CLASSES], axis=1)
    return np.column_stack([named, np.diff(texts.bounds) - named.sum(axis=1)])


def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, place = hashed_words(VOCABULARY)
    for batch in batches:
        done = 0
        for texts in slices(batch.column("text")):
            starts, ends = texts.words()
            n = texts.count(starts)
            trimmed = ends - texts.is_in(listed(".,;:!?"))[ends - 1] if len(ends) else ends
            h = texts.lowered().hashes(starts, trimmed)
            at = np.minimum(np.searchsorted(known, h), len(known) - 1)
            bins = np.where(known[at] == h, place[at], len(VOCABULARY))
            width = len(VOCABULARY) + 1
            words = np.bincount(texts.rows(starts) * width + bins, minlength=len(texts) * width).reshape(-1, width)
            chars = np.concatenate([[0], np.cumsum(ends - starts)])
            columns = [
                n,
                np.diff(chars[np.searchsorted(starts, texts.bounds)]),
                texts.count_where(texts.is_in(listed(SYMBOLS))),
                repeated_lines(texts),
                repeated_words(texts, starts, ends),
            ]
            ids = batch.column("doc_id").slice(done, len(texts))
            done += len(texts)
            arrays = [pa.array(c.astype(np.int64)) for c in columns]
            lists = [pa.array(list(c.astype(np.float64)), pa.list_(pa.float64())) for c in (class_counts(texts), words)]
            yield pa.RecordBatch.from_arrays([ids, *arrays, *lists], [*COUNTS, "classes", "words"])


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of p to q; counts are made into shares."""
    p = p / np.maximum(p.sum(axis=-1, keepdims=True), 1)
    q = q / max(q.sum(), 1)
    middle = (p + q) / 2

    def part(x):
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=-1)

    return np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1))


def base_failed():
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def references(measured: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Class and word histograms of each language, summed over the documents that pass the base rules.

    A document counts for the language most of whose common words it uses; the
    result has one row per listed language, whatever the corpus holds.
    """
    hits = [
        F.struct(sum(F.col("words")[VOCABULARY.index(w)] for w in words.split()).alias("n"), F.lit(name).alias("language"))
        for name, words in COMMON_WORDS.items()
    ]
    sums = [F.sum(F.col("classes")[i]) for i in range(len(CLASSES) + 1)]
    sums += [F.sum(F.col("words")[i]) for i in range(len(VOCABULARY) + 1)]
    found = measured.where(~base_failed()).groupBy(F.greatest(*hits)["language"].alias("language")).agg(*sums)
    cut = len(CLASSES) + 2
    return [(np.array(r[1:cut], float), np.array(r[cut:], float)) for r in sorted(found.collect())]


def judge(
    docs: DataFrame,
    max_class_distance: float = MAX_CLASS_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
    min_words_to_compare: int = MIN_WORDS_TO_COMPARE,
) -> DataFrame:
    """One row per document: its statistics, both distances to the nearest language, and the verdict `kept`."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = ", ".join(f"{c} long" for c in COUNTS)
    measured = materialize(rows.mapInArrow(statistics, f"{counts}, classes array<double>, words array<double>"))
    models = references(measured)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            classes, words = (
                batch.column(c).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) for c in ("classes", "words")
            )
            best = np.zeros((batch.num_rows, 2))
            if models:
                long_enough = words.sum(axis=1) >= min_words_to_compare
                each = np.stack(
                    [np.column_stack([distance(classes, c), distance(words, w) * long_enough]) for c, w in models], axis=1
                )
                excess = (each / [max_class_distance, max_word_distance]).max(axis=2)
                best = each[np.arange(len(each)), excess.argmin(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in COUNTS), pa.array(best[:, 0]), pa.array(best[:, 1])],
                [*COUNTS, "class_distance", "word_distance"],
            )

    near = (F.col("class_distance") <= max_class_distance) & (F.col("word_distance") <= max_word_distance)
    return (
        measured.mapInArrow(compare, f"{counts}, class_distance double, word_distance double")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & near)
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document of the corpus."""
    columns = [*COUNTS, "base_failed", "kept", "class_distance", "word_distance"]
    return judge(table(spark, folder, "documents")).select(*columns)
