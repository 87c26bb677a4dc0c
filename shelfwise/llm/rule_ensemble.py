"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Small regression trees are boosted on labelled documents; every path of a tree is
a rule, a conjunction of comparisons such as `symbols > 0.05 and lines <= 3`. A
logistic model with an L1 penalty weighs the rules, and most weights end at zero.
What remains is compiled into one Spark column expression, which scores all
documents without any Python.

Null texts count as empty and get a score like any other. Labels that are null
are skipped; of several labels of one doc_id the lowest holds. Without enough
labels of both kinds to find a rule, the score is the share of label 1 among the labels, or 0.5 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.divergence_rules import repeated_lines, repeated_words
from shelfwise.llm.frames import table
from shelfwise.llm.text import Texts, listed, slices
from shelfwise.sources.workspace import materialize

FEATURES = [
    "words", "word_length", "capitals", "digits", "symbols", "bars", "exclamations", "stops", "beyond_ascii",
    "echoes", "repeated_words", "repeated_lines", "line_words", "short_words",
]
SAMPLE_ROWS = 20_000
TREES, DEPTH, CUTS, LEAST_ROWS = 24, 3, 24, 20
PENALTY = 0.001
FOLDS = 5
THRESHOLD = 0.3

Rule = tuple[tuple[str, str, float], ...]


def measured(texts: Texts) -> np.ndarray:
    """The FEATURES of each text; shares are 0 for a text without words."""
    starts, ends = texts.words()
    rows, n = texts.rows(starts), texts.count(starts)
    some = np.maximum(n, 1)
    length = ends - starts
    h = texts.hashes(starts, ends)
    echo = np.zeros(len(starts), bool)
    echo[1:] = (h[1:] == h[:-1]) & (rows[1:] == rows[:-1])
    chars = np.maximum(np.bincount(rows, length, len(texts)), 1)
    share = lambda characters: texts.count_where(texts.is_in(listed(characters))) / chars
    breaks = texts.count_where(texts.codes == 10)
    return np.column_stack([
        np.log1p(n), chars / some, share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), share("0123456789"), share("#*$%&<>"),
        share("|"), share("!"), share("."), texts.count_where(texts.ascii == 128) / chars,
        np.bincount(rows, echo, len(texts)) / some, repeated_words(texts, starts, ends) / some,
        repeated_lines(texts) / (breaks + 1), np.log1p(n / (breaks + 1)), np.bincount(rows, length <= 3, len(texts)) / some,
    ])


def features(docs: DataFrame) -> DataFrame:
    """doc_id and the FEATURES of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text")):
                ids = batch.column("doc_id").slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, measured(texts).T.copy())], ["doc_id", *FEATURES])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(measure, "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES))


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    """Whether the rule holds, for each row of features."""
    out = np.ones(len(x), bool)
    for name, sign, cut in rule:
        column = x[:, FEATURES.index(name)]
        out &= column <= cut if sign == "<=" else column > cut
    return out


def grow(x: np.ndarray, target: np.ndarray, rows: np.ndarray, path: Rule, rules: list[Rule], fitted: np.ndarray) -> None:
    """Split the rows where the squared error falls most, down to DEPTH; note each path and each leaf's mean."""
    if path:
        rules.append(path)
    best = (1e-9, None, 0.0)
    if len(path) < DEPTH and len(rows) >= 2 * LEAST_ROWS:
        t, total = target[rows], target[rows].sum()
        for j in range(x.shape[1]):
            column = x[rows, j]
            cuts = np.unique(np.quantile(column, np.linspace(0.01, 0.99, CUTS)))
            place = np.searchsorted(cuts, column)
            n = np.cumsum(np.bincount(place, minlength=len(cuts) + 1))[:-1]
            s = np.cumsum(np.bincount(place, t, len(cuts) + 1))[:-1]
            fits = (n >= LEAST_ROWS) & (len(rows) - n >= LEAST_ROWS)
            gain = np.where(fits, s**2 / np.maximum(n, 1) + (total - s) ** 2 / np.maximum(len(rows) - n, 1), 0) - total**2 / len(rows)
            if gain.max() > best[0]:
                best = (gain.max(), j, cuts[gain.argmax()])
    gain, j, cut = best
    if j is None:
        fitted[rows] = target[rows].mean()
        return
    left = x[rows, j] <= cut
    for sign, side in (("<=", left), (">", ~left)):
        grow(x, target, rows[side], (*path, (FEATURES[j], sign, float(cut))), rules, fitted)


def extract_rules(x: np.ndarray, y: np.ndarray) -> list[Rule]:
    """The paths of boosted trees, each fitted to what its predecessors leave unexplained."""
    rules: list[Rule] = []
    margin = np.zeros(len(y))
    for _ in range(TREES):
        fitted = np.zeros(len(y))
        grow(x, y - 1 / (1 + np.exp(-margin)), np.arange(len(y)), (), rules, fitted)
        margin += 2 * fitted
    return list(dict.fromkeys(rules))


def lasso(z: np.ndarray, y: np.ndarray, penalty: float = PENALTY, steps: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and weights of an L1-penalised logistic model, by accelerated proximal gradient steps."""
    z1 = np.column_stack([np.ones(len(z)), z])
    rate = 4 * len(z) / np.linalg.norm(z1, 2) ** 2
    w = ahead = np.zeros(z1.shape[1])
    t = 1.0
    for _ in range(steps):
        new = ahead - rate * z1.T @ (1 / (1 + np.exp(-z1 @ ahead)) - y) / len(y)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = new + (t - 1) / after * (new - w), new, after
    return float(w[0]), w[1:]


@dataclass
class RuleEnsemble:
    """Weighted rules; `score` is a plain Spark expression over the FEATURES."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            fits = F.lit(True)
            for name, sign, cut in rule:
                fits = fits & (F.col(name) <= cut if sign == "<=" else F.col(name) > cut)
            total = total + F.when(fits, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> RuleEnsemble:
    rules = extract_rules(x, y) if len(y) and y.min() < y.max() else []
    if not rules:
        share = np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999)
        return RuleEnsemble(float(np.log(share / (1 - share))), {})
    intercept, weights = lasso(np.column_stack([holds(r, x) for r in rules]).astype(float), y)
    return RuleEnsemble(intercept, {r: float(w) for r, w in zip(rules, weights, strict=True) if w})


def held_out() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % FOLDS == 0


def classify(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, held_out, score and predicted of every document.

    Rules are fitted on at most `sample_rows` labelled documents outside the
    held-out fold, those with the lowest hash of their doc_id; all documents are
    scored.
    """
    every = materialize(features(docs))
    marks = labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    sample = every.where(~held_out()).join(marks, "doc_id").orderBy(F.xxhash64("doc_id"), *FEATURES).limit(sample_rows)
    rows = np.array(sample.select(*FEATURES, F.col("quality").cast("double")).collect(), float).reshape(-1, len(FEATURES) + 1)
    score = fit(rows[:, :-1], rows[:, -1]).score()
    return every.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels."""
    return classify(table(spark, folder, "documents"), table(spark, folder, "labels"))
