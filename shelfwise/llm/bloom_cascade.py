"""URL filter: exact membership in a rule list by a cascade of Bloom filters.

A rule is a host and a path prefix; it fits its host and all subdomains. The keys
that a url could match are its host's suffixes, each with the path prefixes of the
lengths that rules have. The first level encodes the listed keys. Keys of the
corpus that pass it without being listed are its false positives; the second level
encodes those. Listed keys that pass the second level go to the third, and so on,
until a level has no false positives. A key's answer is the level at which it
first fails: odd levels mean unlisted, even levels listed. Over the keys of the
corpus that the cascade was built for, the answers are exact.

Filters are small arrays inside the expressions, so judging urls needs no join and
no Python. Their size follows the rule list; more keys in the corpus only lower the
first level's error rate, which costs a few bits for each rule.

Null urls, and urls without `://`, have an empty host and path and fit no rule.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.frames import table
from shelfwise.sources.workspace import materialize

RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
MAX_RULES = 100_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path up to a query or fragment; both empty without `://`."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def candidate_keys(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """Every key that could list a url: a suffix of its host at a dot, with a path prefix of one of the lengths."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    cuts = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.char_length(path))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(cuts, lambda n: F.concat(s, F.substring(path, F.lit(1), n)))))
    return F.when(host != "", keys).otherwise(F.array().cast("array<string>"))


@dataclass
class BloomFilter:
    """Bits in 64-bit words; `holds` is a plain Spark expression."""

    level: int
    bits: int
    probes: int
    words: list[int] | None = None

    def places(self, key: Column) -> list[Column]:
        first = F.pmod(F.xxhash64(F.lit(self.level), key), F.lit(self.bits))
        step = F.pmod(F.xxhash64(key, F.lit(self.level)), F.lit(self.bits - 1)) + 1
        return [F.pmod(first + i * step, F.lit(self.bits)) for i in range(self.probes)]

    def holds(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        tests = [F.getbit(F.get(words, (p / 64).cast("int")), (p % 64).cast("int")) == 1 for p in self.places(key)]
        return reduce(Column.__and__, tests)


def encode(keys: DataFrame, n: int, error: float, level: int) -> BloomFilter:
    """A filter of n keys that lets about the share `error` of other keys pass."""
    probes = max(1, round(-math.log2(error)))
    out = BloomFilter(level, 64 * math.ceil(max(1, n) * probes / math.log(2) / 64), probes)
    found = (
        keys.select(F.explode(F.array(*out.places(F.col("key")))).alias("place"))
        .groupBy((F.col("place") / 64).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
        .collect()
    )
    out.words = [0] * (out.bits // 64)
    for row in found:
        out.words[row.word] = row.bits
    return out


def cascade(listed: DataFrame, universe: DataFrame) -> Callable[[Column], Column]:
    """An expression that says of any key of the universe whether it is listed, always rightly.

    The first level's error rate leaves about as many false positives as there are
    listed keys, so every later level is as small as the list.
    """
    n, others = listed.count(), universe.join(listed, "key", "left_anti")
    if not n:
        return lambda key: F.lit(False)
    levels: list[BloomFilter] = []
    inside, outside = listed, others
    error = min(0.5, n / max(1, universe.count()))
    while n:
        levels.append(encode(inside, n, error, len(levels) + 1))
        inside, outside = outside.where(levels[-1].holds(F.col("key"))), inside
        n, error = inside.count(), 0.5
    return lambda key: reduce(lambda deeper, level: level.holds(key) & ~deeper, reversed(levels), F.lit(False))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, host, path, the longest rule that fits (or null), and the verdict; unlisted urls are allowed."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules fit into expressions")
    spark = pages.sparkSession
    lengths = sorted({len(rule) - len(rule.split("/")[0]) for rule, _ in rules})
    host, path = host_and_path(F.col("url").cast("string"))
    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    keys = candidate_keys(F.col("host"), F.col("path"), lengths)
    ruled = spark.createDataFrame(list(rules), "key string, verdict string").distinct()
    universe = materialize(urls.select(F.explode(keys).alias("key")).union(ruled.select("key")).distinct())
    blocked, allowed = (cascade(ruled.where(F.col("verdict") == v).select("key"), universe) for v in ("block", "allow"))
    fits = F.filter(keys, lambda key: blocked(key) | allowed(key))
    longest = F.aggregate(
        fits, F.lit(None).cast("string"), lambda a, b: F.when(a.isNull() | (F.char_length(b) > F.char_length(a)), b).otherwise(a)
    )
    return urls.withColumn("rule", longest).withColumn(
        "verdict", F.when(F.col("rule").isNotNull() & blocked(F.col("rule")), "block").otherwise("allow")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every page of the crawl."""
    return judge_urls(table(spark, folder, "pages"))
