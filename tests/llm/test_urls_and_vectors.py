"""URL rules and vector search against plain versions."""

import random

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import bloom_cascade, top_k


def test_url_rules_equal_a_plain_search(spark):
    hosts = ["example.com", "WWW.example.com", "a.www.example.com", "myexample.com", "b.net", "net", "c.org", ""]
    tails = ["", "/", "/en", "/en/", "/en/x?q=/fr/", "/es/1#top", "?x=/en/", "/fr/é"]
    urls = [f"https://{h}{t}" for h in hosts for t in tails] + [None, "", "example.com/en/", "x://://"]
    found = bloom_cascade.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert len(found) == len(urls)
    for r in found:
        rest = (urls[r.page_id] or "").partition("://")[2]
        bare = rest.split("?")[0].split("#")[0]
        host, slash, path = bare.partition("/")
        host, path = host.lower(), slash + path
        fits = []
        for rule, verdict in bloom_cascade.RULES:
            name, _, start = rule.partition("/")
            if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
                fits.append((len(rule), rule, verdict))
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)
    assert bloom_cascade.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_a_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = keys.where("key like '%7'")
    holds = bloom_cascade.cascade(listed, keys)
    assert keys.where(holds(F.col("key")) != F.col("key").like("%7")).count() == 0


def test_search_equals_a_full_comparison(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.25, 0.7]) for _ in range(6)]) for i in range(300)]
    rows += [(300, None), (350, [1.0, None] * 3), (400, [float("nan")] * 6), (450, [float("inf")] * 6)]
    found = top_k.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * np.array([v for _, v in rows[:300]], np.float32).astype(float))
    want = set()
    for q in range(0, 300, 50):
        ordered = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(ordered, 1)}
    assert {tuple(r) for r in found} == want
    assert top_k.search(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_search_stops_before_the_lists_end(monkeypatch):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(2000, 64))
    whole = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    ids, depths, bounds = np.arange(2000), [], top_k.bounds
    monkeypatch.setattr(top_k, "bounds", lambda *a: depths.append(a[-1]) or bounds(*a))
    found = list(top_k.best_of_block(whole[:20], ids[:20], whole, ids, 5))
    assert len(found) == 20 and max(depths) < 1
    for q, best, scores in found:
        ordered = sorted((-int(whole[q] @ whole[i]), i) for i in range(2000) if i != q)[:5]
        assert list(zip(-scores, best, strict=True)) == ordered
