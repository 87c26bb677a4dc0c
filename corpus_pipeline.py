"""Preparation of a text corpus: from raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, and all but the last
return documents again. `run` applies the stages in order.

Documents are told apart by doc_id and text together, so repeated and null doc_ids
are safe. Null texts count as empty; the quality rules drop them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import divergence_rules, packing, rule_ensemble, simhash, suffix_dedup
from shelfwise.llm.frames import table, tokenizer_file
from shelfwise.sources.workspace import materialize


def key() -> Column:
    """A number that tells all different documents apart."""
    return F.xxhash64("doc_id", "text")


def keyed(docs: DataFrame) -> DataFrame:
    """The texts under a doc_id that tells all different documents apart."""
    return docs.select(key().alias("doc_id"), "text")


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose keys are listed in the column doc_id."""
    name = "key"
    while name in docs.columns:
        name += "_"
    return docs.join(keys.select(F.col("doc_id").alias(name)), key() == F.col(name), "left_semi")


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and look like text of a known language."""
    return only(docs, divergence_rules.judge(keyed(docs)).where("kept"))


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, learned from the labels of these documents, takes for good ones."""
    names = docs.select("doc_id", key().alias("_key")).distinct()
    labels = table(spark, folder, "labels").join(names, "doc_id").select(F.col("_key").alias("doc_id"), "quality")
    return only(docs, rule_ensemble.classify(keyed(docs), labels).where("predicted = 1"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest doc_id."""
    groups = simhash.near_duplicates(keyed(docs)).select(F.col("doc_id").alias("_key"), "component_id").distinct()
    names = docs.select("doc_id", key().alias("_key"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))["_key"].alias("doc_id")
    return only(docs, names.join(groups, "_key").groupBy("component_id").agg(first)).dropDuplicates(["doc_id", "text"])


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of earlier ones; characters that a cut divides go as well."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    left = suffix_dedup.remove_repeats(docs, F.struct("doc_id", *others))
    text = F.expr("make_valid_utf8(cast(kept as string))")
    text = F.when(F.col("n_removed") > 0, F.replace(text, F.lit("�"), F.lit(""))).otherwise(text)
    out = left.select("carried", text.alias("cut")).select("carried.*", F.col("cut").alias("text"), F.char_length("cut").cast("long").alias("n_chars"))
    return out.select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a corpus folder; every stage's result is written and read again."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
