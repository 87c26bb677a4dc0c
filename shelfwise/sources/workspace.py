"""Shared working folders for materialised intermediates and job outputs.

Jobs that must cut lineage or write intermediate tables use the folder the
cluster names in `spark.checkpoint.dir`. That folder must be shared storage
visible to every executor. Only a local session (one machine) may fall back to
a fresh temporary folder when the setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting it from configuration if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage visible to all executors"
            )
        configured = tempfile.mkdtemp(prefix="shelfwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root, for one job's output."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")


def exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet under the checkpoint folder and continue from the written copy.

    Used where a plan is read several times (for counts, bucket totals and the
    final pass), so that every pass sees the same rows and a lost executor
    re-reads files instead of recomputing the whole lineage. A columnar copy
    keeps later passes cheap: counts come from file footers and each pass reads
    only the columns it needs.
    """
    folder = fresh_folder(df.sparkSession, "materialized")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """A written copy of `df` for the length of a block, for rows that are read several times; the copy is deleted afterwards."""
    spark = df.sparkSession
    folder = fresh_folder(spark, "materialized")
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
