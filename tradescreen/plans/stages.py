"""Stored stages of the screening job, reused on restart when they are complete.

A stage folder is complete when its write finished and the job marked it (``_COMMITTED``). A
restarted job reads complete stages and recomputes the rest; an incomplete
folder is overwritten whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradescreen import storage


def stage(spark: SparkSession, path: str, build: Callable[[], DataFrame], write: Callable[[DataFrame, str], None],
          read: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    """Read the stage at ``path`` if it is complete, else build, write and then read it."""
    if not storage.is_complete(spark, path):
        write(build(), path)
        storage.mark_complete(spark, path)
    return read(spark, path)


def parquet_stage(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    return stage(spark, path, build,
                 lambda df, p: df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(p),
                 lambda s, p: s.read.parquet(p))
